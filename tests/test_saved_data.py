"""Saved data survives stopped saves and failed reads."""

import pytest

from audiencekit.session import scratch_path
from audiencekit.sources.versioned import VersionedStore


def test_stopped_resave_and_commit_order(spark):
    store = VersionedStore(spark, scratch_path(spark, "store"))
    assert store.versions("t") == []
    store.save("t", spark.range(3), "v9")
    store.save("t", spark.range(5), "a1")
    assert store.latest("t") == "a1"
    spark.range(7).write.parquet(store.new_path("t", "a1"))  # written, but stopped before its commit
    assert store.load("t").count() == 5
    store.save("t", spark.range(4), "v9")
    assert store.latest("t") == "v9" and store.load("t").count() == 4


def test_unreadable_commit_is_an_error(spark):
    store = VersionedStore(spark, scratch_path(spark, "store"))
    store.save("t", spark.range(3), "v1")
    spark.createDataFrame([("no parquet",)], "value string").write.mode("append").text(f"{store.root}/t/_commits")
    with pytest.raises(Exception, match="parquet|Parquet|FAILED_READ"):
        store.versions("t")
