"""Staging tables: intermediate fact sets kept as compressed tables bucketed by customer.

Rows of one customer lie together, but for customers with more rows than a bucket should hold:
theirs are dealt over several.  ``staged`` replaces any earlier copy and drops the table when the
block ends, also after an error.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.session import scratch_path


#: Column of a staged table that tells apart the shares of a very large customer; 0 for all others.
SHARE = "_share"


def stage_table(df: DataFrame, name: str, *, bucket_rows: int = 1_000_000, most_buckets: int = 4096,
                key: str = "customer_id") -> DataFrame:
    """Write ``df`` as a managed table bucketed by ``key``, replacing any earlier one; returns its rows.

    There is a bucket per ``bucket_rows`` rows, 8 at least.  A key with more rows than an average
    bucket is dealt over as many shares as it fills buckets.  There can't be more such keys than
    buckets, so the list of them is small.  Sums per key and ``SHARE`` need no shuffle of the table.
    """
    counts = stored(df.groupBy(key).agg(F.count("*").alias("n")), "staged-keys")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = min(max(8, -(-total // bucket_rows)), most_buckets)
    large = counts.where(F.col("n") * buckets > total).select(F.col(key).alias("_key"), F.ceil(F.col("n") * buckets / total).alias("_shares"))
    dealt = df.join(F.broadcast(large), F.col(key).eqNullSafe(F.col("_key")), "left")
    share = F.when(F.col("_shares").isNull(), 0).otherwise(F.pmod(F.xxhash64(*df.columns), F.col("_shares"))).cast("int")
    dealt = dealt.select(*df.columns, share.alias(SHARE)).repartition(buckets, key, SHARE)
    dealt.write.mode("overwrite").format("parquet").option("compression", "zstd").bucketBy(buckets, key, SHARE).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name).drop(SHARE)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def staged(df: DataFrame, name: str, **kwargs):
    spark = df.sparkSession
    try:
        yield stage_table(df, name, **kwargs)
    finally:
        drop_table(spark, name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back, for results that several steps read."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
