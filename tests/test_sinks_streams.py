import datetime as dt
import tempfile

import pytest

from pyspark.sql import functions as F

from audiencekit.config import Period
from audiencekit.operators import activity, extract
from audiencekit.operators.prepare import conform_types
from audiencekit.sources import staging
from audiencekit.sources.ingest import ingest_receipts, read_declared
from audiencekit.sources.publish import publish_scores
from audiencekit.sources.tables import RECEIPT_LINE_SCHEMA, read_source
from audiencekit.sources.versioned import VersionedStore
from audiencekit.streaming.activity import CustomerTotalsSink, DailyActivitySink, run_to_end, sales_stream
from audiencekit.streaming.batchlog import BatchLog
from tests import rows as R

D = dt.date


def fresh():
    return tempfile.mkdtemp(prefix="ak-test-")


def test_versioned_store_loads_only_complete_versions(spark):
    store = VersionedStore(spark, fresh())
    df = spark.range(5).withColumnRenamed("id", "customer_id")
    v1 = store.save("customers", df, "v1")
    # an interrupted save: data written, never committed
    df.write.parquet(store.new_path("customers", "v9"))
    assert store.latest("customers") == v1
    store.save("customers", df, "v1")     # a rerun of the same version replaces it
    assert store.load("customers").count() == 5
    with pytest.raises(FileNotFoundError):
        store.load("customers", "v9")


def test_publish_twice_gives_the_same_table(spark):
    store = VersionedStore(spark, fresh())
    scores = spark.createDataFrame([(1, 0.2, 0.3, "A", "x", "extra"), (2, 0.5, 0.5, "B", "y", "extra")],
                                   "customer_id bigint, score double, calibrated_score double, cat_name string, "
                                   "brand_name string, other string")
    a = sorted(map(tuple, publish_scores(scores, store).collect()))
    b = sorted(map(tuple, publish_scores(scores, store).collect()))
    assert a == b and len(a) == 2 and len(a[0]) == 5


def test_stage_table_replaces_and_drops(spark):
    df = spark.range(10).withColumnRenamed("id", "customer_id")
    with staging.staged(df, "ak_stage_probe") as t:
        staging.stage_table(df.where("customer_id < 3"), "ak_stage_probe")
        assert spark.table("ak_stage_probe").count() == 3
    assert not spark.catalog.tableExists("ak_stage_probe")


def test_a_very_large_customer_lies_in_several_files(spark):
    rows = [(1000, i) for i in range(4000)] + [(i % 300, -i) for i in range(3000)] + [(None, 5)]
    df = spark.createDataFrame(rows, "customer_id bigint, n int")
    with staging.staged(df, "ak_stage_skew", bucket_rows=500) as t:
        assert t.columns == df.columns and sorted(map(tuple, t.collect()), key=str) == sorted(rows, key=str)
        files = t.withColumn("file", F.input_file_name()).groupBy("customer_id").agg(F.count_distinct("file").alias("files")).collect()
    found = {r.customer_id: r.files for r in files}
    assert found.pop(1000) > 3 and set(found.values()) == {1}


def test_conform_types_errors_on_overflow_and_ignores_unknown(spark):
    df = spark.createDataFrame([(1, 5_000_000_000)], "a int, b bigint")
    out = conform_types(df, {"a": "bigint", "zzz": "int"})
    assert out.dtypes == [("a", "bigint"), ("b", "bigint")]
    with pytest.raises(Exception):
        conform_types(df, {"b": "int"}).collect()


def test_read_source_renames_and_names_missing_columns(spark, tmp_path):
    raw = spark.createDataFrame([(1, b"\x01", 2, dt.datetime(2025, 1, 1), 1, 3, 1.5, "x")],
                                "contact_id bigint, receipt_id binary, store_id bigint, ts timestamp_ntz, "
                                "operation_type int, product_id bigint, amount double, junk string")
    path = str(tmp_path / "src")
    raw.write.parquet(path)
    out = read_source(spark, path, rename={"contact_id": "customer_id"})
    assert out.columns == ["customer_id", "receipt_id", "store_id", "ts", "operation_type", "product_id", "amount"]
    with pytest.raises(ValueError, match="customer_id"):
        read_source(spark, path)


def test_declared_schema_rejects_other_types(spark, tmp_path):
    bad = spark.createDataFrame([(1,)], "customer_id string")
    path = str(tmp_path / "bad")
    bad.write.parquet(path)
    with pytest.raises(ValueError):
        read_declared(spark, path, RECEIPT_LINE_SCHEMA)


def test_ingest_receipts_is_idempotent(spark, tmp_path):
    early = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rec = R.receipts(spark, [(1, 1, 2, R.ts(2025, 5, 1), 10.0, 1, early), (1, 1, 2, R.ts(2025, 5, 1), 12.0, 1, late),
                             (1, 2, 2, R.ts(2025, 5, 1), None, 1, early), (1, 3, 2, R.ts(2025, 5, 1), 3.0, 9, early)])
    path = str(tmp_path / "raw")
    rec.write.parquet(path)
    store = VersionedStore(spark, str(tmp_path / "store"))
    a = sorted(map(tuple, ingest_receipts(spark, path, store).collect()))
    b = sorted(map(tuple, ingest_receipts(spark, [path, path], store).collect()))
    assert a == b and len(a) == 1 and float(a[0][4]) == 12.0


def _batch_daily(lines, window):
    daily = activity.daily_activity(extract.valid_sales(lines, window), grain="lines", keys=["customer_id"])
    return sorted(tuple(r) for r in daily.select("customer_id", "day", "rto", "trn_cnt", "prd_cnt").collect())


def test_stream_survives_a_restart_and_equals_batch(spark, tmp_path):
    window = Period(D(2025, 9, 1), D(2025, 12, 1))
    # made-up arrivals: a receipt whose second line arrives weeks later, and an exact repeat
    rows = [(1, 1, 5, R.ts(2025, 9, 10), 1, 10, 5.0), (1, 2, 5, R.ts(2025, 9, 10), 1, 11, 7.0),
            (2, 3, 6, R.ts(2025, 10, 1), 1, 12, 1.0), (2, 3, 6, R.ts(2025, 10, 1), 1, 12, 1.0),
            (1, 1, 5, R.ts(2025, 9, 10), 1, 13, 2.0), (3, 4, 6, R.ts(2025, 11, 30), 1, None, 4.0)]
    lines = R.lines(spark, rows)
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "sink")
    sink = DailyActivitySink(root, window)
    ckpt = f"{root}/_checkpoint"
    for i, chunk in enumerate([rows[:2], rows[2:4]]):
        R.lines(spark, chunk).coalesce(1).write.parquet(f"{landing}/arrival={i}")
    run_to_end(sales_stream(spark, f"{landing}/arrival=*", RECEIPT_LINE_SCHEMA), sink, ckpt)
    # a stop, more files arrive, and the same query restarts from its checkpoint
    R.lines(spark, rows[4:]).coalesce(1).write.parquet(f"{landing}/arrival=2")
    run_to_end(sales_stream(spark, f"{landing}/arrival=*", RECEIPT_LINE_SCHEMA), sink, ckpt)
    got = sorted(tuple(r) for r in sink.current(spark).collect())
    assert got == _batch_daily(lines, window)


def test_customer_totals_stream_equals_batch(spark, tmp_path):
    rows = [(1, 1, 5, R.ts(2025, 1, 1), 10.0, 1), (1, 1, 5, R.ts(2025, 1, 1), 10.0, 1),
            (1, 2, 5, R.ts(2025, 3, 1), 5.0, 1), (1, 3, 5, R.ts(2024, 12, 30), 1.0, 1),
            (2, 4, 0, R.ts(2025, 1, 1), 9.0, 1), (2, 5, 5, R.ts(2025, 1, 1), None, 1)]
    landing = str(tmp_path / "landing")
    for i, chunk in enumerate([rows[:2], rows[2:4], rows[4:]]):
        R.receipts(spark, chunk).coalesce(1).write.parquet(f"{landing}/arrival={i}")
    from audiencekit.sources.tables import RECEIPT_SCHEMA

    sink = CustomerTotalsSink(str(tmp_path / "sink"))
    run_to_end(sales_stream(spark, f"{landing}/arrival=*", RECEIPT_SCHEMA), sink, str(tmp_path / "ck"))
    got = {r.customer_id: tuple(r)[1:] for r in sink.current(spark).collect()}
    assert got == {1: (16.0, 3, 3, D(2025, 3, 1)), 2: (None, 1, 1, D(2025, 1, 1))}


def test_a_batch_writes_a_file_per_day_not_per_task(spark, tmp_path):
    log = BatchLog(str(tmp_path), "id bigint, day date")
    rows = spark.range(400).selectExpr("id", "date_add(DATE'2025-09-01', CAST(id % 5 AS INT)) AS day").repartition(8)
    log.write(rows, 0, partition_by=["day"])
    assert len(list(tmp_path.glob("batch_id=0/day=*/*.parquet"))) == 5
    assert log.read(spark).distinct().count() == 400


def test_ingest_receipt_lines_rerun_replaces(spark, tmp_path):
    from audiencekit.sources.ingest import ingest_receipt_lines

    rows = [(1, 1, 5, R.ts(2025, 5, 1), 1, 10, 2.0), (1, 1, 5, R.ts(2025, 5, 1), 1, 10, 2.0),
            (None, 2, 5, R.ts(2025, 5, 2), 1, 10, 2.0), (3, 3, 5, R.ts(2025, 5, 2), 7, 10, 2.0),
            (4, 4, 5, R.ts(2025, 5, 2), 1, None, 2.0)]
    raw = str(tmp_path / "raw")
    R.lines(spark, rows).write.parquet(raw)
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    first = sorted(map(tuple, ingest_receipt_lines(spark, raw, clean, quarantine).collect()))
    second = sorted(map(tuple, ingest_receipt_lines(spark, raw, clean, quarantine).collect()))
    assert first == second
    assert {(r[1], r[2]) for r in first} == {("ok", 2), ("customer_null", 1), ("bad_operation", 1),
                                             ("product_null", 1)}
    assert spark.read.parquet(clean).count() == 2
