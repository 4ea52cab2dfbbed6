"""Ingestion of raw sales files: declared schemas, validation, quarantine, upserts.

Files are checked against the declared schema before reading; a missing
column or a different type fails the job instead of silently turning values
into nulls.  Bad rows are kept, with their reason, in a quarantine dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audiencekit.sources.tables import RECEIPT_LINE_SCHEMA, RECEIPT_SCHEMA
from audiencekit.sources.versioned import VersionedStore

OPERATION_TYPES = (1, 2, 3)


def read_declared(spark: SparkSession, paths, schema: StructType) -> DataFrame:
    """Read Parquet files with a declared schema, failing on missing or re-typed columns."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    found = spark.read.parquet(*paths).schema
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError("input does not fit the declared schema: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(*paths)


def _first_reason(rules: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr.otherwise("ok")


def _bad_operation() -> Column:
    return ~F.coalesce(F.col("operation_type").isin(list(OPERATION_TYPES)), F.lit(False))


def line_rules() -> list[tuple[Column, str]]:
    """Checks of a raw line, in order; the first that holds names the reason."""
    return [(F.col("customer_id").isNull(), "customer_null"),
            (F.col("product_id").isNull(), "product_null"),
            (F.col("amount").isNull(), "amount_null"),
            (_bad_operation(), "bad_operation")]


def receipt_rules() -> list[tuple[Column, str]]:
    """Checks of a raw receipt header, in order."""
    return [(F.col("amount").isNull(), "amount_null"), (_bad_operation(), "bad_operation")]


def ingest_receipt_lines(spark: SparkSession, paths, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate raw lines; write good ones partitioned by day and bad ones with a reason.

    Rerunning on the same input replaces both outputs.  Returns rows per
    (day, reason), counted from what was written.
    """
    raw = read_declared(spark, paths, RECEIPT_LINE_SCHEMA)
    tagged = raw.withColumn("reason", _first_reason(line_rules())).withColumn("day", F.to_date("ts"))
    (tagged.where(F.col("reason") == "ok").drop("reason").sortWithinPartitions("day")
           .write.mode("overwrite").partitionBy("day").parquet(clean_path))
    tagged.where(F.col("reason") != "ok").write.mode("overwrite").parquet(quarantine_path)
    # declared again, since an output without rows has no file to take a schema from
    clean = spark.read.schema(tagged.drop("reason").schema).parquet(clean_path).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    bad = spark.read.schema(tagged.schema).parquet(quarantine_path).groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rows"))
    return (clean.select("day", F.lit("ok").alias("reason"), "rows").unionByName(bad)
                 .select("day", "reason", F.col("rows").cast("long").alias("rows")))


def merge_latest(current: DataFrame | None, incoming: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (then greatest row), from both sides.

    The choice depends only on the rows, so loading files twice or in another
    order gives the same table.
    """
    both = incoming if current is None else current.unionByName(incoming)
    others = [c for c in both.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("__best")
    return (both.groupBy(key).agg(best)
                .select(key, *[F.col(f"__best.{c}").alias(c) for c in [order, *others]])
                .select(*incoming.columns))


def ingest_receipts(spark: SparkSession, paths, store: VersionedStore, *, table: str = "receipts",
                    quarantine: str = "receipts_quarantine", version: str | None = None) -> DataFrame:
    """Deduplicate, validate and upsert raw receipt headers by receipt id (latest load wins)."""
    raw = read_declared(spark, paths, RECEIPT_SCHEMA).dropDuplicates()
    tagged = raw.withColumn("reason", _first_reason(receipt_rules()))
    store.save(quarantine, tagged.where(F.col("reason") != "ok"), version)
    clean = tagged.where(F.col("reason") == "ok").drop("reason").select(
        "receipt_id", "customer_id", "store_id", "ts", "amount", "operation_type", "loaded_at")
    try:
        current = store.load(table)
    except FileNotFoundError:
        current = None
    merged = merge_latest(current, clean, "receipt_id", "loaded_at")
    v = store.save(table, merged, version)
    return store.load(table, v)
