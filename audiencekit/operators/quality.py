"""Data-quality reports over the sales facts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.config import Period
from audiencekit.operators.extract import valid_sales

LATE_SECONDS = 2 * 86_400


def reconcile_receipt_totals(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts whose header total differs from their line sum, or that lack lines or a header.

    Both sides are reduced to one row per receipt before the full outer join,
    so a receipt with very many lines costs one row in the join.
    """
    headers = (receipts.select("receipt_id", "amount").dropDuplicates()
                       .groupBy("receipt_id").agg(F.max("amount").alias("header_amount"),
                                                  F.lit(True).alias("__header")))
    sums = lines.groupBy("receipt_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("line_amount"),
        F.count(F.lit(1)).alias("line_count"))
    joined = headers.join(sums, on="receipt_id", how="full_outer")
    status = (F.when(F.col("__header").isNull(), "no_header")
               .when(F.col("line_count").isNull(), "no_lines")
               .when(F.col("header_amount").isNull() | ~F.col("header_amount").eqNullSafe(F.col("line_amount")), "mismatch"))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
                  .select("receipt_id", F.col("header_amount").cast("decimal(18,2)").alias("header_amount"),
                          "line_amount", F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                          "status"))


def ts_as_utc(ts: str = "ts", session_tz: str = "UTC"):
    """The instant of a wall-clock (NTZ) timestamp read as UTC, independent of the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(session_tz), F.col(ts)).cast("timestamp")


def late_arrivals(lines: DataFrame, *, late_seconds: int = LATE_SECONDS, session_tz: str = "UTC") -> DataFrame:
    """Per purchase day: lines loaded more than ``late_seconds`` after purchase, their value and max delay."""
    delay = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(ts_as_utc("ts", session_tz))) / F.lit(1_000_000)
    late = lines.withColumn("__delay", delay).where(F.col("__delay") > F.lit(late_seconds))
    return late.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.sum("amount").alias("late_amount"),
        F.max(F.floor(F.col("__delay") / F.lit(86_400))).cast("long").alias("max_delay_days"))


def approx_receipt_counts(lines: DataFrame, window: Period, *, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct receipts and purchase days per customer (HyperLogLog sketches).

    ``rsd`` is the largest relative standard deviation.  A sketch is as small as the few values
    most customers have, and Spark sorts by customer when a task meets many of them, so memory
    doesn't grow with their number.  Sketches are merged map-side, so a very large customer costs
    one sketch per task; every estimate is at least 1 because each customer has a line.
    """
    valid = valid_sales(lines, window)
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    estimate = lambda x: F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg(x, size)), F.lit(1)).cast("long")
    return valid.groupBy("customer_id").agg(estimate("receipt_id").alias("receipts"), estimate(F.unix_date("day")).alias("days"))
