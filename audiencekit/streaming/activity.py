"""Daily activity and customer totals maintained from streams of sales.

Both handlers keep a log of the receipts already counted (partitioned by
purchase day, so each micro-batch only reads the days it touches) and emit
additive deltas per micro-batch: new spend, new lines, receipts and days not
seen before.  The current table is the sum of the deltas, which equals the
batch computation over the same rows whatever the arrival batches, and lines
arriving weeks after their purchase still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.config import Period
from audiencekit.functions.columns import day_of, is_valid_sale
from audiencekit.streaming.batchlog import BatchLog


# receipts already counted, and the type of added amounts
COUNTED = "customer_id bigint, receipt_id binary, day date"
TOTAL = "decimal(28,2)"


def _seen(log: BatchLog, spark: SparkSession, batch_id: int, days: list) -> DataFrame | None:
    seen = log.read(spark, before=batch_id)
    if seen is None or not days:
        return None
    return seen.where(F.col("day").isin(days))


class DailyActivitySink:
    """Per (customer, day): spend, distinct receipts and lines with a product, for valid lines."""

    def __init__(self, root: str, window: Period):
        self.window = window
        self.receipts = BatchLog(f"{root}/receipts", COUNTED)
        self.deltas = BatchLog(f"{root}/daily_deltas",
                               f"customer_id bigint, day date, amount {TOTAL}, new_receipts bigint, lines bigint")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.where(is_valid_sale(self.window.begin, self.window.end)).withColumn("day", day_of("ts"))
        per_receipt = (lines.groupBy("customer_id", "day", "receipt_id")
                            .agg(F.sum("amount").alias("amount"), F.count("product_id").alias("lines"))
                            .persist())
        try:
            days = [r[0] for r in per_receipt.select("day").distinct().collect()]
            seen = _seen(self.receipts, spark, batch_id, days)
            keys = ["customer_id", "day", "receipt_id"]
            fresh = per_receipt.select(*keys)
            if seen is not None:
                fresh = fresh.join(seen.select(*keys), on=keys, how="left_anti")
            flagged = per_receipt.join(fresh.withColumn("new", F.lit(1)), on=keys, how="left")
            deltas = flagged.groupBy("customer_id", "day").agg(
                F.sum("amount").cast(TOTAL).alias("amount"),
                F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("new_receipts"),
                F.sum("lines").cast("long").alias("lines"))
            self.deltas.write(deltas, batch_id)
            self.receipts.write(per_receipt.select(*keys), batch_id, partition_by=["day"])
        finally:
            per_receipt.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        d = self.deltas.read(spark)
        if d is None:
            return spark.createDataFrame([], "customer_id bigint, day date, rto double, trn_cnt bigint, prd_cnt bigint")
        return d.groupBy("customer_id", "day").agg(
            F.sum("amount").cast("double").alias("rto"),
            F.sum("new_receipts").cast("long").alias("trn_cnt"),
            F.sum("lines").cast("long").alias("prd_cnt"))


class CustomerTotalsSink:
    """Per customer: valid spend, active days, receipts and last purchase day (exact repeats once)."""

    def __init__(self, root: str):
        self.receipts = BatchLog(f"{root}/receipts", COUNTED)
        self.deltas = BatchLog(f"{root}/totals_deltas",
                               f"customer_id bigint, amount {TOTAL}, new_receipts bigint, new_days bigint, last_day date")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rec = (batch.where(is_valid_sale()).withColumn("day", day_of("ts"))
                    .select("customer_id", "receipt_id", "day", "amount")
                    .dropDuplicates(["receipt_id"])
                    .persist())
        try:
            days = [r[0] for r in rec.select("day").distinct().collect()]
            seen = _seen(self.receipts, spark, batch_id, days)
            new = rec if seen is None else rec.join(seen.select("receipt_id"), on="receipt_id", how="left_anti")
            new_days = new.select("customer_id", "day").distinct()
            if seen is not None:
                new_days = new_days.join(seen.select("customer_id", "day").distinct(),
                                         on=["customer_id", "day"], how="left_anti")
            day_counts = new_days.groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_days"))
            deltas = (new.groupBy("customer_id").agg(F.sum("amount").cast(TOTAL).alias("amount"),
                                                     F.count(F.lit(1)).alias("new_receipts"),
                                                     F.max("day").alias("last_day"))
                         .join(day_counts, on="customer_id", how="left")
                         .select("customer_id", "amount", "new_receipts",
                                 F.coalesce("new_days", F.lit(0)).alias("new_days"), "last_day"))
            self.deltas.write(deltas, batch_id)
            self.receipts.write(new.select("customer_id", "receipt_id", "day"), batch_id, partition_by=["day"])
        finally:
            rec.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        d = self.deltas.read(spark)
        if d is None:
            return spark.createDataFrame([], "customer_id bigint, rto double, trn_days bigint, trn_cnt bigint, last_day date")
        return d.groupBy("customer_id").agg(
            F.sum("amount").cast("double").alias("rto"),
            F.sum("new_days").cast("long").alias("trn_days"),
            F.sum("new_receipts").cast("long").alias("trn_cnt"),
            F.max("last_day").alias("last_day"))


def run_to_end(stream: DataFrame, sink, checkpoint_location: str, *, max_files_per_trigger: int | None = None):
    """Process everything available now through ``sink`` (a foreachBatch handler), then stop."""
    q = (stream.writeStream.foreachBatch(sink)
               .option("checkpointLocation", checkpoint_location)
               .trigger(availableNow=True)
               .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def sales_stream(spark: SparkSession, source_dir: str, schema, *, files_per_batch: int = 1) -> DataFrame:
    """A file stream of Parquet sales with a declared schema, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(source_dir))
