"""Per-micro-batch outputs that make a ``foreachBatch`` sink exactly-once.

Each micro-batch writes its rows under ``<root>/batch_id=<n>`` with mode
overwrite.  Structured Streaming replays an unfinished batch under the same
id after a restart, so the replay replaces the partial output instead of
adding to it; together with the query checkpoint no row is lost or counted
twice.  Readers merge the batches (sums of deltas, or latest row per key).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.sources.versioned import path_is_missing


class BatchLog:
    """``schema`` declares the rows, so that batches without any are read like the others."""

    def __init__(self, root: str, schema: str):
        self.root = root.rstrip("/")
        self.schema = f"{schema}, batch_id bigint"

    def write(self, df: DataFrame, batch_id: int, *, partition_by: list[str] | None = None) -> None:
        if partition_by:  # else every task writes a file of its own for each value
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/batch_id={int(batch_id)}")

    def read(self, spark: SparkSession, *, before: int | None = None) -> DataFrame | None:
        """All written batches (optionally only those before a batch id); None when empty."""
        try:
            df = spark.read.schema(self.schema).option("basePath", self.root).parquet(f"{self.root}/batch_id=*")
        except AnalysisException as error:
            if path_is_missing(error):
                return None
            raise
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(int(before)))
        return df

    def latest_per_key(self, spark: SparkSession, keys: list[str]) -> DataFrame | None:
        """For each key, the row written by the highest batch id."""
        df = self.read(spark)
        if df is None:
            return None
        others = [c for c in df.columns if c not in keys and c != "batch_id"]
        best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("batch_id")).alias("__row")
        return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])
