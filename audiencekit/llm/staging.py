"""Intermediate results kept as tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from audiencekit.session import scratch_path


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps start from the files: they don't compute ``df`` again, and they survive the loss of
    the executors that made it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
