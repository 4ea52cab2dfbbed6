"""Seeded, exact, partition-independent sampling by class.

Rows are ranked inside their class in seeded-hash order of the customer id
(``hash_rank``), so which rows are chosen depends only on the seed and the
ids, never on partitioning, and no class is gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.ranking import hash_rank


def class_counts(df: DataFrame, label: str = "target") -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_allocation(counts: dict, fraction: float) -> dict:
    """Per-class held-out counts summing to ceil(fraction x total).

    Each class gets floor(fraction x n) and the remaining draws go to the
    classes with the largest fractional parts (ties by class value).
    """
    total = sum(counts.values())
    draws = math.ceil(fraction * total)
    exact = {c: n * draws / total for c, n in counts.items()}
    alloc = {c: math.floor(v) for c, v in exact.items()}
    left = draws - sum(alloc.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - alloc[c]), c))[:left]:
        alloc[c] += 1
    return alloc


def stratified_split(df: DataFrame, *, label: str = "target", key: str = "customer_id",
                     fraction: float = 0.2, seed: int = 27) -> DataFrame:
    """Add ``part`` = 'holdout' for about ``fraction`` of each class, else 'train'."""
    alloc = holdout_allocation(class_counts(df, label), fraction)
    ranked = hash_rank(df, [label], key, seed, rank_col="__rank")
    limit = F.lit(0)
    for c, k in alloc.items():
        limit = F.when(F.col(label) == F.lit(c), F.lit(k)).otherwise(limit)
    return (ranked.withColumn("part", F.when(F.col("__rank") <= limit, "holdout").otherwise("train"))
                  .drop("__rank"))


def undersample(df: DataFrame, *, label: str = "target", key: str = "customer_id", seed: int = 42) -> DataFrame:
    """Add ``part``: every minority row and as many majority rows are 'sample', the rest 'leftover'."""
    counts = class_counts(df, label)
    if not counts:
        return df.withColumn("part", F.lit("sample"))
    minority = min(counts.values())
    ranked = hash_rank(df, [label], key, seed, rank_col="__rank")
    return (ranked.withColumn("part", F.when(F.col("__rank") <= minority, "sample").otherwise("leftover"))
                  .drop("__rank"))


def stratified_folds(df: DataFrame, k: int = 2, *, label: str = "target", key: str = "customer_id",
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1, dealt round-robin in seeded order inside each class."""
    ranked = hash_rank(df, [label], key, seed, rank_col="__rank")
    return ranked.withColumn("fold", ((F.col("__rank") - 1) % k).cast("int")).drop("__rank")
