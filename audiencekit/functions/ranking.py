"""Global ranks and running sums without funnelling a class into one task.

A window partitioned only by class (or not partitioned at all) sends every
row of the class to one task.  Both helpers here cut the ordered key space
into buckets whose boundaries are monotone in the order, rank or sum inside
each bucket with an ordinary window, and add the bucket's offset, read from a
table of per-bucket counts whose size is bounded by the bucket count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12  # 4,096 buckets per class


def seeded_hash(seed: int, key: str | Column) -> Column:
    """A 64-bit hash of the key, the same on any partitioning of the input."""
    return F.xxhash64(F.lit(seed), F.col(key) if isinstance(key, str) else key)


def hash_rank(df: DataFrame, by: Sequence[str], key: str, seed: int, *,
              rank_col: str = "rank", bucket_bits: int = HASH_BUCKET_BITS) -> DataFrame:
    """Add a 1-based rank of each row within ``by`` in seeded-hash order of ``key``.

    The order is a pseudo-random shuffle that depends only on seed and key, so
    the same input ranks the same way whatever its partitioning.  Ties of the
    hash are broken by the key itself.
    """
    h = "__h"
    b = "__b"
    hashed = (df.withColumn(h, seeded_hash(seed, key))
                .withColumn(b, F.shiftright(F.col(h), 64 - bucket_bits)))
    by = list(by)
    counts = hashed.groupBy(*by, b).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(
            Window.partitionBy(*by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__n")
    within = Window.partitionBy(*by, b).orderBy(h, key)
    # offsets has at most (classes x 2^bucket_bits) rows: a bounded broadcast
    return (hashed.join(F.broadcast(offsets), on=[*by, b], how="inner")
                  .withColumn(rank_col, F.col("__off") + F.row_number().over(within))
                  .drop(h, b, "__off"))


def running_totals(df: DataFrame, order: str, sums: Sequence[str], *,
                   descending: bool = True, buckets: int = 256,
                   suffix: str = "_cum", include_current: bool = True) -> DataFrame:
    """Add running sums of ``sums`` in ``order`` (one row per distinct order value expected).

    Rows are cut into up to ``buckets`` ranges by approximate quantiles of the
    order column; each range is summed within a window partitioned by range
    and the totals of all earlier ranges are added from a table of at most
    ``buckets`` rows.
    """
    splits = df.approxQuantile(order, [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))
    bounds = sorted(set(s for s in splits if s is not None))
    b = "__bucket"
    bucket_expr = F.lit(0)
    for s in bounds:
        bucket_expr = bucket_expr + (F.col(order) > F.lit(s)).cast("int")
    if descending:
        bucket_expr = F.lit(len(bounds)) - bucket_expr
    tagged = df.withColumn(b, bucket_expr)
    per_bucket = tagged.groupBy(b).agg(*[F.sum(c).alias(f"__t_{c}") for c in sums])
    prior = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        b, *[F.coalesce(F.sum(f"__t_{c}").over(prior), F.lit(0)).alias(f"__o_{c}") for c in sums])
    ordered = F.col(order).desc() if descending else F.col(order).asc()
    frame_end = 0 if include_current else -1
    w = Window.partitionBy(b).orderBy(ordered).rowsBetween(Window.unboundedPreceding, frame_end)
    out = tagged.join(F.broadcast(offsets), on=b, how="inner")
    for c in sums:
        out = out.withColumn(c + suffix, F.col(f"__o_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0)))
    return out.drop(b, *[f"__o_{c}" for c in sums])
