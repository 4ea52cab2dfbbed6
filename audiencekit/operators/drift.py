"""How far two sets of customers differ in each of many numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.sources.staging import stored

#: Values are cut into ranges this fine, relative to their size, to add up shares in parallel.
RANGES = 512


def compare_distributions(first: DataFrame, second: DataFrame, features: Sequence[str], *,
                          by: Sequence[str] = (), digits: int = 6) -> DataFrame:
    """Per feature and group ``by``: rows, means and the largest distance of the two distribution functions.

    Returns ``feature``, ``first_rows``, ``second_rows``, ``first_mean``, ``second_mean`` and
    ``distance`` (0 for equal distributions, 1 where all values of one side lie below the other's).
    Values are rounded to ``digits`` first.  Nulls count as rows but not as values.  A side without
    values gives a null mean and distance.

    Each side is computed once and stored.  All features are counted together.  Equal values are summed before the shuffle, and
    shares run up within ranges of values, so no feature has to be sorted as a whole in one task.
    """
    features, keys = list(features), [*by, "feature"]
    sides = [stored(df.select(*by, *[F.col(f).cast("double").alias(f) for f in features]), "compared").unpivot(list(by), features, "feature", "value")
             .withColumn("side", F.lit(i)) for i, df in enumerate((first, second))]
    per_side = lambda x: [F.sum(F.when(F.col("side") == i, x).otherwise(0)).alias(f"n{i}") for i in (0, 1)]
    both = sides[0].unionByName(sides[1])
    rows = both.groupBy(*keys).agg(*[F.count_if(F.col("side") == i).alias(f"{k}_rows") for i, k in enumerate(("first", "second"))],
                                   *[F.avg(F.when(F.col("side") == i, F.col("value"))).alias(f"{k}_mean") for i, k in enumerate(("first", "second"))])

    value = F.round("value", digits) + F.lit(0.0)  # -0.0 and 0.0 are one value
    counts = both.where("value IS NOT NULL").withColumn("value", value).groupBy(*keys, "value").agg(*per_side(1))
    order = F.floor(F.log1p(F.abs("value")) * RANGES)
    counts = counts.withColumn("_range", F.when(F.col("value") < 0, -1 - order).otherwise(order))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*keys, "_range", *[x.alias(k) for i in (0, 1) for k, x in (
        (f"_before{i}", F.coalesce(F.sum(f"n{i}").over(before), F.lit(0))), (f"_all{i}", F.sum(f"n{i}").over(group)))])
    so_far = Window.partitionBy(*keys, "_range").orderBy("value")
    share = lambda i: F.try_divide(F.col(f"_before{i}") + F.sum(f"n{i}").over(so_far), F.col(f"_all{i}"))
    distance = (counts.join(ranges, [*keys, "_range"]).select(*keys, F.abs(share(0) - share(1)).alias("apart"))
                .groupBy(*keys).agg(F.max("apart").alias("distance")))
    return rows.join(distance, keys, "left").select(*keys, "first_rows", "second_rows", "first_mean", "second_mean", "distance")
