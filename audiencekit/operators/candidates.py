"""Finding the brands that have enough buyers for a campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.session import checkpoint_dir


def campaign_candidates(seed_lines: DataFrame, *, percentile: float = 30.0) -> DataFrame:
    """Buyers, core buyers and their spend threshold for every brand in every ``category_l2``.

    A brand's buyers spent more than 0 on it and not less than 0 in the category; core buyers spent
    at least the ``percentile`` of the buyers' spend, linearly interpolated.  So the numbers are those
    that labelling a campaign for this one category and brand would give.

    All thresholds come from the same pass: spends are counted per value, and values are ranked within
    ranges a few percent wide, whose totals give the rank at which each begins.  So no task sorts all
    buyers of a large brand.
    """
    checkpoint_dir(seed_lines.sparkSession)
    group = ["category_l2", "brand"]
    spent = (seed_lines.where("category_l2 IS NOT NULL").groupBy("customer_id", *group).agg(F.sum("amount").alias("spend"))
             .withColumn("_all", F.sum("spend").over(Window.partitionBy("customer_id", "category_l2")))
             .where("_all >= 0").withColumn("spend", F.col("spend").cast("double")).checkpoint())
    category = spent.select("customer_id", "category_l2").distinct().groupBy("category_l2").agg(F.count("*").alias("category_buyers"))

    values = (spent.where("brand IS NOT NULL AND spend > 0").groupBy(*group, "spend").agg(F.count("*").alias("_n"))
              .withColumn("_range", F.floor(16 * F.log2("spend"))))
    whole = Window.partitionBy(*group)
    ranges = values.groupBy(*group, "_range").agg(F.sum("_n").alias("_in")).select(
        *group, "_range", F.sum("_in").over(whole).alias("buyers"),
        F.coalesce(F.sum("_in").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*group, "_range").orderBy("spend"))
    wanted = (F.col("buyers") - 1) * F.lit(percentile / 100.0)
    holds = lambda rank: (rank >= F.col("_upto") - F.col("_n")) & (rank < F.col("_upto"))
    ends = (values.join(ranges, [*group, "_range"]).withColumn("_upto", upto).groupBy(*group, "buyers")
            .agg(F.max(F.when(holds(F.floor(wanted)), F.struct("spend", "_upto", "_n"))).alias("_low"),
                 F.max(F.when(holds(F.ceil(wanted)), F.col("spend"))).alias("_high")))
    threshold = F.col("_low.spend") + (F.col("_high") - F.col("_low.spend")) * (wanted - F.floor(wanted))
    below = F.col("_low._upto") - F.when(F.col("threshold") <= F.col("_low.spend"), F.col("_low._n")).otherwise(0)
    return (ends.withColumn("threshold", threshold).join(category, "category_l2")
            .select(*group, "category_buyers", "buyers", (F.col("buyers") - below).alias("core_buyers"), "threshold"))
