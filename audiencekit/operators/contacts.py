"""Choosing whom each campaign contacts when several campaigns want the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.session import checkpoint_dir

CAMPAIGN = ["cat_name", "brand_name"]


def select_contacts(scores: DataFrame, *, percent: int = 20) -> DataFrame:
    """Published scores with ``selected``: no customer twice, no campaign beyond ``percent`` of its customers, rounded up.

    The choice is that of going through all rows by calibrated score, highest first, and selecting a
    row if its customer is free and its campaign has room.  Ties go to the higher score, then to the
    smaller customer, category and brand name.

    No task walks that list.  Each row gets its position in it; then every customer asks for their
    best row, and each full campaign sets a cut at the last position that it has room for.  Customers
    behind a cut ask for their next row.  The campaign that fills up k-th has its final cut after k
    passes, so there is at most one pass more than there are campaigns.
    """
    spark = scores.sparkSession
    checkpoint_dir(spark)
    order = [F.desc_nulls_last("calibrated_score"), F.desc_nulls_last("score"), F.asc("customer_id"), *map(F.asc, CAMPAIGN)]
    # ids rise with the sorted ranges, so they are positions; the upper bits name the range
    rows = (scores.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    room = {(r.cat_name, r.brand_name): -(-r["count"] * percent // 100) for r in rows.groupBy(*CAMPAIGN).count().collect()}
    last = dict.fromkeys(room, 1 << 62)
    table = "cat_name string, brand_name string, _room long, _last long"

    def asked() -> DataFrame:
        """Every row, with the first position at which its customer isn't behind a cut."""
        cuts = spark.createDataFrame([(*c, n, last[c]) for c, n in room.items()], table)
        free = F.when(F.col("_at") <= F.col("_last"), F.col("_at"))
        return (rows.join(F.broadcast(cuts), CAMPAIGN)  # one row per campaign
                .withColumn("_best", F.min(free).over(Window.partitionBy("customer_id"))))

    while room:
        best = asked().where("_at = _best").withColumn("_range", F.shiftright("_at", 33))
        sizes = best.groupBy(*CAMPAIGN, "_range").agg(F.count("*").alias("_n"))
        earlier = Window.partitionBy(*CAMPAIGN).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        rank = F.col("_before") + F.row_number().over(Window.partitionBy(*CAMPAIGN, "_range").orderBy("_at"))
        full = (best.join(starts, [*CAMPAIGN, "_range"])
                .where("_before < _room AND _before + _n >= _room").withColumn("_rank", rank).where("_rank = _room"))
        found = {(r.cat_name, r.brand_name): r["_at"] for r in full.select(*CAMPAIGN, "_at").collect()}
        if all(last[c] == at for c, at in found.items()):
            break
        last |= found
    return asked().select(*scores.columns, F.coalesce(F.col("_at") == F.col("_best"), F.lit(False)).alias("selected"))
