"""Customer profile: home region, age, tenure and segment clusters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.columns import date_literal, distinct_ids, ts_literal
from audiencekit.operators.extract import dimension, restrict_to_ids


def home_region(receipts: DataFrame, stores: DataFrame, population: DataFrame | None,
                calc_dt: dt.date, days: int = 60) -> DataFrame:
    """The region where each customer made most receipts in [calc_dt - days, calc_dt).

    Sales only, store id above 0, stores of any format; exact repeats of a
    receipt count once.  Ties go to the smaller region name, a null region
    last.  Columns: customer_id, region, receipts.
    """
    begin = calc_dt - dt.timedelta(days=days)
    facts = receipts.where((F.col("store_id") > 0) & (F.col("operation_type") == 1)
                           & (F.col("ts") >= ts_literal(begin)) & (F.col("ts") < ts_literal(calc_dt)))
    store_dim = stores.select(F.col("store_id").cast("long").alias("store_id"), "region")
    per_receipt = (facts.select("customer_id", "receipt_id", "store_id")
                        .join(dimension(store_dim), on="store_id", how="inner")
                        .select("customer_id", "region", "receipt_id")
                        .distinct())
    counts = per_receipt.groupBy("customer_id", "region").agg(F.count(F.lit(1)).alias("receipts"))
    if population is not None:
        counts = restrict_to_ids(counts, population)
    best = Window.partitionBy("customer_id").orderBy(F.desc("receipts"), F.asc_nulls_last("region"))
    return (counts.withColumn("__rn", F.row_number().over(best))
                  .where(F.col("__rn") == 1)
                  .select("customer_id", "region", F.col("receipts").cast("long").alias("receipts")))


def customer_profile(customers: DataFrame, regions: DataFrame, population: DataFrame | None,
                     calc_dt: dt.date) -> DataFrame:
    """gender_code, home region, age in whole years (days / 365.5, rounded) and tenure in days."""
    base = customers if population is None else customers.join(
        distinct_ids(population), on="customer_id", how="left_semi")
    calc = date_literal(calc_dt)
    return (base.join(regions.select("customer_id", "region"), on="customer_id", how="left")
                .select("customer_id", "gender_code", "region",
                        F.round(F.datediff(calc, "birth_date") / F.lit(365.5)).cast("long").alias("cus_age"),
                        F.datediff(calc, "registration_date").cast("long").alias("enrollment_days"))
                .dropDuplicates(["customer_id"]))


def segment_pivot(segments: DataFrame, customers: DataFrame, population: DataFrame | None,
                  formats: Sequence[tuple[str, str]]) -> DataFrame:
    """Highest cluster per customer and format as ``dna_cluster_<suffix>``.

    Customers are matched to segments by exact external id.  Segments are
    reduced per external id before the join, so repeated rows cost nothing.
    A customer with a segment row of any format gets a row; a format without
    a non-null cluster is null.
    """
    per_ext = segments.groupBy("external_id").agg(
        *[F.max(F.when(F.col("store_format") == code, F.col("cluster"))).alias(f"dna_cluster_{suffix}")
          for code, suffix in formats])
    base = customers.select("customer_id", "external_id").where(F.col("external_id").isNotNull())
    if population is not None:
        base = base.join(distinct_ids(population), on="customer_id", how="left_semi")
    return (base.join(per_ext, on="external_id", how="inner")
                .select("customer_id", *[f"dna_cluster_{s}" for _, s in formats]))


def segment_fill_values(pivot: DataFrame, columns: Sequence[str]) -> dict[str, int | None]:
    """Each column's maximum + 1 (None for a column with no value)."""
    row = pivot.agg(*[(F.max(c) + 1).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def segment_history(assignments: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer, format and unbroken period in one cluster; ``valid_to`` is null for the current one.

    ``assignments`` has external_id, store_format, cluster and assigned_on.  Of several clusters on
    one day the highest counts; rows without a cluster or day are ignored.  Customers that share an
    external id each get its history.
    """
    days = (assignments.where("cluster IS NOT NULL AND assigned_on IS NOT NULL")
                       .join(customers.select("customer_id", "external_id"), on="external_id")
                       .groupBy("customer_id", "store_format", "assigned_on").agg(F.max("cluster").alias("cluster")))
    w = Window.partitionBy("customer_id", "store_format").orderBy("assigned_on")
    starts = days.withColumn("_before", F.lag("cluster").over(w)).where(~F.col("_before").eqNullSafe(F.col("cluster")))
    return starts.select("customer_id", "store_format", "cluster", F.col("assigned_on").alias("valid_from"),
                         F.lead("assigned_on").over(w).alias("valid_to"))


def fill_unknown_segment(pivot: DataFrame, fills: dict[str, int | None] | None = None,
                         columns: Sequence[str] | None = None) -> tuple[DataFrame, dict[str, int | None]]:
    """Replace nulls by the column's fill value; returns the frame and the fills used.

    Pass the fills saved with a model to reuse training's values when scoring.
    """
    columns = list(columns or [c for c in pivot.columns if c.startswith("dna_cluster_")])
    if fills is None:
        fills = segment_fill_values(pivot, columns)
    out = pivot
    for c in columns:
        if fills.get(c) is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(int(fills[c])).cast("int")))
    return out, fills
