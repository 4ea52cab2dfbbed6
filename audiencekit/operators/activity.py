"""Recency, frequency and spend features over slices of the facts.

A *slice* is a subset of one customer's facts: a look-back window, a store
format, a category ancestor, a price tier, a calendar month.  All slices of
one fact table are computed in one pass:

1. ``daily_activity``: each fact row is tagged with every slice it belongs
   to and aggregated to (customer, slice, day).  Receipt-level partial sums
   come first, keyed by receipt, so distinct receipts need no distinct
   aggregate and a very large customer is combined map-side before any
   shuffle.
2. ``slice_metrics``: the daily rows are shuffled once by customer; the gap
   to the previous active day (a window over the customer's few hundred
   daily rows at most), the per-slice metrics and the final pivot all reuse
   that partitioning.
3. A slice row with any negative or null metric is dropped (one net-negative
   day is enough), then families are pivoted wide and zero-filled.

The slice is part of the window key, so no gap reaches outside its slice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.columns import date_literal
from audiencekit.operators.labels import drop_invalid_metrics

RECEIPT_METRICS = ("trn_period", "days_since_last_trn", "max_days_btw", "avg_days_btw", "trn_days",
                   "rto", "avg_daily_bill", "max_daily_bill", "min_daily_bill", "trn_cnt")
LINE_METRICS = RECEIPT_METRICS + ("prd_cnt", "avg_daily_prd_cnt", "max_daily_prd_cnt",
                                  "min_daily_prd_cnt")
PRICE_METRICS = ("trn_days", "rto", "prd_cnt")

METRIC_TYPES = {
    "trn_period": "bigint", "days_since_last_trn": "bigint", "max_days_btw": "bigint",
    "avg_days_btw": "double", "trn_days": "bigint", "rto": "double", "avg_daily_bill": "double",
    "max_daily_bill": "double", "min_daily_bill": "double", "trn_cnt": "bigint", "prd_cnt": "bigint",
    "avg_daily_prd_cnt": "double", "max_daily_prd_cnt": "bigint", "min_daily_prd_cnt": "bigint",
}


def tag_slices(facts: DataFrame, slices: dict[str, Column | None]) -> DataFrame:
    """One row per (fact, slice it belongs to); None means every fact."""
    tags = F.array(*[(F.lit(name) if cond is None else F.when(cond, F.lit(name)))
                     for name, cond in slices.items()])
    return facts.withColumn("slice", F.explode(tags)).where(F.col("slice").isNotNull())


def daily_activity(facts: DataFrame, *, grain: str = "lines",
                   keys: Sequence[str] = ("customer_id", "slice")) -> DataFrame:
    """Per key and day: spend (``rto``), distinct receipts (``trn_cnt``), lines (``prd_cnt``).

    ``grain='lines'`` sums line amounts and counts lines with a product;
    ``grain='receipts'`` takes each receipt's total once (exact repeats of a
    header collapse) and has no line count.  Spend keeps the amounts' decimal type, so that a
    total of exactly 0 stays 0 when days are added up.
    """
    keys = [k for k in keys if k in facts.columns]
    if grain == "lines":
        per_receipt = facts.groupBy(*keys, "day", "receipt_id").agg(
            F.sum("amount").alias("amount"), F.count("product_id").alias("lines"))
    elif grain == "receipts":
        per_receipt = facts.groupBy(*keys, "day", "receipt_id").agg(
            F.max("amount").alias("amount"), F.lit(0).cast("long").alias("lines"))
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return per_receipt.groupBy(*keys, "day").agg(
        F.sum("amount").alias("rto"),
        F.count("receipt_id").cast("long").alias("trn_cnt"),
        F.sum("lines").cast("long").alias("prd_cnt"))


def purchase_gaps(daily: DataFrame, keys: Sequence[str] = ("customer_id", "slice")) -> DataFrame:
    """Add ``days_btw``: days since the previous active day of the same key (null first)."""
    keys = [k for k in keys if k in daily.columns]
    w = Window.partitionBy(*keys).orderBy("day")
    return daily.withColumn("days_btw", F.datediff("day", F.lag("day").over(w)).cast("long"))


def slice_metrics(daily: DataFrame, calc_dt: dt.date | Column, metrics: Sequence[str] = LINE_METRICS,
                  keys: Sequence[str] = ("customer_id", "slice"), *, drop_invalid: bool = True) -> DataFrame:
    """Per key: the requested recency/frequency/spend metrics over its active days.

    ``calc_dt`` is the as-of date for recency; it may be a column (per slice).
    """
    keys = [k for k in keys if k in daily.columns]
    calc = date_literal(calc_dt) if isinstance(calc_dt, dt.date) else calc_dt
    gapped = purchase_gaps(daily, keys)
    exprs = {
        "trn_period": F.datediff(F.max("day"), F.min("day")).cast("long"),
        "days_since_last_trn": F.datediff(F.first(calc), F.max("day")).cast("long"),
        "max_days_btw": F.coalesce(F.max("days_btw"), F.lit(0)).cast("long"),
        "avg_days_btw": F.coalesce(F.sum("days_btw").cast("double") / F.count("days_btw"), F.lit(0.0)),
        "trn_days": F.count(F.lit(1)).cast("long"),
        "rto": F.sum("rto").cast("double"),
        "avg_daily_bill": F.sum("rto").cast("double") / F.count("rto"),
        "max_daily_bill": F.max("rto").cast("double"),
        "min_daily_bill": F.min("rto").cast("double"),
        "trn_cnt": F.sum("trn_cnt").cast("long"),
        "prd_cnt": F.sum("prd_cnt").cast("long"),
        "avg_daily_prd_cnt": F.sum("prd_cnt").cast("double") / F.count("prd_cnt"),
        "max_daily_prd_cnt": F.max("prd_cnt").cast("long"),
        "min_daily_prd_cnt": F.min("prd_cnt").cast("long"),
    }
    if not isinstance(calc_dt, dt.date):
        gapped = gapped.withColumn("__calc", calc)
        exprs["days_since_last_trn"] = F.datediff(F.first("__calc"), F.max("day")).cast("long")
    out = gapped.groupBy(*keys).agg(*[exprs[m].alias(m) for m in metrics])
    if drop_invalid:
        out = drop_invalid_metrics(out, list(metrics))
    return out


def pivot_slices(metrics: DataFrame, slices: Sequence[str], metric_names: Sequence[str], *,
                 fill: bool = True, require: str | None = None) -> DataFrame:
    """Wide rows: ``<metric>_<slice>`` per slice, one row per customer with any slice row.

    Missing slices are 0 when ``fill`` is set.  Column order: slice, then metric.
    With ``require`` only customers that have a row in that slice are kept.
    """
    aggs = []
    for s in slices:
        for m in metric_names:
            v = F.max(F.when(F.col("slice") == s, F.col(m)))
            if fill:
                v = F.coalesce(v, F.lit(0).cast(METRIC_TYPES[m]))
            aggs.append(v.alias(f"{m}_{s}"))
    if require is not None:
        aggs.append(F.max(F.col("slice") == require).alias("__required"))
    out = metrics.where(F.col("slice").isin(list(slices))).groupBy("customer_id").agg(*aggs)
    if require is not None:
        out = out.where(F.col("__required")).drop("__required")
    return out


def pivot_families(metrics: DataFrame, families, *, require: str | None = None) -> DataFrame:
    """One wide row per customer for several families at once.

    ``families`` is a list of (slices, metric names).  All families of one
    fact table are pivoted in a single aggregation, so the slice metrics are
    computed once however many families read them.
    """
    aggs, wanted = [], []
    for slices, names in families:
        for s in slices:
            wanted.append(s)
            for m in names:
                v = F.coalesce(F.max(F.when(F.col("slice") == s, F.col(m))), F.lit(0).cast(METRIC_TYPES[m]))
                aggs.append(v.alias(f"{m}_{s}"))
    if require is not None:
        aggs.append(F.max(F.col("slice") == require).alias("__required"))
    out = metrics.where(F.col("slice").isin(wanted)).groupBy("customer_id").agg(*aggs)
    if require is not None:
        out = out.where(F.col("__required")).drop("__required")
    return out


def restrict_daily(daily: DataFrame, population: DataFrame | None) -> DataFrame:
    """Limit daily rows to a population and co-locate each customer's rows."""
    if population is not None:
        from audiencekit.operators.extract import restrict_to_ids

        daily = restrict_to_ids(daily, population)
    return daily.repartition("customer_id")
