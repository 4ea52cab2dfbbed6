"""Affinity metrics and percentile labels.

Affinity is computed in two aggregation steps: first per (campaign, customer,
receipt), then per (campaign, customer).  The first step's key is spread by
receipt, so a customer holding a large share of all lines (a shared staff
card, say) is combined map-side and never lands whole in one task; the
distinct-receipt counts fall out of the second step without a distinct
aggregate.  Eligibility is applied after aggregation, on customer-grain rows.

Several campaigns are labelled from one read of the seed lines: each line is
tagged with every campaign whose categories contain it and the aggregation
runs once over all tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.config import Campaign
from audiencekit.functions.columns import safe_ratio
from audiencekit.functions.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_many
from audiencekit.operators.extract import in_categories, restrict_to_ids

METRICS = ("rto", "prd_cnt", "trn_cnt")


def _three_metrics(lines: DataFrame, keys: Sequence[str], groups: dict[str, Column | None]) -> DataFrame:
    """rto/prd_cnt/trn_cnt per key for each named line subset (None = every line)."""
    first = []
    for name, cond in groups.items():
        if cond is None:
            first += [F.sum("amount").alias(f"rto{name}"),
                      F.count(F.lit(1)).alias(f"prd_cnt{name}"),
                      F.lit(True).alias(f"hit{name}")]
        else:
            first += [F.sum(F.when(cond, F.col("amount")).otherwise(F.lit(0))).alias(f"rto{name}"),
                      F.count_if(F.coalesce(cond, F.lit(False))).alias(f"prd_cnt{name}"),
                      F.max(F.coalesce(cond, F.lit(False))).alias(f"hit{name}")]
    per_receipt = lines.groupBy(*keys, "receipt_id").agg(*first)
    has_receipt = F.col("receipt_id").isNotNull()
    second = []
    for name in groups:
        second += [F.sum(f"rto{name}").cast("double").alias(f"rto{name}"),
                   F.sum(f"prd_cnt{name}").cast("long").alias(f"prd_cnt{name}"),
                   F.count_if(F.col(f"hit{name}") & has_receipt).cast("long").alias(f"trn_cnt{name}")]
    return per_receipt.groupBy(*keys).agg(*second)


def drop_invalid_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed metric is non-null, not NaN and >= 0."""
    cond = F.lit(True)
    for c in columns:
        v = F.col(c)
        cond = cond & v.isNotNull() & (v >= 0)
        if dict(df.dtypes)[c] in ("double", "float"):
            cond = cond & ~F.isnan(v)
    return df.where(cond)


def _tag_campaigns(seed_lines: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    tags = F.array(*[F.when(in_categories(c), F.lit(c.key)) for c in campaigns])
    return (seed_lines.withColumn("campaign", F.explode(tags))
                      .where(F.col("campaign").isNotNull()))


def _per_campaign(campaigns: Sequence[Campaign], pick) -> Column:
    expr = None
    for c in campaigns:
        value = pick(c)
        expr = (F.when(F.col("campaign") == c.key, value) if expr is None
                else expr.when(F.col("campaign") == c.key, value))
    return expr


def brand_affinity(seed_lines: DataFrame, campaigns: Sequence[Campaign],
                   eligible: DataFrame | None = None, *, with_sub_brand: bool = False) -> DataFrame:
    """Per (campaign, category buyer): spend, lines and receipts in category and brand set.

    Columns: campaign, customer_id, rto_cat, prd_cnt_cat, trn_cnt_cat,
    rto_brand, prd_cnt_brand, trn_cnt_brand (and the ``_dist`` triple for the
    sub-brand when asked).  Rows with any negative or null metric are dropped.
    """
    campaigns = list(campaigns)
    tagged = _tag_campaigns(seed_lines, campaigns)
    is_brand = _per_campaign(campaigns, lambda c: F.col(c.brand_column).isin(list(c.brands)))
    groups: dict[str, Column | None] = {"_cat": None, "_brand": is_brand}
    if with_sub_brand:
        is_dist = _per_campaign(
            campaigns,
            lambda c: (F.col(c.brand_column).isin(list(c.brands))
                       & (F.col(c.sub_brand_column) == F.lit(c.sub_brand))) if c.sub_brand else F.lit(False))
        groups["_dist"] = is_dist
    out = _three_metrics(tagged, ["campaign", "customer_id"], groups)
    if eligible is not None:
        out = restrict_to_ids(out, eligible)
    metric_cols = [f"{m}{g}" for g in groups for m in METRICS]
    return drop_invalid_metrics(out, metric_cols).select("campaign", "customer_id", *metric_cols)


def category_affinity(seed_lines: DataFrame, campaigns: Sequence[Campaign],
                      eligible: DataFrame | None = None) -> DataFrame:
    """Category mode: per (campaign, customer) the three metrics overall and in the category set."""
    campaigns = list(campaigns)
    tagged = seed_lines.withColumn("campaign", F.explode(F.array(*[F.lit(c.key) for c in campaigns])))
    in_set = _per_campaign(campaigns, in_categories)
    groups = {"": None, "_cat": in_set}
    out = _three_metrics(tagged, ["campaign", "customer_id"], groups)
    if eligible is not None:
        out = restrict_to_ids(out, eligible)
    metric_cols = [f"{m}{g}" for g in groups for m in METRICS]
    return drop_invalid_metrics(out, metric_cols).select("campaign", "customer_id", *metric_cols)


def share_of_wallet(affinity: DataFrame, *, brand_mode: bool = True) -> DataFrame:
    """Add brand-in-category ratios (brand mode) or category-in-total ratios (category mode).

    Each ratio is 0 when its denominator is 0.  With sub-brand columns present,
    ``*_dist_ratio`` = sub-brand / category is added too.
    """
    out = affinity
    for m in METRICS:
        if brand_mode:
            out = out.withColumn(f"{m}_cat_brand_ratio", safe_ratio(f"{m}_brand", f"{m}_cat"))
        else:
            out = out.withColumn(f"{m}_cat_ratio", safe_ratio(f"{m}_cat", m))
    if f"rto_dist" in affinity.columns:
        for m in METRICS:
            out = out.withColumn(f"{m}_dist_ratio", safe_ratio(f"{m}_dist", f"{m}_cat"))
    return out


def percentile_threshold(df: DataFrame, metric: str, percentile: float, *,
                         approximate: bool = False) -> float | None:
    """The percentile of the metric's positive values (None when there is none)."""
    positives = df.where(F.col(metric) > 0)
    q = percentile / 100.0
    if approximate:
        return approx_quantiles(positives, metric, [q])[0]
    return exact_quantiles(positives, metric, [q])[0]


def _group_thresholds(df: DataFrame, metric: str, percentile: float, by: str, groups: list, approximate: bool) -> list[float | None]:
    """Each group's percentile threshold; exact ones take the same two passes however many groups there are."""
    if approximate or not groups:
        return [percentile_threshold(df.where(F.col(by) == g), metric, percentile, approximate=True) for g in groups]
    positive = {str(i): (F.when((F.col(by) == g) & (F.col(metric) > 0), F.col(metric)), [percentile / 100.0])
                for i, g in enumerate(groups)}
    found = exact_quantiles_many(df, positive)
    return [found[name][0] for name in positive]


def percentile_label(df: DataFrame, metric: str, percentile: float, *,
                     by: str | None = "campaign", approximate: bool = False) -> DataFrame:
    """Add ``threshold`` and ``target`` = metric >= threshold, per group ``by``.

    With no positive value in a group its threshold is null and every target 0.
    Thresholds are scalars computed once per group; they enter the plan as
    literals.  The (customer-grain) input is persisted while they are computed,
    so the facts behind it are aggregated once.
    """
    df = df.persist()
    if by is None or by not in df.columns:
        thr = percentile_threshold(df, metric, percentile, approximate=approximate)
        threshold = F.lit(thr).cast("double")
    else:
        groups = [r[0] for r in df.select(by).distinct().collect()]
        threshold = F.lit(None).cast("double")
        for g, thr in zip(groups, _group_thresholds(df, metric, percentile, by, groups, approximate)):
            threshold = F.when(F.col(by) == g, F.lit(thr).cast("double")).otherwise(threshold)
    labelled = df.withColumn("threshold", threshold)
    target = F.when(F.col("threshold").isNotNull() & (F.col(metric) >= F.col("threshold")), 1).otherwise(0)
    return labelled.withColumn("target", target.cast("int"))


def label_distribution(labelled: DataFrame, metric: str, *, by: Sequence[str] = ()) -> DataFrame:
    """Customers per class, the count of positive metric values and the threshold."""
    by = list(by)
    per_class = labelled.groupBy(*by, "target").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(metric) > 0).alias("positives_in_class"),
        F.max("threshold").alias("threshold"))
    # at most two rows per group, so this window is tiny
    whole = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return per_class.select(*by, "target", "customers",
                            F.sum("positives_in_class").over(whole).cast("long").alias("positive_values"),
                            "threshold")
