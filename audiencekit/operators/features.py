"""Feature families and the per-customer feature matrix.

| family | slices | metrics |
| --- | --- | --- |
| window | long and short look-back windows | 10 receipt metrics |
| format | each store format, short window | 10 receipt metrics |
| category | the category's ancestors at each level, long window | 14 line metrics |
| price | each price tier x ancestor level, long window | 3 activity metrics |

Receipt families come from one aggregation of the receipt headers, line
families from one aggregation of the receipt lines.  The matrix is the
profile inner-joined to the window family (the long window decides who
exists), then the other families and the segment clusters left-joined;
remaining nulls become 0 and a missing region becomes the region '0'.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.config import Campaign, FeatureParams
from audiencekit.operators.activity import (
    LINE_METRICS,
    PRICE_METRICS,
    RECEIPT_METRICS,
    daily_activity,
    pivot_slices,
    pivot_families,
    restrict_daily,
    slice_metrics,
    tag_slices,
)
from audiencekit.functions.columns import distinct_ids
from audiencekit.operators.extract import ancestor_names, feature_lines, feature_receipts, restrict_to_ids
from audiencekit.operators.profile import (
    customer_profile,
    fill_unknown_segment,
    home_region,
    segment_pivot,
)
from audiencekit.sources.staging import stored
from audiencekit.sources.tables import RetailTables

MISSING_REGION = "0"


@dataclass(frozen=True)
class SliceNames:
    window: tuple[str, ...]
    formats: tuple[str, ...]
    categories: tuple[str, ...]
    prices: tuple[str, ...]


def receipt_slices(params: FeatureParams) -> dict[str, Column | None]:
    short = F.col("day") >= F.lit(params.short.begin.isoformat()).cast("date")
    slices: dict[str, Column | None] = {params.long.suffix: None, params.short.suffix: short}
    for code, suffix in params.formats:
        slices[f"{suffix}_{params.short.suffix}"] = short & (F.col("store_format") == F.lit(code))
    return slices


def line_slices(params: FeatureParams, ancestors: dict[int, list[str]]) -> dict[str, Column | None]:
    m = params.long.suffix
    slices: dict[str, Column | None] = {}
    for level in params.levels:
        slices[f"gr{level}_{m}"] = F.col(f"category_l{level}").isin(ancestors[level])
    for tier in params.price_tiers:
        for level in params.levels:
            slices[f"gr{level}_{tier}_{m}"] = (F.col(f"category_l{level}").isin(ancestors[level])
                                               & (F.col("price_tier") == F.lit(tier)))
    return slices


def slice_names(params: FeatureParams) -> SliceNames:
    m = params.long.suffix
    return SliceNames(
        window=(params.long.suffix, params.short.suffix),
        formats=tuple(f"{s}_{params.short.suffix}" for _, s in params.formats),
        categories=tuple(f"gr{lv}_{m}" for lv in params.levels),
        prices=tuple(f"gr{lv}_{t}_{m}" for t in params.price_tiers for lv in params.levels),
    )


def receipt_slice_metrics(tables: RetailTables, population: DataFrame | None,
                          params: FeatureParams) -> DataFrame:
    """Receipt metrics for every window and format slice, one row per (customer, slice)."""
    facts = feature_receipts(tables.receipts, tables.stores, None, params.long, params.receipt_formats,
                             dedupe=False)
    daily = daily_activity(tag_slices(facts, receipt_slices(params)), grain="receipts")
    return slice_metrics(restrict_daily(daily, population), params.calc_dt, RECEIPT_METRICS)


def line_slice_metrics_many(tables: RetailTables, population: DataFrame | None, params: FeatureParams,
                            tagged_campaigns) -> DataFrame:
    """Line metrics for several category sets from one read: slice names end in ``__<tag>``."""
    slices: dict[str, Column | None] = {}
    for tag, campaign in tagged_campaigns:
        ancestors = {lv: ancestor_names(tables.products, campaign, lv) for lv in params.levels}
        for name, cond in line_slices(params, ancestors).items():
            slices[f"{name}__{tag}"] = cond
    facts = feature_lines(tables.receipt_lines, tables.products, None, params.long,
                          [c for _, c in tagged_campaigns])
    daily = daily_activity(tag_slices(facts, slices), grain="lines")
    names = slice_names(params)
    metrics = slice_metrics(restrict_daily(daily, population), params.calc_dt, LINE_METRICS,
                            drop_invalid=False)
    cat = [f"{s}__{t}" for t, _ in tagged_campaigns for s in names.categories]
    price = [f"{s}__{t}" for t, _ in tagged_campaigns for s in names.prices]
    return metrics.where((F.col("slice").isin(cat) & drop_condition(metrics, LINE_METRICS))
                         | (F.col("slice").isin(price) & drop_condition(metrics, PRICE_METRICS)))


def line_slice_metrics(tables: RetailTables, population: DataFrame | None, params: FeatureParams,
                       campaign: Campaign) -> DataFrame:
    """Line metrics for every category and price slice, each slice's own drop rule applied."""
    ancestors = {lv: ancestor_names(tables.products, campaign, lv) for lv in params.levels}
    facts = feature_lines(tables.receipt_lines, tables.products, None, params.long, campaign)
    daily = daily_activity(tag_slices(facts, line_slices(params, ancestors)), grain="lines")
    names = slice_names(params)
    metrics = slice_metrics(restrict_daily(daily, population), params.calc_dt, LINE_METRICS,
                            drop_invalid=False)
    cat_ok = drop_condition(metrics, LINE_METRICS)
    price_ok = drop_condition(metrics, PRICE_METRICS)
    return metrics.where((F.col("slice").isin(list(names.categories)) & cat_ok)
                         | (F.col("slice").isin(list(names.prices)) & price_ok))


def drop_condition(df: DataFrame, columns) -> Column:
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in columns:
        v = F.col(c)
        cond = cond & v.isNotNull() & (v >= 0)
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(v)
    return cond


def window_features(receipt_metrics: DataFrame, params: FeatureParams) -> DataFrame:
    names = slice_names(params)
    return pivot_slices(receipt_metrics, names.window, RECEIPT_METRICS, require=params.long.suffix)


def format_features(receipt_metrics: DataFrame, params: FeatureParams) -> DataFrame:
    return pivot_slices(receipt_metrics, slice_names(params).formats, RECEIPT_METRICS)


def category_features(line_metrics: DataFrame, params: FeatureParams) -> DataFrame:
    return pivot_slices(line_metrics, slice_names(params).categories, LINE_METRICS)


def price_features(line_metrics: DataFrame, params: FeatureParams) -> DataFrame:
    return pivot_slices(line_metrics, slice_names(params).prices, PRICE_METRICS)


def _column_order(names: SliceNames) -> list[str]:
    cols = []
    for s in names.window:
        cols += [f"{m}_{s}" for m in RECEIPT_METRICS]
    for s in names.formats:
        cols += [f"{m}_{s}" for m in RECEIPT_METRICS]
    for s in names.categories:
        cols += [f"{m}_{s}" for m in LINE_METRICS]
    for s in names.prices:
        cols += [f"{m}_{s}" for m in PRICE_METRICS]
    return cols


@dataclass
class FeatureMatrix:
    """The wide matrix and the fitted state needed to rebuild it identically."""

    frame: DataFrame
    segment_fills: dict[str, int | None]
    columns: list[str]


def feature_matrix(tables: RetailTables, population: DataFrame, campaign: Campaign,
                   params: FeatureParams, *, segment_fills: dict[str, int | None] | None = None,
                   ) -> FeatureMatrix:
    """Profile, behaviour and segment features for a population, one row per customer.

    ``segment_fills`` from training are reused when given; otherwise they are
    computed from this population.
    """
    return feature_matrices(tables, [("matrix", campaign, population)], params,
                            segment_fills={"matrix": segment_fills})["matrix"]


def feature_matrices(tables: RetailTables, members, params: FeatureParams, *,
                     segment_fills: dict | None = None) -> dict[str, FeatureMatrix]:
    """Feature matrices for several (key, campaign, population) category sets at once.

    Nothing but the category and price families depends on the category set,
    so profile, home region, receipt families and segment clusters are built
    and stored once over the union of the populations, and the line facts are read and
    aggregated once with every set's category and price slices tagged
    side by side.  Each set's matrix is then its population's rows of the
    shared parts joined to its own line families; segment fill values are
    per set (given, or computed from that set's population).
    """
    members = list(members)
    segment_fills = segment_fills or {}
    single = len(members) == 1
    union = members[0][2] if single else reduce(
        lambda a, b: a.unionByName(b), [distinct_ids(p) for _, _, p in members]).distinct()
    regions = home_region(tables.receipts, tables.stores, union, params.calc_dt, params.home_region_days)
    profile = customer_profile(tables.customers, regions, union, params.calc_dt)
    rmetrics = receipt_slice_metrics(tables, union, params)
    names = slice_names(params)
    receipt_wide = pivot_families(rmetrics, [(names.window, RECEIPT_METRICS), (names.formats, RECEIPT_METRICS)],
                                  require=params.long.suffix)
    lmetrics = line_slice_metrics_many(tables, union, params, [(f"s{i}", c) for i, (_, c, _) in enumerate(members)])
    seg_cols = [f"dna_cluster_{s}" for _, s in params.segment_formats]
    seg_pivot = segment_pivot(tables.segments, tables.customers, union, params.segment_formats)
    if not single:
        with ThreadPoolExecutor(4) as pool:  # side by side, the longest first: each has stages too small for a whole cluster
            lmetrics, receipt_wide, profile, seg_pivot = pool.map(
                lambda df: stored(df, "shared-features"), (lmetrics, receipt_wide, profile, seg_pivot))
    behaviour = _column_order(names)
    out: dict[str, FeatureMatrix] = {}
    for i, (key, _, population) in enumerate(members):
        tag = f"s{i}"
        fam = [([f"{s}__{tag}" for s in names.categories], LINE_METRICS),
               ([f"{s}__{tag}" for s in names.prices], PRICE_METRICS)]
        wide = pivot_families(lmetrics, fam)
        line_wide = wide.select("customer_id", *[F.col(c).alias(c[: -len(f"__{tag}")])
                                                 for c in wide.columns if c != "customer_id"])
        own_profile = profile if single else restrict_to_ids(profile, population)
        own_pivot = seg_pivot if single else restrict_to_ids(seg_pivot, population)
        segments, fills = fill_unknown_segment(own_pivot, segment_fills.get(key), seg_cols)
        matrix = (own_profile.join(receipt_wide, on="customer_id", how="inner")
                             .join(line_wide, on="customer_id", how="left")
                             .join(segments, on="customer_id", how="left"))
        types = dict(matrix.dtypes)
        numeric = ["gender_code", "cus_age", "enrollment_days", *behaviour, *seg_cols]
        cols = [F.col("customer_id"),
                *[F.coalesce(F.col(c), F.lit(0).cast(types[c])).alias(c.lower()) for c in numeric[:1]],
                F.coalesce(F.col("region"), F.lit(MISSING_REGION)).alias("region"),
                *[F.coalesce(F.col(c), F.lit(0).cast(types[c])).alias(c.lower()) for c in numeric[1:]]]
        frame = matrix.select(*cols)
        out[key] = FeatureMatrix(frame, fills, [c for c in frame.columns if c != "customer_id"])
    return out
