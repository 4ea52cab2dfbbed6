"""Fact extraction: valid sales, audience restriction, seed and feature facts.

Dimension tables (stores, products) are joined by broadcast only after their
row count has been checked against ``DIMENSION_BROADCAST_ROWS``; above it the
join is left to the planner (sort-merge or adaptive broadcast).  Audiences
and eligibility lists grow with the data and are never broadcast blindly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.config import Campaign, Period
from audiencekit.functions.columns import day_of, distinct_ids, is_valid_sale

DIMENSION_BROADCAST_ROWS = 2_000_000

SEED_COLUMNS = ("customer_id", "receipt_id", "product_id", "amount", "day", "store_format")
PRODUCT_ATTRIBUTES = ("category_l0", "category_l1", "category_l2", "manufacturer", "brand",
                      "sub_brand", "price_tier")


def dimension(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark a dimension table for broadcast when its checked size allows it.

    Above the bound the join is left to the planner (sort-merge, or an
    adaptive broadcast if the filtered side turns out small at run time).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


POPULATION_BROADCAST_ROWS = 2_000_000


def restrict_to_ids(df: DataFrame, population: DataFrame, column: str = "customer_id") -> DataFrame:
    """Rows of ``df`` whose id is in ``population`` (each row once), for customer-grain inputs.

    A population of checked, bounded size is broadcast as a semi join, which
    the optimizer may push down to the raw facts as a cheap filter.  A larger
    one is inner-joined on its distinct ids at the caller's (already
    aggregated) grain: the optimizer never moves that join below an
    aggregation, so raw facts are not shuffled by customer and a very large
    customer is never gathered in one task.
    """
    ids = distinct_ids(population, column)
    if ids.count() <= POPULATION_BROADCAST_ROWS:
        return df.join(F.broadcast(ids), on=column, how="left_semi")
    return df.join(ids, on=column, how="inner")


def valid_sales(lines: DataFrame, period: Period | None = None) -> DataFrame:
    """Sale rows of real customers in real stores inside [begin, end), plus ``day``.

    Works for receipt lines and receipt headers alike; repeats are kept.
    """
    begin, end = (period.begin, period.end) if period else (None, None)
    return lines.where(is_valid_sale(begin, end)).withColumn("day", day_of("ts"))


def restrict_to_audience(facts: DataFrame, audience: DataFrame) -> DataFrame:
    """Rows whose customer is in the audience, each once however often it is listed.

    A semi join never multiplies rows, so the audience needs no distinct first; an aggregation
    there would keep Spark from splitting the partition of a customer with very many rows.
    """
    return facts.join(audience.select("customer_id"), on="customer_id", how="left_semi")


def category_ancestors(products: DataFrame, categories: Iterable[str], *, level: int,
                       from_level: int = 2) -> DataFrame:
    """Distinct non-null ``category_l<level>`` names above a category set at ``from_level``."""
    col = f"category_l{level}"
    return (products.where(F.col(f"category_l{from_level}").isin(list(categories)))
                    .select(F.col(col).alias("category_name"))
                    .where(F.col("category_name").isNotNull())
                    .distinct())


def ancestor_names(products: DataFrame, campaign: Campaign, level: int) -> list[str]:
    """The ancestor names as a list; bounded by the size of the category tree."""
    if level == campaign.category_level:
        return list(campaign.categories)
    rows = category_ancestors(products, campaign.categories, level=level,
                              from_level=campaign.category_level).collect()
    return sorted(r["category_name"] for r in rows)


def _product_columns(products: DataFrame) -> list[str]:
    return [c for c in products.columns if c != "product_name"]


def brand_seed_lines(lines: DataFrame, stores: DataFrame, products: DataFrame,
                     eligible: DataFrame | None, window: Period,
                     campaigns: Sequence[Campaign], formats: Sequence[str] = ()) -> DataFrame:
    """Valid lines in the label window whose product is in any campaign's categories.

    With ``eligible`` the lines are limited to eligible customers.  Stores are
    inner-joined (any format unless ``formats`` is given) so the format comes
    along; the products' attributes are attached as stored.
    """
    cond = None
    for c in campaigns:
        this = F.col(c.category_column).isin(list(c.categories))
        cond = this if cond is None else (cond | this)
    seed_products = products.where(cond).select(*_product_columns(products))
    return _seed_lines(lines, stores, seed_products, eligible, window, formats)


def campaign_buyers(lines: DataFrame, products: DataFrame, campaigns: Sequence[Campaign], window: Period) -> DataFrame:
    """``campaign``, ``customer_id`` and ``bought_brand`` for every buyer of a campaign's categories.

    One row per buyer, from one pass over the valid lines of ``window``.  Names are compared exactly;
    amounts, stores' formats and eligibility don't matter.
    """
    in_set = lambda c: F.col(c.category_column).isin(list(c.categories))
    brand = lambda c: F.coalesce(F.col(c.brand_column).isin(list(c.brands)), F.lit(False))
    kinds = products.select("product_id", F.filter(F.array(*[
        F.when(in_set(c), F.struct(F.lit(c.key).alias("campaign"), brand(c).alias("brand"))) for c in campaigns]), lambda x: x.isNotNull()).alias("of"))
    bought = valid_sales(lines, window).select("customer_id", "product_id").join(dimension(kinds.where(F.size("of") > 0)), "product_id")
    return (bought.select("customer_id", F.explode("of").alias("of")).groupBy("of.campaign", "customer_id")
            .agg(F.max("of.brand").alias("bought_brand")))


def category_seed_lines(lines: DataFrame, stores: DataFrame, products: DataFrame,
                        eligible: DataFrame | None, window: Period,
                        formats: Sequence[str]) -> DataFrame:
    """Category-mode seeds: valid lines over all products, in the given store formats."""
    return _seed_lines(lines, stores, products.select(*_product_columns(products)), eligible,
                       window, formats)


def _seed_lines(lines, stores, seed_products, eligible, window, formats) -> DataFrame:
    store_dim = stores.select(F.col("store_id").cast("long").alias("store_id"), "store_format")
    if formats:
        store_dim = store_dim.where(F.col("store_format").isin(list(formats)))
    facts = valid_sales(lines, window).select(
        "customer_id", "receipt_id", "product_id", "amount", "day", "store_id")
    if eligible is not None:
        facts = restrict_to_audience(facts, eligible)
    attrs = [c for c in seed_products.columns if c != "product_id"]
    return (facts.join(dimension(store_dim), on="store_id", how="inner")
                 .join(dimension(seed_products), on="product_id", how="inner")
                 .select(*SEED_COLUMNS, *attrs))


def feature_lines(lines: DataFrame, products: DataFrame, audience: DataFrame | None,
                  window: Period, campaign: Campaign | Sequence[Campaign]) -> DataFrame:
    """Valid lines in the window for products under the category's level-0 ancestors.

    Several campaigns may be given; their level-0 ancestors are united.  No
    store join: every store id above 0 counts.
    """
    campaigns = [campaign] if isinstance(campaign, Campaign) else list(campaign)
    roots = sorted({r for c in campaigns for r in ancestor_names(products, c, 0)})
    prod = (products.where(F.col("category_l0").isin(roots))
                    .select("product_id", "category_l0", "category_l1", "category_l2", "price_tier"))
    facts = valid_sales(lines, window).select("customer_id", "receipt_id", "day", "product_id", "amount")
    if audience is not None:
        facts = restrict_to_audience(facts, audience)
    return facts.join(dimension(prod), on="product_id", how="inner").select(
        "customer_id", "receipt_id", "day", "product_id", "amount",
        "category_l0", "category_l1", "category_l2", "price_tier")


def feature_receipts(receipts: DataFrame, stores: DataFrame, audience: DataFrame | None,
                     window: Period, formats: Sequence[str], *, dedupe: bool = True) -> DataFrame:
    """Valid receipt headers in the window in stores of the given formats, repeats once.

    ``dedupe=False`` leaves exact repeats for a caller that aggregates per receipt anyway.
    """
    store_dim = (stores.where(F.col("store_format").isin(list(formats)))
                       .select(F.col("store_id").cast("long").alias("store_id"), "store_format"))
    facts = valid_sales(receipts, window).select("customer_id", "receipt_id", "amount", "day", "store_id")
    if audience is not None:
        facts = restrict_to_audience(facts, audience)
    out = (facts.join(dimension(store_dim), on="store_id", how="inner")
                .select("customer_id", "receipt_id", "amount", "day", "store_format"))
    return out.dropDuplicates() if dedupe else out


def in_categories(campaign: Campaign) -> Column:
    return F.col(campaign.category_column).isin(list(campaign.categories))
