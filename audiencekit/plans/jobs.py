"""Named jobs over a folder of input tables, with the standard run's parameters.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
that folder and returns a DataFrame; nothing is collected.  They are the
library's entry points for scheduled runs and the reference examples of how
the operators compose.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.config import Period
from audiencekit.operators import (
    activity,
    candidates,
    evaluate,
    extract,
    features,
    labels,
    outliers,
    periods,
    prepare,
    profile,
    quality,
    sampling,
)
from audiencekit.plans import run, scoring, training
from audiencekit.session import checkpoint_dir, scratch_path
from audiencekit.sources import staging
from audiencekit.sources.publish import publish_scores
from audiencekit.sources.versioned import VersionedStore
from audiencekit.operators.prepare import conform_types, deduplicate_rows, drop_negative_rows
from audiencekit.plans import standard as S
from audiencekit.sources.tables import load_tables, read_source, read_table, table_identity


# ---------------------------------------------------------------- extraction

def valid_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sale lines of the label window with their day."""
    t = load_tables(spark, tables_dir)
    return extract.valid_sales(t.receipt_lines, S.LABEL_WINDOW).select(
        "customer_id", "receipt_id", "store_id", "ts", "operation_type", "product_id", "amount", "day")


def restrict_to_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All receipt lines of audience customers, never multiplied by repeated ids."""
    t = load_tables(spark, tables_dir)
    lines = t.receipt_lines.select("customer_id", "receipt_id", "store_id", "ts", "operation_type",
                                   "product_id", "amount")
    return extract.restrict_to_audience(lines, t.audience)


def brand_seed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible customers' valid lines in the label window in campaigns A and B's categories."""
    t = load_tables(spark, tables_dir)
    return extract.brand_seed_lines(t.receipt_lines, t.stores, t.products, t.eligible_customers,
                                    S.LABEL_WINDOW, [S.CAMPAIGN_A, S.CAMPAIGN_B])


def category_seed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-mode seeds: eligible customers' valid lines in the main formats, all products."""
    t = load_tables(spark, tables_dir)
    return extract.category_seed_lines(t.receipt_lines, t.stores, t.products, t.eligible_customers,
                                       S.LABEL_WINDOW, S.MAIN_FORMATS)


def category_ancestors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-1 parents of the hair-care categories plus gift sets."""
    t = load_tables(spark, tables_dir)
    return extract.category_ancestors(t.products, HAIR_CARE_WITH_GIFTS, level=1, from_level=2)


HAIR_CARE_WITH_GIFTS = ("Shampoo", "Hair treatment", "Conditioner", "Gift sets")


def feature_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience lines of the long window under campaign A's level-0 ancestors."""
    t = load_tables(spark, tables_dir)
    return extract.feature_lines(t.receipt_lines, t.products, t.audience, S.LONG_WINDOW, S.CAMPAIGN_A)


def feature_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience receipt headers of the long window in the main formats."""
    t = load_tables(spark, tables_dir)
    return extract.feature_receipts(t.receipts, t.stores, t.audience, S.LONG_WINDOW, S.MAIN_FORMATS)


def read_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines read through the conforming reader."""
    return read_source(spark, f"{tables_dir.rstrip('/')}/receipt_lines.parquet")


# ---------------------------------------------------------------- cleaning

CONFORM_MAP = {"customer_id": "bigint", "store_id": "int", "operation_type": "bigint",
               "amount": "double", "unknown_col": "int"}


def conform_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines with a few columns re-typed."""
    return conform_types(load_tables(spark, tables_dir).receipt_lines, CONFORM_MAP)


def drop_negative_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt headers without negative, null or NaN numbers."""
    t = load_tables(spark, tables_dir)
    return drop_negative_rows(t.receipts, ["customer_id", "store_id", "amount", "operation_type"])


def deduplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt headers with exact repeats removed."""
    return deduplicate_rows(load_tables(spark, tables_dir).receipts)


# ---------------------------------------------------------------- labels

AFFINITY_COLUMNS = ["customer_id", "rto_cat", "prd_cnt_cat", "trn_cnt_cat",
                    "rto_brand", "prd_cnt_brand", "trn_cnt_brand"]


def _brand_affinity(spark, tables_dir, campaigns, *, with_sub_brand=False) -> DataFrame:
    t = load_tables(spark, tables_dir)
    seeds = extract.brand_seed_lines(t.receipt_lines, t.stores, t.products, None, S.LABEL_WINDOW,
                                     campaigns)
    return labels.brand_affinity(seeds, campaigns, t.eligible_customers, with_sub_brand=with_sub_brand)


def brand_affinity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's category buyers with category and brand spend, lines and receipts."""
    return _brand_affinity(spark, tables_dir, [S.CAMPAIGN_A]).select(*AFFINITY_COLUMNS)


def sub_brand_affinity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's sub-brand metrics and their share of the category."""
    aff = _brand_affinity(spark, tables_dir, [S.CAMPAIGN_A], with_sub_brand=True)
    return labels.share_of_wallet(aff).select(
        "customer_id", "rto_dist", "prd_cnt_dist", "trn_cnt_dist",
        "rto_dist_ratio", "prd_cnt_dist_ratio", "trn_cnt_dist_ratio")


def _category_affinity(spark, tables_dir) -> DataFrame:
    t = load_tables(spark, tables_dir)
    seeds = extract.category_seed_lines(t.receipt_lines, t.stores, t.products, None,
                                        S.LABEL_WINDOW, S.MAIN_FORMATS)
    return labels.category_affinity(seeds, [S.CATEGORY_CAMPAIGN], t.eligible_customers)


def category_affinity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category mode: every customer's overall and hair-dye spend, lines and receipts."""
    return _category_affinity(spark, tables_dir).select(
        "customer_id", "rto", "prd_cnt", "trn_cnt", "rto_cat", "prd_cnt_cat", "trn_cnt_cat")


def share_of_wallet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's brand share of each buyer's category purchases."""
    aff = _brand_affinity(spark, tables_dir, [S.CAMPAIGN_A])
    return labels.share_of_wallet(aff).select(
        "customer_id", "rto_cat_brand_ratio", "prd_cnt_cat_brand_ratio", "trn_cnt_cat_brand_ratio")


def _campaign_a_labels(spark, tables_dir, *, approximate=False) -> DataFrame:
    aff = labels.share_of_wallet(_brand_affinity(spark, tables_dir, [S.CAMPAIGN_A]))
    return labels.percentile_label(aff, "rto_brand", S.LABELS.percentile, approximate=approximate)


def percentile_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's core buyers: rto_brand at or above the 30th percentile of its positive values."""
    return _campaign_a_labels(spark, tables_dir).select("customer_id", "target", "threshold")


def approx_percentile_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same label with an approximate threshold, for very large label populations."""
    return _campaign_a_labels(spark, tables_dir, approximate=True).select(
        "customer_id", "target", "threshold")


def label_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class sizes, positive metric count and threshold of campaign A's labels."""
    return labels.label_distribution(_campaign_a_labels(spark, tables_dir), "rto_brand")


def brand_buyer_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A from raw tables: affinity, brand shares and the core-buyer label."""
    return _campaign_a_labels(spark, tables_dir).select(
        *AFFINITY_COLUMNS, "rto_cat_brand_ratio", "prd_cnt_cat_brand_ratio", "trn_cnt_cat_brand_ratio",
        "target")


def category_buyer_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category mode from raw tables: share of spend in hair dye and its percentile label."""
    aff = labels.share_of_wallet(_category_affinity(spark, tables_dir), brand_mode=False)
    lab = labels.percentile_label(aff, "rto_cat_ratio", S.CATEGORY_LABELS.percentile)
    return lab.select("customer_id", "rto", "prd_cnt", "trn_cnt", "rto_cat", "prd_cnt_cat",
                      "trn_cnt_cat", "rto_cat_ratio", "prd_cnt_cat_ratio", "trn_cnt_cat_ratio", "target")


def multi_campaign_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns A, B and C labelled from one read of the seed lines."""
    campaigns = [S.CAMPAIGN_A, S.CAMPAIGN_B, S.CAMPAIGN_C]
    lab = labels.percentile_label(_brand_affinity(spark, tables_dir, campaigns), "rto_brand",
                                  S.LABELS.percentile)
    return lab.select("campaign", "customer_id", "rto_brand", "target", "threshold")


def campaign_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every brand in every category with its buyers and core buyers, to find campaigns worth running."""
    t = load_tables(spark, tables_dir)
    seeds = extract.category_seed_lines(t.receipt_lines, t.stores, t.products, t.eligible_customers, S.LABEL_WINDOW, ())
    return candidates.campaign_candidates(seeds, percentile=S.LABELS.percentile)


# ---------------------------------------------------------------- activity features

def _audience_lines(t, window, products_filter=None):
    facts = extract.valid_sales(t.receipt_lines, window)
    if products_filter is not None:
        prod = t.products.where(products_filter).select("product_id")
        facts = facts.join(extract.dimension(prod), on="product_id", how="inner")
    return facts


def daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per audience customer and day: spend, distinct receipts and lines of valid sales."""
    t = load_tables(spark, tables_dir)
    daily = activity.daily_activity(_audience_lines(t, S.LONG_WINDOW), grain="lines", keys=["customer_id"])
    return extract.restrict_to_ids(daily, t.audience).select(
        "customer_id", "day", F.col("rto").cast("double").alias("rto"), "trn_cnt", "prd_cnt")


def purchase_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since each audience customer's previous active day."""
    t = load_tables(spark, tables_dir)
    daily = activity.daily_activity(_audience_lines(t, S.LONG_WINDOW), grain="lines", keys=["customer_id"])
    daily = activity.restrict_daily(daily, t.audience)
    return activity.purchase_gaps(daily, ["customer_id"]).select("customer_id", "day", "days_btw")


def _single_slice(facts, population, grain, calc_dt, metrics):
    daily = activity.daily_activity(facts, grain=grain, keys=["customer_id"])
    return activity.slice_metrics(activity.restrict_daily(daily, population), calc_dt, metrics,
                                  keys=["customer_id"])


def receipt_rfm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten receipt metrics per audience customer over November in the main formats."""
    t = load_tables(spark, tables_dir)
    facts = extract.feature_receipts(t.receipts, t.stores, None, S.SHORT_WINDOW, S.MAIN_FORMATS, dedupe=False)
    out = _single_slice(facts, t.audience, "receipts", S.TRAIN_CALC_DT, activity.RECEIPT_METRICS)
    return out.select("customer_id", *activity.RECEIPT_METRICS)


def line_rfm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen line metrics per audience customer for the 'Hair care' level-1 slice."""
    t = load_tables(spark, tables_dir)
    facts = _audience_lines(t, S.LONG_WINDOW, F.col("category_l1") == "Hair care")
    out = _single_slice(facts, t.audience, "lines", S.TRAIN_CALC_DT, activity.LINE_METRICS)
    return out.select("customer_id", *activity.LINE_METRICS)


def price_tier_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active days, spend and lines per audience customer for tier 2 of 'Beauty & care'."""
    t = load_tables(spark, tables_dir)
    facts = _audience_lines(t, S.LONG_WINDOW,
                            (F.col("price_tier") == 2) & (F.col("category_l0") == "Beauty & care"))
    out = _single_slice(facts, t.audience, "lines", S.TRAIN_CALC_DT, activity.PRICE_METRICS)
    return out.select("customer_id", *activity.PRICE_METRICS)


def window_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt metrics of the long (3m) and short (1m) windows side by side."""
    t = load_tables(spark, tables_dir)
    m = features.receipt_slice_metrics(t, t.audience, S.TRAIN_FEATURES)
    return features.window_features(m, S.TRAIN_FEATURES)


def format_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt metrics per store format over the short window."""
    t = load_tables(spark, tables_dir)
    m = features.receipt_slice_metrics(t, t.audience, S.TRAIN_FEATURES)
    return features.format_features(m, S.TRAIN_FEATURES)


def category_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line metrics for campaign A's ancestors at levels 1 and 0."""
    t = load_tables(spark, tables_dir)
    m = features.line_slice_metrics(t, t.audience, S.TRAIN_FEATURES, S.CAMPAIGN_A)
    return features.category_features(m, S.TRAIN_FEATURES)


def price_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per price tier and ancestor level of campaign A's category."""
    t = load_tables(spark, tables_dir)
    m = features.line_slice_metrics(t, t.audience, S.TRAIN_FEATURES, S.CAMPAIGN_A)
    return features.price_features(m, S.TRAIN_FEATURES)


YEAR_2025 = (datetime.date(2025, 1, 1), datetime.date(2026, 1, 1))


def assign_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of 2025 tagged with their calendar month."""
    t = load_tables(spark, tables_dir)
    facts = extract.valid_sales(t.receipt_lines, Period(*YEAR_2025))
    return periods.assign_periods(facts, *YEAR_2025).select(
        "customer_id", "receipt_id", "product_id", "ts", "amount", "period_start", "period_end")


def monthly_rfm_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt metrics per audience customer for every month of 2025, as of each month's end."""
    t = load_tables(spark, tables_dir)
    facts = extract.feature_receipts(t.receipts, t.stores, None, Period(*YEAR_2025), S.MAIN_FORMATS,
                                     dedupe=False)
    tagged = periods.assign_periods(facts, *YEAR_2025).withColumnRenamed("period_start", "slice")
    daily = activity.daily_activity(tagged, grain="receipts")
    out = activity.slice_metrics(activity.restrict_daily(daily, t.audience),
                                 F.add_months(F.col("slice"), 1), activity.RECEIPT_METRICS)
    return out.select("customer_id", F.col("slice").alias("period_start"), *activity.RECEIPT_METRICS)


# ---------------------------------------------------------------- profile

def home_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each audience customer's region of most receipts in the 60 days before 2025-12-01."""
    t = load_tables(spark, tables_dir)
    return profile.home_region(t.receipts, t.stores, t.audience, S.SCORE_CALC_DT)


def customer_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender, home region, age and tenure of audience customers at 2025-12-01."""
    t = load_tables(spark, tables_dir)
    regions = profile.home_region(t.receipts, t.stores, t.audience, S.SCORE_CALC_DT)
    return profile.customer_profile(t.customers, regions, t.audience, S.SCORE_CALC_DT)


def segment_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest cluster per audience customer in formats МД, МК, БФ."""
    t = load_tables(spark, tables_dir)
    return profile.segment_pivot(t.segments, t.customers, t.audience, S.SEGMENT_FORMATS)


def segment_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's clusters per store format over time, to know the one current on any day."""
    return profile.segment_history(read_table(spark, tables_dir, "segment_assignments"),
                                   read_table(spark, tables_dir, "customers"))


def fill_unknown_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment clusters with each missing value set to its column's maximum + 1."""
    pivot = segment_pivot_job(spark, tables_dir)
    filled, _ = profile.fill_unknown_segment(pivot)
    return filled


# ---------------------------------------------------------------- feature matrix, regions, outliers

def audience_matrix(spark: SparkSession, tables_dir: str, campaign=S.CAMPAIGN_A) -> DataFrame:
    """The audience's feature matrix for a campaign's category set, as of the scoring date."""
    t = load_tables(spark, tables_dir)
    return features.feature_matrix(t, t.audience, campaign, S.SCORE_FEATURES).frame


def training_matrix(spark: SparkSession, tables_dir: str, campaign=S.CAMPAIGN_A,
                    labelled: DataFrame | None = None) -> DataFrame:
    """The feature matrix of a campaign's labelled customers, as of the training date.

    ``labelled`` holds them if they are known already.  They are written first: every slice of the
    features is restricted to them, and would otherwise label them again.
    """
    t = load_tables(spark, tables_dir)
    if labelled is None:
        labelled = staging.stored(_brand_affinity(spark, tables_dir, [campaign]).select("customer_id"), "labelled")
    return features.feature_matrix(t, labelled, campaign, S.TRAIN_FEATURES).frame


def feature_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 109-feature matrix of the audience for campaign A's category set."""
    return audience_matrix(spark, tables_dir)


def region_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home regions of campaign A's labelled customers ranked by customer count, top 100 coded."""
    return prepare.region_ranking(training_matrix(spark, tables_dir), top_n=100, coverage=1.0)


def encode_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audience matrix's regions replaced by campaign A's training codes."""
    codes = prepare.region_codes(region_ranking_job(spark, tables_dir))
    return prepare.encode_region(audience_matrix(spark, tables_dir), codes).select("customer_id", "region_code")


def tenure_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience matrix rows registered at least 60 days before the scoring date."""
    m = audience_matrix(spark, tables_dir)
    return m.where(F.col("enrollment_days") >= S.OUTLIERS.min_enrollment).select("customer_id", "enrollment_days")


FENCED = ("enrollment_days", "rto_1m", "avg_daily_bill_1m", "trn_days_1m")


def fence_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audience matrix's fenced columns, written once: quantiles and counts read them several times."""
    path = scratch_path(spark, "fence-inputs")
    audience_matrix(spark, tables_dir).select("customer_id", *FENCED).write.parquet(path)
    return spark.read.parquet(path)


def _fence_job(spark, tables_dir, make):
    m = fence_inputs(spark, tables_dir)
    return outliers.fence_report(m, make(m))


def iqr_fence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-IQR fences of rto_1m and avg_daily_bill_1m over the audience matrix."""
    return _fence_job(spark, tables_dir, lambda m: [outliers.iqr_fence(m, "rto_1m", 2.0),
                                                    outliers.iqr_fence(m, "avg_daily_bill_1m", 2.0)])


def approx_outlier_fences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-IQR fences from approximate quartiles."""
    return _fence_job(spark, tables_dir,
                      lambda m: [outliers.iqr_fence(m, "rto_1m", 2.0, approximate=True),
                                 outliers.iqr_fence(m, "avg_daily_bill_1m", 2.0, approximate=True)])


def log_sigma_fence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-normal fence of rto_1m over the audience matrix."""
    return _fence_job(spark, tables_dir, lambda m: [outliers.log_sigma_fence(m, "rto_1m")])


def daily_bill_fence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fence of avg_daily_bill_1m paired with rto_1m's log-normal upper bound."""
    return _fence_job(spark, tables_dir, lambda m: [
        outliers.daily_bill_fence(m, "avg_daily_bill_1m", outliers.log_sigma_fence(m, "rto_1m"))])


def visit_days_fence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-and-a-half-IQR fence of trn_days_1m over the audience matrix."""
    return _fence_job(spark, tables_dir, lambda m: [outliers.iqr_fence(m, "trn_days_1m", 1.5)])


def remove_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience matrix rows passing tenure and the IQR fences of rto_1m and avg_daily_bill_1m."""
    m = fence_inputs(spark, tables_dir)
    return outliers.remove_outliers(m, S.OUTLIERS).select(
        "customer_id", "enrollment_days", "rto_1m", "avg_daily_bill_1m")


def outlier_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience rows before filtering, dropped by tenure, dropped by fences and remaining."""
    m = fence_inputs(spark, tables_dir)
    return outliers.outlier_funnel(m, S.OUTLIERS)


# ---------------------------------------------------------------- runs, models and sinks

def run_store(spark: SparkSession, tables_dir: str, params=S.STANDARD_RUN, purpose: str = "standard"):
    """The versioned store of runs over these tables and parameters, in the shared folder.

    Once a table changes, its runs go to a new store, so that no job uses models of older data.
    """
    fingerprint = training.slug(f"{tables_dir.rstrip('/')}|{table_identity(spark, tables_dir)}|{purpose}|{params!r}")
    return VersionedStore(spark, f"{checkpoint_dir(spark)}/audiencekit-runs/{fingerprint}")


def fitted_run(spark: SparkSession, tables_dir: str, params=S.STANDARD_RUN, purpose: str = "standard"):
    """Training data and models fitted on these inputs now, whatever earlier runs have stored."""
    store = run_store(spark, tables_dir, params, purpose)
    data = training.prepare_training(spark, load_tables(spark, tables_dir), params, store)
    models, _ = training.train_campaigns(data, params, store)
    return data, models


def trained_run(spark: SparkSession, tables_dir: str, params=S.STANDARD_RUN, purpose: str = "standard"):
    """Models of the latest complete training run over these inputs; trains one when there is none."""
    t = load_tables(spark, tables_dir)
    store = run_store(spark, tables_dir, params, purpose)
    try:
        models = training.load_models(spark, store, params.campaigns)
        version = store.latest(f"models/{training.slug(params.campaigns[0].key)}")
        data = training.load_training(spark, store, params, version, models)
    except FileNotFoundError:
        data, models = fitted_run(spark, tables_dir, params, purpose)
    return t, store, data, models


def saved_encoders(spark: SparkSession, tables_dir: str, params=S.STANDARD_RUN) -> tuple[VersionedStore, str, dict[str, training.Encoders]]:
    """Region codes and segment fills of the latest training data over these tables; prepares it when there is none."""
    store = run_store(spark, tables_dir)
    try:
        version = store.latest("labels")
        return store, version, training.load_encoders(store, params.campaigns, version)
    except FileNotFoundError:
        version = training.prepare_training(spark, load_tables(spark, tables_dir), params, store).version
        return store, version, training.load_encoders(store, params.campaigns, version)


def prepare_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and feature matrices of campaigns A and B: customers with both, and their target."""
    t = load_tables(spark, tables_dir)
    store = run_store(spark, tables_dir)
    data = training.prepare_training(spark, t, S.STANDARD_RUN, store)
    return training.training_rows(data)


def train_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save campaigns A and B's models; the training population's scores."""
    t = load_tables(spark, tables_dir)
    store = run_store(spark, tables_dir)
    data = training.prepare_training(spark, t, S.STANDARD_RUN, store)
    return training.train_campaigns(data, S.STANDARD_RUN, store)[1]


def score_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier-filtered audience scores of campaigns A and B, published as a whole."""
    t, store, data, models = trained_run(spark, tables_dir)
    matrices = scoring.prepare_scoring(t, S.STANDARD_RUN, models)
    scores, funnels = scoring.score_campaigns(spark, matrices, S.STANDARD_RUN, models)
    version = store.save("scores", scores)
    store.save("outlier_funnels", scoring.funnel_table(funnels), version)
    publish_scores(store.load("scores", version), store, version=version)
    return store.load("scores", version)


def train_and_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run for campaigns A and B: train, save, score, publish."""
    t = load_tables(spark, tables_dir)
    return run.train_and_score(spark, t, S.STANDARD_RUN, run_store(spark, tables_dir, purpose="full").root)


def _campaign_a(spark, tables_dir):
    t, store, data, models = trained_run(spark, tables_dir)
    return t, data, models[S.CAMPAIGN_A.key]


def _holdout_scores(data, model, campaign) -> DataFrame:
    ts = data.training_set(campaign)
    split = sampling.stratified_split(ts.select("customer_id", "target"), fraction=S.STANDARD_RUN.model.holdout_fraction,
                                      seed=S.STANDARD_RUN.model.split_seed)
    holdout = ts.join(split.where(F.col("part") == "holdout").select("customer_id"), on="customer_id",
                      how="left_semi")
    return model.raw_scores(holdout).select("customer_id", "target", "score")


def fit_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's boosted trees fitted on the 80% part; scores of the held-out 20%."""
    data, models = fitted_run(spark, tables_dir, replace(S.STANDARD_RUN, campaigns=(S.CAMPAIGN_A,)))
    return _holdout_scores(data, models[S.CAMPAIGN_A.key], S.CAMPAIGN_A)


def holdout_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out AUC and class counts of each campaign model."""
    data, models = fitted_run(spark, tables_dir)
    rows = []
    for c in S.STANDARD_RUN.campaigns:
        h = _holdout_scores(data, models[c.key], c).cache()
        counts = h.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("target") == 1).alias("p")).first()
        rows.append((c.key, int(counts["n"]), int(counts["p"]), float(evaluate.auc(h))))
        h.unpersist()
    return spark.createDataFrame(rows, "campaign string, holdout_rows bigint, holdout_positives bigint, auc double")


def predict_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's saved model applied to the outlier-filtered audience matrix."""
    t, _, model = _campaign_a(spark, tables_dir)
    matrix = features.feature_matrix(t, t.audience, S.CAMPAIGN_A, S.SCORE_FEATURES,
                                     segment_fills=model.segment_fills).frame.cache()
    kept = outliers.remove_outliers(matrix, S.OUTLIERS)
    return model.score(kept)


def model_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's model scores before and after a save to a fresh path and a reload."""
    from audiencekit.operators.model import CampaignModel

    _, data, model = _campaign_a(spark, tables_dir)
    rows = data.training_set(S.CAMPAIGN_A)
    before = model.score(rows)
    path = scratch_path(spark, "model-roundtrip")
    model.save(path)
    after = CampaignModel.load(spark, path).score(rows)
    return (before.withColumnRenamed("score", "score_before").withColumnRenamed("calibrated_score", "calibrated_before")
                  .join(after.withColumnRenamed("score", "score_after")
                             .withColumnRenamed("calibrated_score", "calibrated_after"), on="customer_id")
                  .select("customer_id", "score_before", "score_after", "calibrated_before", "calibrated_after"))


def _training_set_a(spark, tables_dir) -> DataFrame:
    labelled = staging.stored(_campaign_a_labels(spark, tables_dir).select("customer_id", "target"), "labelled")
    return prepare.training_set(labelled, training_matrix(spark, tables_dir, S.CAMPAIGN_A, labelled.select("customer_id")))


def training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's labelled customers with their target and features, as the model is fitted on them."""
    return _training_set_a(spark, tables_dir)


def undersample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's training set with the majority class sampled down to the minority size."""
    ts = _training_set_a(spark, tables_dir).select("customer_id", "target")
    return sampling.undersample(ts, seed=42).select("customer_id", "target", "part")


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's training set split 80/20 within each class."""
    ts = _training_set_a(spark, tables_dir).select("customer_id", "target")
    return sampling.stratified_split(ts, fraction=0.2, seed=27).select("customer_id", "target", "part")


def out_of_fold_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced-sample customers scored by the fold model that never saw them; leftovers by the final model."""
    from audiencekit.operators.model import assemble, fit_classifier, model_inputs, positive_probability

    store, version, encoders = saved_encoders(spark, tables_dir)
    data = training.load_training(spark, store, S.STANDARD_RUN, version, encoders)
    ts = data.training_set(S.CAMPAIGN_A)
    parts = sampling.undersample(ts.select("customer_id", "target"), seed=42)
    folds = sampling.stratified_folds(parts.where(F.col("part") == "sample"), 2, seed=42)
    cols = model_inputs(ts.columns)
    codes = encoders[S.CAMPAIGN_A.key].region_codes
    params = S.STANDARD_RUN.model
    trees = params.tree_count(S.CAMPAIGN_A)
    with_fold = assemble(ts.join(folds.select("customer_id", "fold"), on="customer_id", how="left")
                           .join(parts.select("customer_id", "part"), on="customer_id"), cols, codes).cache()

    def score(fitted_on, scored):
        return positive_probability(fit_classifier(with_fold.where(fitted_on), params, trees).transform(with_fold.where(scored)))

    with ThreadPoolExecutor(3) as pool:  # each fit is a long row of short jobs
        result = reduce(DataFrame.unionByName, pool.map(score, ("fold = 1", "fold = 0", "part = 'sample'"),
                                                        ("fold = 0", "fold = 1", "part = 'leftover'")))
    return result.select("customer_id", "target", F.col("fold").cast("int").alias("fold"), "score")


def category_mode_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category-mode model for hair dye: share-of-spend labels and 400 boosted trees."""
    params = S.CATEGORY_RUN
    t = load_tables(spark, tables_dir)
    store = run_store(spark, tables_dir, params, purpose="category")
    data = training.prepare_training(spark, t, params, store)
    models, scores = training.train_campaigns(data, params, store)
    labels_ = data.labels.select("customer_id", "target")
    return scores.join(labels_, on="customer_id").select("customer_id", "target", "score", "calibrated_score")


def stage_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign A's feature lines staged as a bucketed table, read back, then dropped."""
    t = load_tables(spark, tables_dir)
    lines = extract.feature_lines(t.receipt_lines, t.products, t.audience, S.LONG_WINDOW, S.CAMPAIGN_A)
    name = f"stage_feature_lines_{uuid.uuid4().hex[:8]}"
    checkpoint_dir(spark)
    with staging.staged(lines, name) as table:
        kept = table.checkpoint()
    return kept


def versioned_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids saved as a new dataset version and loaded back as the latest version."""
    t = load_tables(spark, tables_dir)
    store = VersionedStore(spark, scratch_path(spark, "datasets"))
    store.save("customers", t.customers.select("customer_id"))
    return store.load("customers")


# ---------------------------------------------------------------- ingestion and data quality

def ingest_receipt_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw receipt lines validated, written by day, bad rows quarantined; rows per day and reason."""
    from audiencekit.sources.ingest import ingest_receipt_lines

    root = scratch_path(spark, "ingest-lines")
    return ingest_receipt_lines(spark, f"{tables_dir.rstrip('/')}/receipt_lines.parquet",
                                f"{root}/clean", f"{root}/quarantine")


def ingest_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw receipt headers deduplicated, validated and upserted by receipt id."""
    from audiencekit.sources.ingest import ingest_receipts

    store = VersionedStore(spark, scratch_path(spark, "ingest-receipts"))
    return ingest_receipts(spark, f"{tables_dir.rstrip('/')}/receipts.parquet", store)


def reconcile_receipt_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose header total disagrees with their lines, or that lack lines or a header."""
    t = load_tables(spark, tables_dir)
    return quality.reconcile_receipt_totals(t.receipts, t.receipt_lines)


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase day, lines loaded more than two days late."""
    t = load_tables(spark, tables_dir)
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return quality.late_arrivals(t.receipt_lines, session_tz=tz)


def approx_receipt_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct receipts and purchase days per customer over the long window."""
    t = load_tables(spark, tables_dir)
    return quality.approx_receipt_counts(t.receipt_lines, S.LONG_WINDOW)
