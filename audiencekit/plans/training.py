"""Training workflow: label every campaign, build features once per category set, fit models.

Seed lines are read once for all brand-mode campaigns (and once for all
category-mode campaigns); features are built once per distinct category set
for all of that set's labelled customers and written as a versioned dataset,
which also cuts the lineage before model fitting.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.config import Campaign, RunParams
from audiencekit.operators import extract, labels
from audiencekit.operators.features import feature_matrices
from audiencekit.operators.model import CampaignModel, train_campaign_model
from audiencekit.operators.prepare import region_codes, region_ranking
from audiencekit.sources.tables import RetailTables
from audiencekit.sources.versioned import VersionedStore, new_version

log = logging.getLogger(__name__)

SCORE_TABLE_SCHEMA = ("customer_id bigint, score double, calibrated_score double, score_type string, calc_date date, "
                      "description string, cat_name string, brand_name string")
SCORE_TABLE_COLUMNS = ("customer_id", "score", "calibrated_score", "score_type", "calc_date", "description",
                       "cat_name", "brand_name")


def slug(text: str) -> str:
    """A short path-safe name for campaign and category-set folders."""
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def set_key(campaign: Campaign) -> str:
    level, cats = campaign.category_set
    return f"l{level}:" + "|".join(cats)


def label_campaigns(tables: RetailTables, params: RunParams, campaigns) -> DataFrame:
    """Every campaign's buyers with their purchase metrics, target and threshold, from one read per mode.

    Metrics that only the other mode has are null.
    """
    campaigns = list(campaigns)
    out = []
    brand = [c for c in campaigns if c.brand_mode]
    if brand:
        seeds = extract.brand_seed_lines(tables.receipt_lines, tables.stores, tables.products, None,
                                         params.labels.window, brand, params.labels.formats)
        aff = labels.share_of_wallet(labels.brand_affinity(seeds, brand, tables.eligible_customers))
        metric = params.labels.label_metric(brand[0])
        out.append(labels.percentile_label(aff, metric, params.labels.percentile))
    category = [c for c in campaigns if not c.brand_mode]
    if category:
        formats = params.labels.category_formats or params.labels.formats
        seeds = extract.category_seed_lines(tables.receipt_lines, tables.stores, tables.products, None,
                                            params.labels.window, formats)
        aff = labels.share_of_wallet(labels.category_affinity(seeds, category, tables.eligible_customers),
                                     brand_mode=False)
        metric = params.labels.label_metric(category[0])
        out.append(labels.percentile_label(aff, metric, params.labels.percentile))
    result = out[0]
    for extra in out[1:]:
        result = result.unionByName(extra, allowMissingColumns=True)
    return result


@dataclass(frozen=True)
class Encoders:
    """What an audience's features take from training: region codes and the clusters of unknown segments."""
    region_codes: dict[str, int]
    segment_fills: dict[str, int | None]


@dataclass
class TrainingData:
    labels: DataFrame
    matrices: dict[str, DataFrame]
    region_codes: dict[str, dict[str, int]]
    segment_fills: dict[str, dict[str, int | None]]
    campaigns: tuple[Campaign, ...]
    version: str
    extra: dict = field(default_factory=dict)

    def training_set(self, campaign: Campaign) -> DataFrame:
        lab = self.labels.where(F.col("campaign") == campaign.key).select("customer_id", "target")
        return lab.join(self.matrices[set_key(campaign)], on="customer_id", how="inner")

    def encoders(self) -> dict[str, Encoders]:
        """What each campaign's scoring features take from this data."""
        return {c.key: Encoders(self.region_codes[set_key(c)], self.segment_fills[set_key(c)]) for c in self.campaigns}


def prepare_training(spark: SparkSession, tables: RetailTables, params: RunParams, store: VersionedStore,
                     *, version: str | None = None, campaigns=None, at_once: int = 4) -> TrainingData:
    """Labels per campaign and one feature matrix per category set, ``at_once`` of them side by side, saved as versions."""
    version = version or new_version()
    campaigns = tuple(campaigns or params.campaigns)
    store.save("labels", label_campaigns(tables, params, campaigns), version)
    saved_labels = store.load("labels", version)
    matrices, codes, fills = {}, {}, {}
    by_set: dict[str, list[Campaign]] = {}
    for c in campaigns:
        by_set.setdefault(set_key(c), []).append(c)
    populations = [(key, members[0],
                    saved_labels.where(F.col("campaign").isin([c.key for c in members])).select("customer_id"))
                   for key, members in by_set.items()]
    built = feature_matrices(tables, populations, params.train_features)

    def save(key: str) -> None:
        fm = built[key]
        name = f"features/{slug(key)}"
        store.save(name, fm.frame, version)
        matrices[key] = store.load(name, version)
        ranking = region_ranking(matrices[key], top_n=params.region_top_n, coverage=params.region_coverage)
        store.save(f"regions/{slug(key)}", ranking, version)
        codes[key] = region_codes(ranking)
        fills[key] = fm.segment_fills
        store.save(f"segment_fills/{slug(key)}", spark.createDataFrame(
            [(column, value) for column, value in fm.segment_fills.items()], "column string, fill int"), version)
        log.info("category set %s: features saved, %d region codes", key, len(codes[key]))

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(save, by_set))
    return TrainingData(saved_labels, matrices, codes, fills, campaigns, version)


def training_rows(data: TrainingData) -> DataFrame:
    """campaign, customer_id, target for customers with a label and a feature row."""
    parts = [data.training_set(c).select(F.lit(c.key).alias("campaign"), "customer_id", "target")
             for c in data.campaigns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_table(scores: DataFrame, campaign: Campaign, calc_dt, description: str,
                score_type: str = "predicted_score") -> DataFrame:
    """Scores with run labels: score type, as-of date, description, campaign names."""
    return scores.select(
        "customer_id", "score", "calibrated_score", F.lit(score_type).alias("score_type"),
        F.lit(calc_dt.isoformat()).cast("date").alias("calc_date"), F.lit(description).alias("description"),
        F.lit(campaign.cat_name).alias("cat_name"), F.lit(campaign.brand_name).alias("brand_name"))


def train_campaigns(data: TrainingData, params: RunParams, store: VersionedStore, *, at_once: int = 4
                    ) -> tuple[dict[str, CampaignModel], DataFrame]:
    """Fit, calibrate and save one model per campaign; score the training population and save that too.

    Fitting is a long row of short jobs that leave most of a cluster idle, so ``at_once`` campaigns
    are fitted side by side.  Their results don't depend on each other.
    """
    def fit(c: Campaign) -> tuple[CampaignModel, DataFrame]:
        key = set_key(c)
        training = data.training_set(c)
        model, _ = train_campaign_model(training, c, params.model, region_codes=data.region_codes[key],
                                        segment_fills=data.segment_fills[key])
        name = f"models/{slug(c.key)}"
        path = store.new_path(name, data.version)
        model.save(path)
        store.commit(name, data.version, path)
        return model, score_table(model.score(data.matrices[key].join(
            training.select("customer_id"), on="customer_id", how="left_semi")),
            c, params.train_features.calc_dt, params.description, "training_score")

    with ThreadPoolExecutor(at_once) as pool:
        models, tables = zip(*pool.map(fit, data.campaigns))
    store.save("training_scores", reduce(DataFrame.unionByName, tables), data.version)
    return {c.key: m for c, m in zip(data.campaigns, models)}, store.load("training_scores", data.version)


def load_encoders(store: VersionedStore, campaigns, version: str | None = None) -> dict[str, Encoders]:
    """Each campaign's region codes and segment fills from the named or latest complete training data."""
    out = {}
    for c in campaigns:
        regions, fills = f"regions/{slug(set_key(c))}", f"segment_fills/{slug(set_key(c))}"
        v = version or store.latest(fills)
        out[c.key] = Encoders(region_codes(store.load(regions, v)), {r.column: r.fill for r in store.load(fills, v).collect()})
    return out


def load_models(spark: SparkSession, store: VersionedStore, campaigns, version: str | None = None
                ) -> dict[str, CampaignModel]:
    """The named or latest complete model of each campaign."""
    out = {}
    for c in campaigns:
        name = f"models/{slug(c.key)}"
        v = version or store.latest(name)
        out[c.key] = CampaignModel.load(spark, store.path(name, v))
    return out


def load_training(spark: SparkSession, store: VersionedStore, params: RunParams, version: str,
                  models: dict[str, CampaignModel], campaigns=None) -> TrainingData:
    """Reopen the training data saved under ``version`` (labels, matrices, codes, fills)."""
    campaigns = tuple(campaigns or params.campaigns)
    saved_labels = store.load("labels", version)
    matrices, codes, fills = {}, {}, {}
    for c in campaigns:
        key = set_key(c)
        if key in matrices:
            continue
        matrices[key] = store.load(f"features/{slug(key)}", version)
        codes[key] = region_codes(store.load(f"regions/{slug(key)}", version))
        fills[key] = models[c.key].segment_fills
    return TrainingData(saved_labels, matrices, codes, fills, campaigns, version)
