"""The whole run: train, score, or both, as plain calls over versioned storage."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from audiencekit.config import RunParams
from audiencekit.plans.scoring import prepare_scoring, score_and_publish, without_outliers
from audiencekit.plans.training import load_models, prepare_training, train_campaigns
from audiencekit.sources.tables import RetailTables
from audiencekit.sources.versioned import VersionedStore, new_version


def train_and_score(spark: SparkSession, tables: RetailTables, params: RunParams, store_root: str, *,
                    mode: str = "both", version: str | None = None, model_version: str | None = None,
                    table: str | None = None, audience: DataFrame | None = None) -> DataFrame | None:
    """Run training, scoring or both; returns the published scores when scoring ran.

    Training saves labels, features, region codes and models under one new
    version; scoring loads the named or latest complete model version.  Giving
    the same ``version`` again after a stop replaces that version's outputs,
    so the final published table is the same as an uninterrupted run's.
    ``audience`` (``customer_id``, may repeat) chooses whom to score; by
    default the table ``audience``.  In a run of both, its features are built
    while the models are fitted, as they need only training's encoders.
    """
    if mode not in ("train", "score", "both"):
        raise ValueError(f"unknown run mode {mode!r}")
    store = VersionedStore(spark, store_root)
    version = version or new_version()
    kept = None
    if mode in ("train", "both"):
        data = prepare_training(spark, tables, params, store, version=version)
        with ThreadPoolExecutor(1) as pool:
            if mode == "both":
                kept = pool.submit(lambda: without_outliers(prepare_scoring(tables, params, data.encoders(), audience), params))
            train_campaigns(data, params, store)
        model_version = version
    if mode == "train":
        return None
    models = load_models(spark, store, params.campaigns, model_version)
    return score_and_publish(spark, tables, params, models, store, version=version, table=table,
                             audience=audience, kept=kept and kept.result())
