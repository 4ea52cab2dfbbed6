"""Scoring workflow: audience features per category set, outliers, scores, publication."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.config import RunParams
from audiencekit.operators import outliers
from audiencekit.operators.features import feature_matrices
from audiencekit.operators.model import CampaignModel
from audiencekit.plans.training import Encoders, score_table, set_key
from audiencekit.sources.publish import publish_scores
from audiencekit.sources.staging import stored
from audiencekit.sources.tables import RetailTables
from audiencekit.sources.versioned import VersionedStore


def prepare_scoring(tables: RetailTables, params: RunParams, models: Mapping[str, CampaignModel | Encoders],
                    audience: DataFrame | None = None) -> dict[str, DataFrame]:
    """The audience's feature matrix once per category set, with training's segment fills.

    ``models`` has each campaign's model, or only what preparation needs of it.
    """
    audience = tables.audience if audience is None else audience
    members, fills = [], {}
    for c in params.campaigns:
        key = set_key(c)
        if key not in fills:
            members.append((key, c, audience))
            fills[key] = models[c.key].segment_fills
    built = feature_matrices(tables, members, params.score_features, segment_fills=fills)
    return {key: fm.frame for key, fm in built.items()}


def without_outliers(matrices: dict[str, DataFrame], params: RunParams, *, at_once: int = 4
                     ) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each category set's customers that the outlier rules keep, and its outlier funnel; needs no model."""
    def split(matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
        matrix = stored(matrix, "audience-matrix")  # fences, filter and funnel read it several times
        fitted = outliers.fences(matrix, params.outliers)
        return (outliers.remove_outliers(matrix, params.outliers, fitted=fitted),
                outliers.outlier_funnel(matrix, params.outliers, fitted=fitted))

    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(matrices, pool.map(split, matrices.values())))


def score_kept(kept: dict[str, tuple[DataFrame, DataFrame]], params: RunParams, models: dict[str, CampaignModel]
               ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Every campaign's scores of the customers that ``without_outliers`` kept; also the outlier funnel per campaign."""
    scores = [score_table(models[c.key].score(kept[set_key(c)][0]), c, params.score_features.calc_dt, params.description)
              for c in params.campaigns]
    return reduce(DataFrame.unionByName, scores), {c.key: kept[set_key(c)][1] for c in params.campaigns}


def score_campaigns(spark: SparkSession, matrices: dict[str, DataFrame], params: RunParams,
                    models: dict[str, CampaignModel]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Outlier-filtered scores of every campaign; also the outlier funnel per campaign."""
    return score_kept(without_outliers(matrices, params), params, models)


def funnel_table(funnels: dict[str, DataFrame]) -> DataFrame:
    """One row per campaign: customers before the outlier rules, dropped by each kind, and left."""
    return reduce(DataFrame.unionByName, [f.select(F.lit(key).alias("campaign"), "*") for key, f in funnels.items()])


def score_and_publish(spark: SparkSession, tables: RetailTables, params: RunParams,
                      models: dict[str, CampaignModel], store: VersionedStore, *,
                      version: str | None = None, table: str | None = None,
                      audience: DataFrame | None = None,
                      kept: dict[str, tuple[DataFrame, DataFrame]] | None = None) -> DataFrame:
    """Score ``audience`` (by default the table of that name), save the funnels and publish the scores.

    ``kept`` is the audience as ``without_outliers`` returns it, if that is already there.
    """
    if kept is None:
        kept = without_outliers(prepare_scoring(tables, params, models, audience), params)
    scores, funnels = score_kept(kept, params, models)
    version = store.save("outlier_funnels", funnel_table(funnels), version)
    return publish_scores(scores, store, version=version, table=table)


def score_audiences(spark: SparkSession, tables: RetailTables, params: RunParams, models: dict[str, CampaignModel],
                    audiences: DataFrame) -> DataFrame:
    """Scores of a separate audience per campaign, given as ``campaign`` and ``customer_id``.

    Fences come from each campaign's own audience, features of all of them from one pass over the sales.
    """
    audiences = stored(audiences.select("campaign", "customer_id"), "audiences")
    members = [(c.key, c, audiences.where(F.col("campaign") == c.key).select("customer_id")) for c in params.campaigns]
    built = feature_matrices(tables, members, params.score_features, segment_fills={c.key: models[c.key].segment_fills for c in params.campaigns})
    kept = without_outliers({c.key: built[c.key].frame for c in params.campaigns}, params)
    return reduce(DataFrame.unionByName, [
        score_kept({set_key(c): kept[c.key]}, replace(params, campaigns=(c,)), models)[0] for c in params.campaigns])


def top_per_campaign(scores: DataFrame, k: int, *, by=("cat_name", "brand_name"),
                     score: str = "calibrated_score") -> DataFrame:
    """The k best-scored customers of each campaign (ties by smaller id), with rank 1 for the best.

    The rank filter lets Spark keep only each task's top k per campaign
    before the shuffle, so a campaign's whole audience never meets in one task.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(score), F.asc("customer_id"))
    return (scores.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k)
                  .select(*by, "customer_id", score, F.col("rank").cast("int").alias("rank")))
