"""Campaign models: boosted trees, an isotonic calibrator and the encoders they need.

A ``CampaignModel`` carries everything scoring must reproduce from training:
the feature order, the region codes and the segment fill values, besides the
classifier and the calibrator.  They are saved together and the state file is
written last, so a folder without it never loads as a model.

Region, gender and cluster codes reach the trees as plain numbers; the
assembled vector carries no categorical metadata.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from audiencekit.config import Campaign, ModelParams
from audiencekit.functions.isotonic import rising_blocks
from audiencekit.operators.evaluate import OneClassError
from audiencekit.operators.prepare import encode_region
from audiencekit.session import checkpoint_dir

NON_FEATURES = ("customer_id", "target", "campaign", "part", "fold", "threshold")


def model_inputs(matrix_columns) -> list[str]:
    """Model feature order: every matrix column but ids and labels, region as its code."""
    out = []
    for c in matrix_columns:
        if c in NON_FEATURES or c == "region_code":
            continue
        out.append("region_code" if c == "region" else c)
    return out


def assemble(df: DataFrame, feature_columns: list[str], codes: dict[str, int]) -> DataFrame:
    if "region" in df.columns and "region_code" in feature_columns:
        df = encode_region(df, codes)
    return VectorAssembler(inputCols=feature_columns, outputCol="features").transform(df)


def fitting_tasks(rows: int, rows_per_task: int, cores: int, *, worthwhile: int = 8_000) -> int:
    """In how many tasks to read ``rows`` training rows: one per core, if each gets enough rows to be worth it.

    Every tree level is a pass over the rows, so idle cores cost time hundreds of times over.  No task
    gets more than ``rows_per_task`` rows.
    """
    return max(1, -(-rows // rows_per_task), min(cores, rows // worthwhile))


def fit_classifier(train: DataFrame, params: ModelParams, trees: int, *, label: str = "target",
                   cut_lineage: bool = True) -> GBTClassificationModel:
    """Binary boosted trees on an assembled frame; one class only is an error."""
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    if len(counts) < 2:
        raise OneClassError(f"cannot fit a classifier: training data has one class only ({list(counts)})")
    data = train.select("features", F.col(label).cast("double").alias("label"))
    partitions = fitting_tasks(sum(counts.values()), params.rows_per_task, train.sparkSession.sparkContext.defaultParallelism)
    data = data.coalesce(1) if partitions == 1 else data.repartition(partitions)
    if cut_lineage:
        checkpoint_dir(train.sparkSession)
        data = data.checkpoint()
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=trees, stepSize=params.learning_rate,
        maxDepth=params.max_depth, featureSubsetStrategy=str(params.feature_fraction),
        minInstancesPerNode=params.min_rows_per_leaf, subsamplingRate=params.subsample, seed=params.seed)
    return gbt.fit(data)


def positive_probability(scored: DataFrame, output: str = "score") -> DataFrame:
    return scored.withColumn(output, vector_to_array(F.col("probability"))[1])


def fit_calibrator(scored: DataFrame, *, score: str = "score", label: str = "target") -> IsotonicRegressionModel:
    """Non-decreasing least-squares map from score to label; equal scores are pooled.

    The executors find its blocks (``rising_blocks``), so the driver receives only the map itself.
    """
    ends = F.explode(F.array_distinct(F.array("low", "high"))).alias("score")
    data = rising_blocks(scored, score, label).select(ends, (F.col("total") / F.col("weight")).alias("label"), "weight")
    return IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="calibrated",
                              isotonic=True).fit(data)


def calibrate(df: DataFrame, calibrator: IsotonicRegressionModel | None, *, score: str = "score",
              output: str = "calibrated_score") -> DataFrame:
    if calibrator is None:
        return df.withColumn(output, F.col(score))
    cal = calibrator.copy()
    cal.setFeaturesCol(score).setPredictionCol(output)
    return cal.transform(df)


@dataclass
class CampaignModel:
    campaign: Campaign
    feature_columns: list[str]
    region_codes: dict[str, int]
    segment_fills: dict[str, int | None]
    classifier: GBTClassificationModel
    calibrator: IsotonicRegressionModel | None = None
    trees: int = 0
    extra: dict = field(default_factory=dict)

    def raw_scores(self, matrix: DataFrame) -> DataFrame:
        """Matrix rows with ``score`` = positive-class probability."""
        assembled = assemble(matrix, self.feature_columns, self.region_codes)
        return positive_probability(self.classifier.transform(assembled)).drop(
            "features", "rawPrediction", "probability", "prediction")

    def score(self, matrix: DataFrame) -> DataFrame:
        """customer_id, score, calibrated_score for every matrix row."""
        scored = self.raw_scores(matrix.select("customer_id", *self._matrix_columns(matrix)))
        return calibrate(scored, self.calibrator).select("customer_id", "score", "calibrated_score")

    def _matrix_columns(self, matrix: DataFrame) -> list[str]:
        want = ["region" if c == "region_code" else c for c in self.feature_columns]
        missing = [c for c in want if c not in matrix.columns]
        if missing:
            raise ValueError(f"matrix lacks feature columns the model was trained on: {missing[:5]}")
        return want

    # -------------------------------------------------------------- persistence

    def save(self, path: str) -> None:
        spark = SparkSession.builder.getOrCreate()
        self.classifier.write().overwrite().save(f"{path}/classifier")
        if self.calibrator is not None:
            self.calibrator.write().overwrite().save(f"{path}/calibrator")
        c = self.campaign
        state = Row(categories=list(c.categories), brands=list(c.brands), category_level=c.category_level,
                    brand_column=c.brand_column, sub_brand=c.sub_brand, sub_brand_column=c.sub_brand_column,
                    feature_columns=list(self.feature_columns),
                    region_codes={str(k): int(v) for k, v in self.region_codes.items()},
                    segment_fills={k: (None if v is None else int(v)) for k, v in self.segment_fills.items()},
                    has_calibrator=self.calibrator is not None, trees=int(self.trees))
        schema = ("categories array<string>, brands array<string>, category_level int, brand_column string, "
                  "sub_brand string, sub_brand_column string, feature_columns array<string>, "
                  "region_codes map<string,int>, segment_fills map<string,int>, has_calibrator boolean, trees int")
        spark.createDataFrame([state], schema).coalesce(1).write.mode("overwrite").json(f"{path}/state")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CampaignModel":
        try:
            st = spark.read.schema(
                "categories array<string>, brands array<string>, category_level int, brand_column string, "
                "sub_brand string, sub_brand_column string, feature_columns array<string>, "
                "region_codes map<string,int>, segment_fills map<string,int>, has_calibrator boolean, trees int"
            ).json(f"{path}/state").collect()
        except Exception as exc:
            raise FileNotFoundError(f"no complete campaign model at {path}") from exc
        if len(st) != 1:
            raise FileNotFoundError(f"no complete campaign model at {path}")
        s = st[0]
        campaign = Campaign(categories=tuple(s["categories"]), brands=tuple(s["brands"] or ()),
                            category_level=s["category_level"], brand_column=s["brand_column"],
                            sub_brand=s["sub_brand"], sub_brand_column=s["sub_brand_column"])
        classifier = GBTClassificationModel.load(f"{path}/classifier")
        calibrator = IsotonicRegressionModel.load(f"{path}/calibrator") if s["has_calibrator"] else None
        return cls(campaign, list(s["feature_columns"]), dict(s["region_codes"] or {}),
                   dict(s["segment_fills"] or {}), classifier, calibrator, s["trees"] or 0)


def train_campaign_model(training: DataFrame, campaign: Campaign, params: ModelParams, *,
                         region_codes: dict[str, int], segment_fills: dict[str, int | None],
                         split: DataFrame | None = None) -> tuple[CampaignModel, DataFrame]:
    """Split 80/20 by class, fit trees on the 80%, the calibrator on the 20%.

    ``training`` holds customer_id, target and the matrix columns.  Returns the
    model and the split frame (customer_id, target, part).
    """
    from audiencekit.operators.sampling import stratified_split

    if split is None:
        split = stratified_split(training.select("customer_id", "target"),
                                 fraction=params.holdout_fraction, seed=params.split_seed)
    data = training.join(split.select("customer_id", "part"), on="customer_id", how="inner")
    features = model_inputs([c for c in training.columns])
    assembled = assemble(data, features, region_codes)
    trees = params.tree_count(campaign)
    classifier = fit_classifier(assembled.where(F.col("part") == "train"), params, trees)
    model = CampaignModel(campaign, features, region_codes, segment_fills, classifier, None, trees)
    holdout = positive_probability(classifier.transform(assembled.where(F.col("part") == "holdout")))
    model.calibrator = fit_calibrator(holdout)
    return model, split


def calibration_table(scored: DataFrame, *, score: str = "score", label: str = "target") -> DataFrame:
    """Fit the isotonic map on labelled scores; one row per distinct score with its calibrated value."""
    cal = fit_calibrator(scored, score=score, label=label)
    distinct = scored.select(F.col(score).cast("double").alias("score")).distinct()
    return calibrate(distinct, cal).select("score", F.col("calibrated_score").alias("calibrated"))
