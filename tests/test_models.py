import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from audiencekit.config import Campaign, ModelParams
from audiencekit.operators import evaluate
from audiencekit.operators.model import CampaignModel, calibration_table, fitting_tasks, train_campaign_model

PARAMS = ModelParams(trees=25, max_depth=4)
CAMPAIGN = Campaign(categories=("Shampoo",), brands=("Lumera",))


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    n = 2000
    pdf = pd.DataFrame({"customer_id": np.arange(n, dtype="int64"),
                        "x1": rng.random(n), "x2": rng.random(n),
                        "noise1": rng.random(n), "noise2": rng.normal(size=n),
                        "region": rng.choice(["North", "South", "0"], n)})
    pdf["target"] = ((pdf.x1 + pdf.x2) > 1).astype("int32")
    return spark.createDataFrame(pdf).repartition(4, "customer_id").cache()


@pytest.fixture(scope="module")
def fitted(planted):
    return train_campaign_model(planted, CAMPAIGN, PARAMS, region_codes={"North": 0, "South": 1},
                                segment_fills={})


def test_planted_signal_gives_high_holdout_auc(fitted, planted):
    model, split = fitted
    holdout = planted.join(split.where("part = 'holdout'").select("customer_id"), "customer_id", "left_semi")
    scored = model.raw_scores(holdout)
    assert evaluate.auc(scored) > 0.9


def test_scores_in_unit_interval_and_calibration_monotone(fitted, planted):
    model, _ = fitted
    s = model.score(planted).toPandas().sort_values("score")
    assert s.score.between(0, 1).all() and s.calibrated_score.between(0, 1).all()
    assert (np.diff(s.calibrated_score.to_numpy()) >= -1e-12).all()


def test_save_and_load_give_identical_scores(fitted, planted, tmp_path):
    model, _ = fitted
    path = str(tmp_path / "model")
    model.save(path)
    again = CampaignModel.load(planted.sparkSession, path)
    a = model.score(planted).orderBy("customer_id").collect()
    b = again.score(planted).orderBy("customer_id").collect()
    assert a == b
    assert again.region_codes == {"North": 0, "South": 1} and again.feature_columns == model.feature_columns


def test_loading_an_incomplete_model_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CampaignModel.load(spark, str(tmp_path / "nothing"))


def test_one_class_training_is_an_error(planted):
    one = planted.withColumn("target", F.lit(0))
    with pytest.raises(ValueError):
        train_campaign_model(one, CAMPAIGN, PARAMS, region_codes={}, segment_fills={})


def test_isotonic_example(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.2, 0), (0.4, 0), (0.8, 1)], "score double, target int")
    table = {r.score: r.calibrated for r in calibration_table(df).collect()}
    assert table[0.1] == 0 and math.isclose(table[0.2], 1 / 3) and math.isclose(table[0.8], 1.0)
    from audiencekit.operators.model import calibrate, fit_calibrator

    cal = fit_calibrator(df)
    probe = spark.createDataFrame([(0.0,), (0.15,), (0.6,), (1.0,)], "score double")
    got = [r.calibrated_score for r in calibrate(probe, cal).orderBy("score").collect()]
    assert np.allclose(got, [0, 1 / 6, 2 / 3, 1])


def pooled(points):
    """The isotonic fit by brute force: each value is the largest of the smallest means around it."""
    ys = [points[x] for x in sorted(points)]
    mean = lambda i, j: sum(map(sum, ys[i:j])) / sum(map(len, ys[i:j]))
    return {x: max(min(mean(i, j) for j in range(k + 1, len(ys) + 1)) for i in range(k + 1)) for k, x in enumerate(sorted(points))}


def test_roc_example_and_one_class(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "score double, target int")
    curve = evaluate.roc_curve(df).orderBy(F.desc("threshold")).collect()
    assert curve[0].auc == 0.75 and (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)
    with pytest.raises(ValueError):
        evaluate.roc_curve(df.where("target = 1"))


def test_confusion_and_report(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.2, 0), (0.1, 1), (0.7, 1)], "score double, target int")
    cells = {r.cell: r["count"] for r in evaluate.confusion_matrix(df).collect()}
    assert cells == {"TN": 1, "FP": 1, "FN": 1, "TP": 2}
    rep = {r.label: r for r in evaluate.classification_report(df).collect()}
    assert math.isclose(rep["1"].precision, 2 / 3) and math.isclose(rep["1"].recall, 2 / 3)
    assert rep["accuracy"].precision == 0.6 and rep["weighted avg"].support == 5
    empty_pred = evaluate.classification_report(df.withColumn("score", F.lit(0.0)))
    assert {r.label: r.precision for r in empty_pred.collect()}["1"] == 0.0


def test_fitting_uses_idle_cores_but_no_tiny_tasks():
    assert [fitting_tasks(n, 200_000, 12) for n in (0, 2_000, 40_000, 200_000, 10_000_000)] == [1, 1, 5, 12, 50]
