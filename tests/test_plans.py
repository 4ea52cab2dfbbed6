"""Physical-plan properties: pushdown, pruning, no Python UDFs, no raw-fact shuffle by customer."""

import re

import pytest

from pyspark.sql import functions as F

from audiencekit.operators import extract
from audiencekit.operators.drift import compare_distributions
from audiencekit.operators.features import feature_matrices
from audiencekit.operators.quality import approx_receipt_counts
from audiencekit.plans import jobs
from audiencekit.plans import standard as S
from audiencekit.sources.tables import load_tables
from tests import rows as R


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_pushes_filters_and_prunes_columns(spark, sf001):
    text = formatted(jobs.brand_affinity_job(spark, sf001))
    block = text.split("receipt_lines.parquet]", 1)[1].split("\n\n", 1)[0]
    pushed = re.search(r"PushedFilters: \[(.*)\]", block).group(1)
    assert "EqualTo(operation_type,1)" in pushed and "GreaterThan(customer_id,0)" in pushed
    read = re.search(r"ReadSchema: struct<(.*)>", block).group(1)
    assert "loaded_at" not in read and "amount" in read


@pytest.mark.parametrize("name", ["feature_matrix", "brand_buyer_labels", "remove_outliers"])
def test_no_python_udf(spark, sf001, name):
    text = plan(getattr(jobs, f"{name}_job")(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def _exchange_above_scan(text: str, table: str) -> str:
    """The first shuffle met walking up the plan tree from the scan of ``table``."""
    lines = text.splitlines()
    depth = lambda ln: len(ln) - len(ln.lstrip(" :+-|"))
    idx = next(i for i, ln in enumerate(lines) if "FileScan" in ln and table in ln)
    level = depth(lines[idx])
    for ln in reversed(lines[:idx]):
        if depth(ln) < level:
            level = depth(ln)
            if "Exchange hashpartitioning" in ln:
                return ln
    return ""


def test_large_population_never_shuffles_raw_lines_by_customer(spark, sf001, monkeypatch):
    monkeypatch.setattr(extract, "POPULATION_BROADCAST_ROWS", 0)
    text = plan(jobs.brand_affinity_job(spark, sf001))
    first = _exchange_above_scan(text, "receipt_lines")
    assert "receipt_id" in first and "customer_id" in first


def test_category_sets_share_one_pass_over_sales(spark, sf001):
    t = load_tables(spark, sf001)
    members = [(c.cat_name, c, t.audience) for c in (S.CAMPAIGN_A, S.CAMPAIGN_B)]
    built = feature_matrices(t, members, S.SCORE_FEATURES)
    assert not any("receipt" in f for m in built.values() for f in m.frame.inputFiles())


def test_compared_sides_are_computed_once(spark, tmp_path):
    sides = []
    for name in ("first", "second"):
        spark.range(5).select(F.col("id").alias("x")).write.parquet(f"{tmp_path}/{name}")
        sides.append(spark.read.parquet(f"{tmp_path}/{name}"))
    out = compare_distributions(*sides, ["x"])
    assert not any(str(tmp_path) in f for f in out.inputFiles()) and out.first().distance == 0


def test_small_customers_take_small_sketches(spark):
    rows = [(c, i, 5, R.ts(2025, 9, 1 + i), 1, 10, 5.0) for c in range(1, 30) for i in range(c % 5 + 1)]
    out = approx_receipt_counts(R.lines(spark, rows), S.LONG_WINDOW)
    assert "ObjectHashAggregate" in plan(out)
    assert {tuple(r) for r in out.collect()} == {(c, c % 5 + 1, c % 5 + 1) for c in range(1, 30)}
