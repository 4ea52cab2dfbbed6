import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from audiencekit.config import OutlierPolicy
from audiencekit.functions.quantiles import approx_quantiles, exact_quantiles
from audiencekit.functions.ranking import hash_rank, running_totals
from audiencekit.operators import outliers, sampling


def _col(spark, values):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "customer_id bigint, v double")


@pytest.mark.parametrize("accuracy", [50, 100_000])
def test_exact_quantiles_equal_numpy_linear(spark, accuracy):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(5, 1, 3000).round(2), np.zeros(500), np.full(200, 77.0)])
    got = exact_quantiles(_col(spark, values), "v", [0.25, 0.3, 0.75, 0.0, 1.0], accuracy=accuracy)
    want = np.percentile(values, [25, 30, 75, 0, 100])
    assert np.allclose(got, want, rtol=1e-12, atol=1e-9)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=40), st.floats(0, 1))
def test_exact_quantiles_property(spark, values, q):
    got = exact_quantiles(_col(spark, values), "v", [q], accuracy=20)[0]
    assert got == pytest.approx(float(np.percentile(values, q * 100)), rel=1e-9, abs=1e-9)


def test_quantiles_of_empty_column_are_none(spark):
    empty = spark.createDataFrame([], "v double")
    assert exact_quantiles(empty, "v", [0.5]) == [None]
    assert approx_quantiles(empty, "v", [0.5]) == [None]


def test_hash_rank_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(500)], "customer_id bigint, target int")
    a = {r.customer_id: r["rank"] for r in hash_rank(df.repartition(1), ["target"], "customer_id", 42).collect()}
    b = {r.customer_id: r["rank"] for r in hash_rank(df.repartition(9), ["target"], "customer_id", 42,
                                                           bucket_bits=3).collect()}
    assert a == b
    for t in range(3):
        ranks = sorted(v for k, v in a.items() if k % 3 == t)
        assert ranks == list(range(1, len(ranks) + 1))


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(3)
    vals = rng.permutation(400).astype(float)
    df = spark.createDataFrame([(float(v), int(v) % 5) for v in vals], "s double, x long")
    got = {r.s: r.x_cum for r in running_totals(df, "s", ["x"], descending=True, buckets=8).collect()}
    order = sorted(vals, reverse=True)
    cum = np.cumsum([int(v) % 5 for v in order])
    assert all(got[v] == c for v, c in zip(order, cum))


def test_undersample_and_stratified_split_sizes(spark):
    df = spark.createDataFrame([(i, 1 if i < 20 else 0) for i in range(100)], "customer_id bigint, target int")
    under = sampling.undersample(df, seed=42)
    counts = {(r.target, r.part): r["count"] for r in under.groupBy("target", "part").count().collect()}
    assert counts == {(1, "sample"): 20, (0, "sample"): 20, (0, "leftover"): 60}
    split = sampling.stratified_split(df, fraction=0.2, seed=27)
    held = {r.target: r["count"] for r in split.where("part = 'holdout'").groupBy("target").count().collect()}
    assert held == {0: 16, 1: 4}
    again = sampling.stratified_split(df.repartition(5), fraction=0.2, seed=27)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_holdout_allocation_sums_to_ceiling():
    alloc = sampling.holdout_allocation({0: 7, 1: 4}, 0.2)
    assert sum(alloc.values()) == 3 and alloc[0] in (1, 2) and alloc[1] in (0, 1)


def test_iqr_fence_examples(spark):
    f = outliers.iqr_fence(_col(spark, [10, 20, 30, 40, 1000]), "v", 2.0)
    assert (f.lower, f.upper) == (-20.0, 80.0)
    g = outliers.iqr_fence(_col(spark, [1, 2, 3, 5, 10]), "v", 1.5)
    assert (g.lower, g.upper) == (-2.0, 10.0)


def _matrix(spark):
    rows = [(i, 100 + i, float(i * 10 % 97), float(i * 7 % 53), i % 9) for i in range(200)]
    rows.append((999, 5, 100000.0, 1.0, 3))
    return spark.createDataFrame(rows, "customer_id bigint, enrollment_days bigint, rto_1m double, "
                                       "avg_daily_bill_1m double, trn_days_1m bigint")


def test_remove_outliers_is_order_independent_and_funnel_adds_up(spark):
    m = _matrix(spark)
    first = OutlierPolicy("iqr", ("enrollment_days", "rto_1m", "avg_daily_bill_1m"), 60)
    last = OutlierPolicy("iqr", ("rto_1m", "avg_daily_bill_1m", "enrollment_days"), 60)
    a = sorted(r.customer_id for r in outliers.remove_outliers(m, first).collect())
    b = sorted(r.customer_id for r in outliers.remove_outliers(m, last).collect())
    assert a == b and 999 not in a
    f = outliers.outlier_funnel(m, first).first()
    assert f.before == f.dropped_tenure + f.dropped_fences + f.remaining and f.remaining == len(a)


def test_default_mode_rules_and_errors(spark):
    m = _matrix(spark)
    pol = OutlierPolicy("default", ("avg_daily_bill_1m", "rto_1m", "trn_days_1m"), 60)
    fs = {f.column: f for f in outliers.fences(m, pol)}
    assert fs["avg_daily_bill_1m"].upper == float(round(fs["rto_1m"].upper / 2.5))
    with pytest.raises(ValueError):
        outliers.fences(m, OutlierPolicy("default", ("avg_daily_bill_1m",), 60))
    with pytest.raises(ValueError):
        OutlierPolicy("strict")


def test_log_sigma_fence_needs_two_positive_values(spark):
    f = outliers.log_sigma_fence(_col(spark, [0, 0, 5]), "v")
    assert f.lower is None and f.upper is None


def test_exact_quantiles_of_several_columns_in_one_pass(spark):
    from audiencekit.functions.quantiles import exact_quantiles_many

    rng = np.random.default_rng(5)
    a = rng.integers(0, 40, 2000).astype(float)
    b = np.concatenate([rng.normal(100, 30, 1500), np.full(500, np.nan)])
    df = spark.createDataFrame([(float(x), None if np.isnan(y) else float(y)) for x, y in zip(a, b)], "a double, b double")
    got = exact_quantiles_many(df, {"a": ("a", [0.25, 0.75]), "b": ("b", [0.1, 0.5])}, accuracy=40)
    assert np.allclose(got["a"], np.percentile(a, [25, 75]))
    assert np.allclose(got["b"], np.percentile(b[~np.isnan(b)], [10, 50]))
