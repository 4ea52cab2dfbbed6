"""Preparing, widening and questioning campaign scores."""

import datetime as dt
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencekit.config import ModelParams
from audiencekit.operators.contacts import select_contacts
from audiencekit.operators.drift import compare_distributions
from audiencekit.operators.evaluate import decile_lift, score_deciles
from audiencekit.operators.extract import campaign_buyers
from audiencekit.plans import jobs, training
from audiencekit.plans import standard as S
from audiencekit.sources.tables import load_tables, table_identity
from audiencekit.streaming.activity import DailyActivitySink, run_to_end, sales_stream
from audiencekit.sources.tables import RECEIPT_LINE_SCHEMA
from tests import rows as R

SMALL = replace(S.STANDARD_RUN, model=ModelParams(trees=3, category_trees=3))


def frame(spark, values):
    return spark.createDataFrame([(float(v), float(-v), "g") for v in values], "x double, y double, campaign string")


def compared(spark, a, b):
    return {r.feature: r for r in compare_distributions(frame(spark, a), frame(spark, b), ["x", "y"], by=["campaign"]).collect()}


def test_distance_of_distributions(spark):
    rng = np.random.default_rng(1)
    a = np.round(np.concatenate([rng.lognormal(3, 2, 400), np.zeros(90), -rng.random(30)]), 7)
    b = np.round(np.concatenate([rng.lognormal(3.5, 1, 300), np.zeros(20)]), 7)
    at = np.unique(np.round([*a, *b], 6))
    expected = max(abs((np.round(a, 6) <= v).mean() - (np.round(b, 6) <= v).mean()) for v in at)
    one, other = compared(spark, a, b), compared(spark, b, a)
    for f in ("x", "y"):
        assert one[f].distance == pytest.approx(expected) == pytest.approx(other[f].distance)
    assert (one["x"].first_rows, one["x"].second_rows) == (520, 320) and one["x"].first_mean == pytest.approx(a.mean())
    assert compared(spark, [0, 0, 1, 2], [0, 2])["x"].distance == 0.25
    assert compared(spark, [1, 2], [3, 4])["x"].distance == 1 and compared(spark, a, a)["y"].distance == 0
    none = compared(spark, [1, 2], [])["x"]
    assert (none.second_rows, none.second_mean, none.distance) == (0, None, None)


def test_deciles_and_lift(spark):
    rng = random.Random(2)
    rows = [(c, i, rng.choice([0.0, 1.0, 0.5, rng.random()])) for c, n in (("a", 137), ("b", 4)) for i in range(n)]
    bought = {("a", i) for i in range(0, 137, 3)}
    ranked = score_deciles(spark.createDataFrame(rows, "campaign string, customer_id long, score double"))
    got = {(r.campaign, r.decile): r for r in decile_lift(ranked, spark.createDataFrame(sorted(bought), "campaign string, customer_id long")).collect()}
    expected = {}
    for c in "ab":
        own = sorted((r for r in rows if r[0] == c), key=lambda r: (-r[2], r[1]))
        for k, r in enumerate(own, 1):
            expected.setdefault((c, -(-10 * k // len(own))), []).append((c, r[1]) in bought)
    assert {k: (r.customers, r.buyers) for k, r in got.items()} == {k: (len(v), sum(v)) for k, v in expected.items()}
    assert got["a", 1].lift == pytest.approx(np.mean(expected["a", 1]) / (46 / 137)) and got["b", 3].lift is None


def chosen(rows, percent):
    """Who is selected when all rows are gone through one by one."""
    room = {c: math.ceil(sum(r[3:] == c for r in rows) * percent / 100) for c in {r[3:] for r in rows}}
    taken = {}
    for r in sorted(rows, key=lambda r: (-r[2], -r[1], r[0], *r[3:])):
        if r[0] not in taken and room[r[3:]]:
            taken[r[0]] = r
            room[r[3:]] -= 1
    return set(taken.values())


@pytest.mark.parametrize("percent", [5, 20, 60, 100])
def test_contacts_equal_going_through_all_rows(spark, percent):
    rng = random.Random(percent)
    rows = []
    for n, brand in ((200, "a"), (150, "b"), (90, "c"), (1, "d")):
        for i in rng.sample(range(220), n):
            score = round(rng.random(), 2)
            rows.append((i, score, math.floor(4 * score) / 4, "hair", brand))
    schema = "customer_id long, score double, calibrated_score double, cat_name string, brand_name string"
    got = select_contacts(spark.createDataFrame(rows, schema), percent=percent).collect()
    assert {tuple(r)[:5] for r in got if r.selected} == chosen(rows, percent) and sorted(tuple(r)[:5] for r in got) == sorted(rows)


def test_contacts_example_and_no_scores(spark):
    schema = "customer_id long, score double, calibrated_score double, cat_name string, brand_name string"
    rows = [(1, .9, .9, "A", "x"), (2, .7, .7, "A", "x"), (1, .8, .8, "B", "x"), (2, .6, .6, "B", "x")]
    got = select_contacts(spark.createDataFrame(rows, schema), percent=50).where("selected").collect()
    assert {(r.cat_name, r.customer_id) for r in got} == {("A", 1), ("B", 2)}
    assert select_contacts(spark.createDataFrame([], schema)).count() == 0


def test_campaign_buyers_are_marked_by_any_brand_purchase(spark, sf001):
    t = load_tables(spark, sf001)
    got = {(r.campaign, r.customer_id): r.bought_brand for r in campaign_buyers(t.receipt_lines, t.products, SMALL.campaigns, S.LABEL_WINDOW).collect()}
    goods = {r.product_id: r for r in t.products.collect()}
    expected = {}
    for r in t.receipt_lines.where("customer_id > 0 AND store_id > 0 AND operation_type = 1").collect():
        p = goods.get(r.product_id)
        for c in SMALL.campaigns:
            if p and p.category_l2 in c.categories and S.LABEL_WINDOW.begin <= r.ts.date() < S.LABEL_WINDOW.end:
                expected[c.key, r.customer_id] = expected.get((c.key, r.customer_id), False) or p.brand in c.brands
    assert got == expected and set(got.values()) == {True, False}


def test_sales_of_later_days_are_out_of_sight(spark, sf0001):
    t, day = load_tables(spark, sf0001), dt.date(2025, 11, 1)
    for name in ("receipt_lines", "receipts"):
        seen = getattr(t.before(day), name)
        assert seen.agg(F.max("ts")).first()[0] < dt.datetime(2025, 11, 1) < getattr(t, name).agg(F.max("ts")).first()[0]


def test_changed_tables_have_another_identity(spark, tmp_path):
    names = ("customers", "stores")
    for name in names:
        spark.range(5).write.parquet(f"{tmp_path}/{name}.parquet")
    first = table_identity(spark, str(tmp_path), names)
    assert table_identity(spark, str(tmp_path), names) == first
    spark.range(5).write.mode("append").parquet(f"{tmp_path}/stores.parquet")
    assert table_identity(spark, str(tmp_path), names) != first


def test_stream_may_begin_without_valid_lines(spark, tmp_path):
    # made-up arrivals: the first holds returns only
    day = R.ts(2025, 9, 10)
    for i, rows in enumerate([[(1, 1, 5, day, 2, 10, 5.0)], [(1, 2, 5, day, 1, 11, 7.0)], [(1, 2, 5, day, 1, 11, 1.0)]]):
        R.lines(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/in/arrival={i}")
    sink = DailyActivitySink(f"{tmp_path}/out", S.LONG_WINDOW)
    run_to_end(sales_stream(spark, f"{tmp_path}/in/arrival=*", RECEIPT_LINE_SCHEMA), sink, f"{tmp_path}/ck")
    assert [tuple(r) for r in sink.current(spark).collect()] == [(1, dt.date(2025, 9, 10), 8.0, 1, 2)]


def test_fold_scores_need_no_campaign_model(spark, sf001, monkeypatch):
    monkeypatch.setattr(S, "STANDARD_RUN", SMALL)
    monkeypatch.setattr(training, "train_campaigns", None)
    rows = jobs.out_of_fold_scores_job(spark, sf001).collect()
    assert len({r.customer_id for r in rows}) == len(rows) > 0 and {r.fold for r in rows} >= {0, 1}
    assert all(0 <= r.score <= 1 for r in rows)
