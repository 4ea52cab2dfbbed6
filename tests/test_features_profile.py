import datetime as dt

from pyspark.sql import functions as F

from audiencekit.operators import activity, prepare, profile
from tests import rows as R

D = dt.date


def _receipt_facts(spark, rows):
    return spark.createDataFrame(
        [(c, R.rid(r), __import__("decimal").Decimal(str(a)), d, "all") for c, r, a, d in rows],
        "customer_id bigint, receipt_id binary, amount decimal(18,2), day date, slice string")


def test_receipt_rfm_example(spark):
    facts = _receipt_facts(spark, [(1, 1, 10, D(2025, 1, 1)), (1, 2, 20, D(2025, 1, 1)),
                                   (1, 3, 30, D(2025, 1, 4)), (1, 4, 60, D(2025, 1, 10)),
                                   (1, 4, 60, D(2025, 1, 10))])   # an exact repeat of a header
    daily = activity.daily_activity(facts, grain="receipts")
    r = activity.slice_metrics(daily, D(2025, 1, 12), activity.RECEIPT_METRICS).first()
    assert (r.trn_period, r.days_since_last_trn, r.max_days_btw, r.avg_days_btw) == (9, 2, 6, 4.5)
    assert (r.trn_days, r.rto, r.avg_daily_bill, r.max_daily_bill, r.min_daily_bill, r.trn_cnt) == \
        (3, 120.0, 40.0, 60.0, 30.0, 4)


def test_single_active_day_has_zero_period_and_gaps(spark):
    daily = activity.daily_activity(_receipt_facts(spark, [(1, 1, 10, D(2025, 1, 5))]), grain="receipts")
    r = activity.slice_metrics(daily, D(2025, 1, 12), activity.RECEIPT_METRICS).first()
    assert (r.trn_period, r.max_days_btw, r.avg_days_btw) == (0, 0, 0.0)


def test_two_hundred_lines_are_kept(spark):
    facts = spark.createDataFrame(
        [(1, R.rid(1), i, __import__("decimal").Decimal("1.00"), D(2025, 1, 1), "all") for i in range(200)],
        "customer_id bigint, receipt_id binary, product_id bigint, amount decimal(18,2), day date, slice string")
    r = activity.slice_metrics(activity.daily_activity(facts), D(2025, 1, 2), activity.LINE_METRICS).first()
    assert r.prd_cnt == 200 and r.max_daily_prd_cnt == 200


def test_net_negative_day_drops_only_its_slice(spark):
    facts = spark.createDataFrame(
        [(1, R.rid(1), 1, __import__("decimal").Decimal("10"), D(2025, 1, 1), "a"),
         (1, R.rid(2), 1, __import__("decimal").Decimal("-30"), D(2025, 1, 2), "a"),
         (1, R.rid(3), 1, __import__("decimal").Decimal("5"), D(2025, 1, 3), "b")],
        "customer_id bigint, receipt_id binary, product_id bigint, amount decimal(18,2), day date, slice string")
    m = activity.slice_metrics(activity.daily_activity(facts), D(2025, 1, 4), activity.LINE_METRICS)
    wide = activity.pivot_slices(m, ["a", "b"], activity.LINE_METRICS).first()
    assert wide.rto_a == 0.0 and wide.trn_days_a == 0 and wide.rto_b == 5.0


def test_format_without_sales_has_zero_columns(spark):
    facts = _receipt_facts(spark, [(1, 1, 10, D(2025, 1, 1))]).withColumn("slice", F.lit("md_1m"))
    m = activity.slice_metrics(activity.daily_activity(facts, grain="receipts"), D(2025, 1, 2),
                               activity.RECEIPT_METRICS)
    wide = activity.pivot_slices(m, ["md_1m", "bf_1m"], activity.RECEIPT_METRICS)
    row = wide.first()
    assert len([c for c in wide.columns if c.endswith("_bf_1m")]) == 10
    assert all(row[c] == 0 for c in wide.columns if c.endswith("_bf_1m"))


def test_gaps_stay_inside_their_slice(spark):
    facts = _receipt_facts(spark, [(1, 1, 10, D(2025, 1, 1)), (1, 2, 10, D(2025, 1, 9))])
    facts = facts.withColumn("slice", F.when(F.col("day") == D(2025, 1, 1), "a").otherwise("b"))
    gaps = activity.purchase_gaps(activity.daily_activity(facts, grain="receipts")).collect()
    assert all(g.days_btw is None for g in gaps)


def test_home_region_tie_goes_to_smaller_name_and_ignores_later_receipts(spark):
    st = R.stores(spark, [(1, "Beta", "МД"), (2, "Alpha", "МД")])
    rec = R.receipts(spark, [(5, 1, 1, R.ts(2025, 11, 1), 1.0, 1), (5, 2, 2, R.ts(2025, 11, 2), 1.0, 1),
                             (5, 3, 1, R.ts(2025, 12, 5), 1.0, 1), (5, 4, 1, R.ts(2025, 12, 6), 1.0, 1)])
    r = profile.home_region(rec, st, None, D(2025, 12, 1)).first()
    assert r.region == "Alpha" and r.receipts == 1


def test_age_is_rounded_not_truncated(spark):
    calc = D(2025, 12, 1)
    cust = spark.createDataFrame([(1, "x", 1, calc - dt.timedelta(days=10_800), calc - dt.timedelta(days=5))],
                                 "customer_id bigint, external_id string, gender_code bigint, birth_date date, "
                                 "registration_date date")
    regions = spark.createDataFrame([], "customer_id bigint, region string")
    r = profile.customer_profile(cust, regions, None, calc).first()
    assert r.cus_age == 30 and r.enrollment_days == 5


def test_segment_fill_uses_max_plus_one_and_saved_values(spark):
    cust = spark.createDataFrame([(1, "e1"), (2, "e2"), (3, "e3")], "customer_id bigint, external_id string")
    seg = spark.createDataFrame([("e1", "МД", 4), ("e1", "МД", 2), ("e2", "МК", 1), ("e2", "МК", None)],
                                "external_id string, store_format string, cluster int")
    piv = profile.segment_pivot(seg, cust, None, [("МД", "md"), ("МК", "mk")])
    filled, fills = profile.fill_unknown_segment(piv)
    got = {r.customer_id: (r.dna_cluster_md, r.dna_cluster_mk) for r in filled.collect()}
    assert fills == {"dna_cluster_md": 5, "dna_cluster_mk": 2}
    assert got == {1: (4, 2), 2: (5, 1)}
    again, _ = profile.fill_unknown_segment(piv, {"dna_cluster_md": 9, "dna_cluster_mk": 7})
    assert {r.customer_id: r.dna_cluster_md for r in again.collect()}[2] == 9


def test_region_codes_and_unseen_regions(spark):
    m = spark.createDataFrame([(i, reg) for i, reg in enumerate("AAABBC")], "customer_id bigint, region string")
    ranking = prepare.region_ranking(m, top_n=2)
    codes = prepare.region_codes(ranking)
    assert codes == {"A": 0, "B": 1}
    probe = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "Z")], "customer_id bigint, region string")
    got = {r.customer_id: r.region_code for r in prepare.encode_region(probe, codes).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 2}
    top = ranking.orderBy("code").collect()
    assert abs(top[-1].total_perc - 1.0) < 1e-12


def test_monthly_periods(spark):
    from audiencekit.operators.periods import assign_periods

    df = spark.createDataFrame([(D(2025, 1, 31),), (D(2025, 2, 1),), (D(2025, 12, 31),), (D(2026, 1, 1),)], "day date")
    got = assign_periods(df, D(2025, 1, 1), D(2026, 1, 1)).orderBy("day").collect()
    assert [(r.period_start, r.period_end) for r in got] == [
        (D(2025, 1, 1), D(2025, 2, 1)), (D(2025, 2, 1), D(2025, 3, 1)), (D(2025, 12, 1), D(2026, 1, 1))]
    weekly = assign_periods(df, D(2025, 1, 1), D(2026, 1, 1), 7).orderBy("day").first()
    assert weekly.period_start == D(2025, 1, 29)
