import datetime as dt

from audiencekit.config import Campaign, Period
from audiencekit.operators import activity, extract, labels
from tests import rows as R

D = dt.date
WINDOW = Period(D(2025, 9, 1), D(2025, 12, 1))


def test_valid_sales_keeps_begin_drops_end_and_invalid_rows(spark):
    df = R.lines(spark, [
        (1, 1, 5, dt.datetime(2025, 9, 1), 1, 10, 5.0),      # exactly at begin: kept
        (1, 2, 5, dt.datetime(2025, 12, 1), 1, 10, 5.0),     # exactly at end: dropped
        (0, 3, 5, R.ts(2025, 10, 1), 1, 10, 5.0),            # no card
        (1, 4, 0, R.ts(2025, 10, 1), 1, 10, 5.0),            # online store id 0
        (1, 5, 5, R.ts(2025, 10, 1), 2, 10, 5.0),            # a return
        (None, 6, 5, R.ts(2025, 10, 1), 1, 10, 5.0),         # missing customer
    ])
    out = extract.valid_sales(df, WINDOW).collect()
    assert [r.receipt_id for r in out] == [R.rid(1)]
    assert out[0].day == D(2025, 9, 1)


def test_repeated_audience_id_does_not_double_spend(spark):
    df = R.lines(spark, [(7, 1, 5, R.ts(2025, 10, 1), 1, 10, 10.0), (7, 1, 5, R.ts(2025, 10, 1), 1, 11, 5.0)])
    kept = extract.restrict_to_audience(extract.valid_sales(df, WINDOW), R.ids(spark, [7, 7, 7]))
    daily = activity.daily_activity(kept, grain="lines", keys=["customer_id"]).collect()
    assert len(daily) == 1 and daily[0].rto == 15.0 and daily[0].trn_cnt == 1 and daily[0].prd_cnt == 2


def _seed(spark, rows):
    """rows: (customer, receipt, category_l2, brand, amount)"""
    return spark.createDataFrame(
        [(c, R.rid(r), 1, __import__("decimal").Decimal(str(a)), D(2025, 10, 1), "МД", "Root", "Mid", cat, "M", b, None, 1)
         for c, r, cat, b, a in rows],
        "customer_id bigint, receipt_id binary, product_id bigint, amount decimal(18,2), day date, "
        "store_format string, category_l0 string, category_l1 string, category_l2 string, "
        "manufacturer string, brand string, sub_brand string, price_tier int")


def test_brand_affinity_counts_and_drops_negative_rows(spark):
    camp = Campaign(categories=("Shampoo",), brands=("Lumera",))
    seeds = _seed(spark, [
        (1, 1, "Shampoo", "Lumera", 10), (1, 1, "Shampoo", "Other", 5), (1, 2, "Shampoo", "Other", 5),
        (2, 3, "Shampoo", "Other", 0),                       # category spend 0: ratios 0
        (3, 4, "Shampoo", "Lumera", 4), (3, 5, "Shampoo", "Lumera", -9),   # storno makes spend negative
        (4, 6, "Conditioner", "Lumera", 8),                  # outside the category set
    ])
    aff = labels.share_of_wallet(labels.brand_affinity(seeds, [camp])).orderBy("customer_id").collect()
    assert [r.customer_id for r in aff] == [1, 2]
    one = aff[0]
    assert (one.rto_cat, one.prd_cnt_cat, one.trn_cnt_cat) == (20.0, 3, 2)
    assert (one.rto_brand, one.prd_cnt_brand, one.trn_cnt_brand) == (10.0, 1, 1)
    assert one.trn_cnt_cat_brand_ratio == 0.5
    assert aff[1].rto_cat_brand_ratio == 0.0 and aff[1].prd_cnt_cat_brand_ratio == 0.0


def test_percentile_label_example_and_all_zero(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 10, 20, 30, 40])],
                               "customer_id bigint, m double")
    lab = labels.percentile_label(df, "m", 30.0, by=None).orderBy("customer_id").collect()
    assert lab[0].threshold == 19.0
    assert [r.target for r in lab] == [0, 0, 0, 1, 1, 1]
    zero = spark.createDataFrame([(1, 0.0), (2, 0.0)], "customer_id bigint, m double")
    lab0 = labels.percentile_label(zero, "m", 30.0, by=None).collect()
    assert all(r.target == 0 and r.threshold is None for r in lab0)


def test_label_distribution_rows(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 10, 20, 30, 40])],
                               "customer_id bigint, m double")
    dist = {r.target: r for r in labels.label_distribution(
        labels.percentile_label(df, "m", 30.0, by=None), "m").collect()}
    assert dist[1].customers == 3 and dist[0].customers == 3
    assert dist[0].positive_values == dist[1].positive_values == 4


def test_category_ancestors_returns_every_parent(spark):
    products = spark.createDataFrame(
        [(1, "Beauty", "Hair care", "Gift sets"), (2, "Beauty", "Skin care", "Gift sets"), (3, "Food", "Milk", "Kefir")],
        "product_id bigint, category_l0 string, category_l1 string, category_l2 string")
    got = sorted(r[0] for r in extract.category_ancestors(products, ["Gift sets"], level=1).collect())
    assert got == ["Hair care", "Skin care"]


def test_campaign_key_and_names():
    c = Campaign(categories=("Shampoo", "Hair dye"), brands=("Lumera", "Лумера"))
    assert c.key == "cat_shampoo, hair dye_brand_lumera, лумера"
    assert c.brand_name == "Lumera, Лумера"
    assert Campaign(categories=("Hair dye",)).brand_name == "False"


def test_results_do_not_depend_on_partitioning(spark):
    camp = Campaign(categories=("Shampoo",), brands=("Lumera",))
    rows = [(c, r, "Shampoo", "Lumera" if r % 3 == 0 else "Other", r % 7 + 1) for c in range(1, 30) for r in range(c, c + 12)]
    seeds = _seed(spark, rows)
    a = sorted(tuple(r) for r in labels.brand_affinity(seeds.repartition(1), [camp]).collect())
    b = sorted(tuple(r) for r in labels.brand_affinity(seeds.repartition(7, "receipt_id"), [camp]).collect())
    assert a == b


def test_more_campaigns_take_no_more_passes_for_thresholds(spark):
    def labelled(values: dict) -> tuple[dict, int]:
        df = spark.createDataFrame([(c, float(v)) for c, vs in values.items() for v in vs], "campaign string, spend double")
        group = f"thresholds of {len(values)}"
        spark.sparkContext.setJobGroup(group, group)
        out = labels.percentile_label(df, "spend", 30.0)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        spark.sparkContext.setJobGroup("other", "other")
        return {r.campaign: r.threshold for r in out.collect()}, jobs

    one, few = labelled({"a": [1, 2, 3]})
    four, many = labelled({"a": [1, 2, 3], "b": [0, -5], "c": [0, 10, 20], "d": [7]})
    assert one == {"a": 1.6} and four == {"a": 1.6, "b": None, "c": 13.0, "d": 7.0}
    assert many == few
