"""Workflow properties over the sf0.01 tables."""

import threading

from audiencekit.operators import labels
from audiencekit.operators.extract import brand_seed_lines
from audiencekit.operators.features import feature_matrices, feature_matrix
from audiencekit.plans import run
from audiencekit.plans import standard as S
from audiencekit.sources.tables import load_tables
from tests.compare import rows_equal


def test_shared_build_equals_each_category_set_alone(spark, sf001):
    t = load_tables(spark, sf001)
    campaigns = [S.CAMPAIGN_A, S.CAMPAIGN_B]
    seeds = brand_seed_lines(t.receipt_lines, t.stores, t.products, None, S.LABEL_WINDOW, campaigns)
    aff = labels.brand_affinity(seeds, campaigns, t.eligible_customers).cache()
    members = [(c.key, c, aff.where(aff.campaign == c.key).select("customer_id")) for c in campaigns]
    shared = feature_matrices(t, members, S.TRAIN_FEATURES)
    for key, campaign, population in members:
        alone = feature_matrix(t, population, campaign, S.TRAIN_FEATURES)
        ok, msg = rows_equal([tuple(r) for r in shared[key].frame.collect()],
                             [tuple(r) for r in alone.frame.collect()])
        assert ok, msg
        assert shared[key].segment_fills == alone.segment_fills
        assert shared[key].columns == alone.columns and len(alone.columns) == 109
