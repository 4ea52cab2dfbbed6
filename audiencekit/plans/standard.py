"""The standard run: the parameters of the shipped training and scoring configuration.

Campaign A is a hair-care brand inside its category, campaign B a hair-dye
brand, campaign C a second brand in campaign A's categories (it shares A's
feature matrix).  Store formats are the chain's Cyrillic codes; their column
suffixes are ``md``, ``mk``, ``bf`` and ``pr``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from audiencekit.config import (
    Campaign,
    FeatureParams,
    LabelParams,
    ModelParams,
    OutlierPolicy,
    Period,
    RunParams,
)

D = dt.date

# store-format codes as stored, with their column suffixes
FORMAT_MD, FORMAT_MK, FORMAT_BF = "МД", "МК", "БФ"
MAIN_FORMATS = (FORMAT_MD, FORMAT_MK, FORMAT_BF)
FEATURE_FORMATS = ((FORMAT_MD, "md"), (FORMAT_BF, "bf"), (FORMAT_MK, "mk"))
SEGMENT_FORMATS = ((FORMAT_MD, "md"), (FORMAT_MK, "mk"), (FORMAT_BF, "bf"))

HAIR_CARE = ("Shampoo", "Hair treatment", "Conditioner")
HAIR_DYE = ("Hair dye",)

CAMPAIGN_A = Campaign(categories=HAIR_CARE, brands=("Lumera", "Лумера"), sub_brand="Lumera Repair")
CAMPAIGN_B = Campaign(categories=HAIR_DYE, brands=("Colorwave", "Колорвейв"))
CAMPAIGN_C = Campaign(categories=HAIR_CARE, brands=("Velisse", "Велисс"))
CATEGORY_CAMPAIGN = Campaign(categories=HAIR_DYE)

LABEL_WINDOW = Period(D(2025, 9, 1), D(2025, 12, 1))
LONG_WINDOW = Period(D(2025, 9, 1), D(2025, 12, 1))
SHORT_WINDOW = Period(D(2025, 11, 1), D(2025, 12, 1))
TRAIN_CALC_DT = D(2025, 12, 2)
SCORE_CALC_DT = D(2025, 12, 1)

LABELS = LabelParams(window=LABEL_WINDOW, metric="rto_brand", percentile=30.0)
CATEGORY_LABELS = LabelParams(window=LABEL_WINDOW, formats=MAIN_FORMATS, metric="rto_cat_ratio",
                              percentile=30.0)

TRAIN_FEATURES = FeatureParams(
    long=LONG_WINDOW, short=SHORT_WINDOW, calc_dt=TRAIN_CALC_DT, formats=FEATURE_FORMATS,
    receipt_formats=MAIN_FORMATS, segment_formats=SEGMENT_FORMATS)
SCORE_FEATURES = TRAIN_FEATURES.as_of(SCORE_CALC_DT)

OUTLIERS = OutlierPolicy(mode="iqr", columns=("enrollment_days", "rto_1m", "avg_daily_bill_1m"),
                         min_enrollment=60)

STANDARD_RUN = RunParams(
    campaigns=(CAMPAIGN_A, CAMPAIGN_B),
    labels=LABELS,
    train_features=TRAIN_FEATURES,
    score_features=SCORE_FEATURES,
    outliers=OUTLIERS,
    model=ModelParams(),
    description="weekly run",
)

CONTACT_RUN = replace(STANDARD_RUN, campaigns=(CAMPAIGN_A, CAMPAIGN_B, CAMPAIGN_C))

MIXED_RUN = replace(STANDARD_RUN, campaigns=(CAMPAIGN_A, CATEGORY_CAMPAIGN),
                    labels=LabelParams(window=LABEL_WINDOW, percentile=30.0, category_formats=MAIN_FORMATS))

# the standard run as it would have been a month earlier, and the month in which its scores are tested
BACKTEST_LONG, BACKTEST_SHORT = Period(D(2025, 8, 1), D(2025, 11, 1)), Period(D(2025, 10, 1), D(2025, 11, 1))
BACKTEST_RUN = replace(
    STANDARD_RUN, labels=replace(LABELS, window=BACKTEST_LONG),
    train_features=replace(TRAIN_FEATURES, long=BACKTEST_LONG, short=BACKTEST_SHORT, calc_dt=D(2025, 11, 2)),
    score_features=replace(TRAIN_FEATURES, long=BACKTEST_LONG, short=BACKTEST_SHORT, calc_dt=D(2025, 11, 1)))
BACKTEST_MONTH = Period(D(2025, 11, 1), D(2025, 12, 1))

CATEGORY_RUN = RunParams(
    campaigns=(CATEGORY_CAMPAIGN,),
    labels=CATEGORY_LABELS,
    train_features=TRAIN_FEATURES,
    score_features=SCORE_FEATURES,
    outliers=OUTLIERS,
    model=ModelParams(),
    description="weekly run",
)
