"""audiencekit: audiences that resemble a brand's core buyers, on Apache Spark.

From receipts, receipt lines and the customer, product and store tables the
library measures each customer's affinity for a brand or a category, labels
the core buyers, builds recency, frequency, spend, store-format, price-tier
and profile features, removes outliers, trains and calibrates boosted trees
and scores any audience by how closely it resembles those buyers, for many
campaigns in one run.  Every step is a DataFrame function or a Spark ML
stage, so customer-level data stays on the cluster.
"""

from audiencekit.config import Campaign, FeatureParams, LabelParams, OutlierPolicy, Period

__all__ = ["Campaign", "FeatureParams", "LabelParams", "OutlierPolicy", "Period"]
