"""Run parameters as frozen dataclasses.

A campaign is one (category set, brand set) pair.  Brand mode labels the
brand's core buyers inside the category; category mode (no brands) labels the
customers whose spend concentrates in the category.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _names(values) -> tuple[str, ...]:
    if values is None:
        return ()
    if isinstance(values, str):
        return (values,)
    return tuple(values)


@dataclass(frozen=True)
class Period:
    """A half-open date range [begin, end)."""

    begin: dt.date
    end: dt.date

    def __post_init__(self):
        if self.end <= self.begin:
            raise ValueError(f"empty period {self.begin} .. {self.end}")

    @property
    def days(self) -> int:
        return (self.end - self.begin).days

    @property
    def suffix(self) -> str:
        """Window name used in feature columns: whole 28-day months, e.g. '3m'."""
        return f"{int(self.days / 28)}m"


@dataclass(frozen=True)
class Campaign:
    """A category set at one hierarchy level and, in brand mode, a brand set."""

    categories: tuple[str, ...]
    brands: tuple[str, ...] = ()
    category_level: int = 2
    brand_column: str = "brand"
    sub_brand: str | None = None
    sub_brand_column: str = "sub_brand"

    def __post_init__(self):
        object.__setattr__(self, "categories", _names(self.categories))
        object.__setattr__(self, "brands", _names(self.brands))
        if not self.categories:
            raise ValueError("a campaign needs at least one category")
        if self.category_level not in (0, 1, 2):
            raise ValueError("category_level must be 0, 1 or 2")

    @property
    def brand_mode(self) -> bool:
        return bool(self.brands)

    @property
    def category_column(self) -> str:
        return f"category_l{self.category_level}"

    @property
    def key(self) -> str:
        """Campaign id: lower-cased names joined by ', ' in the given order."""
        cat = "cat_" + ", ".join(c.lower() for c in self.categories)
        if not self.brand_mode:
            return cat
        return cat + "_brand_" + ", ".join(b.lower() for b in self.brands)

    @property
    def cat_name(self) -> str:
        return ", ".join(self.categories)

    @property
    def brand_name(self) -> str:
        return ", ".join(self.brands) if self.brand_mode else "False"

    @property
    def category_set(self) -> tuple[int, tuple[str, ...]]:
        """Campaigns with equal category sets share one feature matrix."""
        return (self.category_level, self.categories)


@dataclass(frozen=True)
class LabelParams:
    """How seed customers are found and labelled; ``category_formats`` is for category mode, by default ``formats``."""

    window: Period
    formats: tuple[str, ...] = ()
    metric: str | None = None
    percentile: float = 30.0
    category_formats: tuple[str, ...] = ()

    def label_metric(self, campaign: Campaign) -> str:
        if self.metric:
            return self.metric
        return "rto_brand" if campaign.brand_mode else "rto_cat_ratio"


@dataclass(frozen=True)
class FeatureParams:
    """Feature windows and slices.

    ``long`` and ``short`` share their end date.  ``formats`` maps a store
    format code to its column suffix, in column order; ``receipt_formats``
    limits the receipt headers used by every receipt feature.
    """

    long: Period
    short: Period
    calc_dt: dt.date
    formats: tuple[tuple[str, str], ...]
    receipt_formats: tuple[str, ...]
    segment_formats: tuple[tuple[str, str], ...]
    levels: tuple[int, ...] = (1, 0)
    price_tiers: tuple[int, ...] = (1, 2, 3, 4)
    home_region_days: int = 60

    def __post_init__(self):
        if self.long.end != self.short.end:
            raise ValueError("long and short windows must end on the same day")
        if self.long.suffix == self.short.suffix:
            raise ValueError(f"window names collide: {self.long.suffix}")

    def as_of(self, calc_dt: dt.date) -> "FeatureParams":
        return FeatureParams(self.long, self.short, calc_dt, self.formats, self.receipt_formats,
                             self.segment_formats, self.levels, self.price_tiers, self.home_region_days)


@dataclass(frozen=True)
class OutlierPolicy:
    """Which matrix columns are fenced and how (mode 'iqr' or 'default')."""

    mode: str = "iqr"
    columns: tuple[str, ...] = ("enrollment_days", "rto_1m", "avg_daily_bill_1m")
    min_enrollment: int = 90

    def __post_init__(self):
        if self.mode not in ("iqr", "default"):
            raise ValueError(f"unknown outlier mode {self.mode!r}")


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree settings; brand mode uses ``trees``, category mode ``category_trees``.

    ``rows_per_task`` is how many training rows a task reads at most in each of the passes that every tree
    level takes.  Split candidates are drawn per task, so another value or number of cores can give slightly
    different trees.
    """

    trees: int = 200
    category_trees: int = 400
    learning_rate: float = 0.03
    max_depth: int = 7
    feature_fraction: float = 0.8
    min_rows_per_leaf: int = 20
    subsample: float = 1.0
    seed: int = 42
    split_seed: int = 27
    holdout_fraction: float = 0.2
    rows_per_task: int = 200_000

    def tree_count(self, campaign: Campaign) -> int:
        return self.trees if campaign.brand_mode else self.category_trees


@dataclass(frozen=True)
class RunParams:
    """Everything a training-and-scoring run needs."""

    campaigns: tuple[Campaign, ...]
    labels: LabelParams
    train_features: FeatureParams
    score_features: FeatureParams
    outliers: OutlierPolicy = field(default_factory=OutlierPolicy)
    model: ModelParams = field(default_factory=ModelParams)
    region_top_n: int = 100
    region_coverage: float = 1.0
    description: str = ""
