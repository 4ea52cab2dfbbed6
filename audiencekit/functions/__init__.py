"""Column expressions and distributed helpers shared by the operators."""

from audiencekit.functions.columns import (
    day_of,
    is_valid_sale,
    safe_ratio,
    ts_literal,
)
from audiencekit.functions.quantiles import approx_quantiles, exact_quantiles
from audiencekit.functions.ranking import hash_rank, running_totals

__all__ = [
    "approx_quantiles",
    "day_of",
    "exact_quantiles",
    "hash_rank",
    "is_valid_sale",
    "running_totals",
    "safe_ratio",
    "ts_literal",
]
