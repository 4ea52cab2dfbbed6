"""Outlier fences for scoring audiences.

All bounds come from the unfiltered matrix and are inclusive; each bound is
rounded to an integer half to even.  A row is kept only if it passes every
rule, in any order of the listed columns.

| mode | column prefix | rule |
| --- | --- | --- |
| any | enrollment_days | tenure: value >= minimum |
| iqr | rto, avg_daily_bill | p25 - 2 IQR .. p75 + 2 IQR, zeros included |
| default | rto | exp(m - 3s) .. exp(m + 2s), m and s of ln(x) over x > 0 |
| default | avg_daily_bill | own exp(m - 3s) .. the paired rto upper bound / 2.5 |
| default | trn_days | p25 - 1.5 IQR .. p75 + 1.5 IQR |

Quantiles are exact (see ``exact_quantiles``) unless ``approximate`` is set;
bounds are scalars and enter the filter as literals, so scoring the fenced
matrix is a single map-side filter.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.config import OutlierPolicy
from audiencekit.functions.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_many

log = logging.getLogger(__name__)

TENURE_COLUMN = "enrollment_days"


@dataclass(frozen=True)
class Fence:
    column: str
    lower: float | None
    upper: float | None

    def keeps(self) -> Column:
        v = F.col(self.column)
        cond = F.lit(True)
        if self.lower is not None:
            cond = cond & (v >= F.lit(self.lower))
        if self.upper is not None:
            cond = cond & (v <= F.lit(self.upper))
        return cond


def _round(x: float | None) -> float | None:
    return None if x is None or math.isnan(x) else float(round(x))


def iqr_fence(matrix: DataFrame, column: str, k: float, *, approximate: bool = False,
              quartiles: tuple | None = None) -> Fence:
    """p25 - k IQR .. p75 + k IQR over every row, zeros included."""
    if quartiles is not None:
        p25, p75 = quartiles
    elif approximate:
        p25, p75 = approx_quantiles(matrix, column, [0.25, 0.75], accuracy=10_000)
    else:
        p25, p75 = exact_quantiles(matrix, column, [0.25, 0.75])
    if p25 is None:
        return Fence(column, None, None)
    iqr = p75 - p25
    return Fence(column, _round(p25 - k * iqr), _round(p75 + k * iqr))


def log_stats(matrix: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Mean and sample standard deviation of ln(x) over x > 0 (None with < 2 values)."""
    lx = F.when(F.col(column) > 0, F.ln(F.col(column)))
    row = matrix.agg(F.avg(lx).alias("m"), F.stddev_samp(lx).alias("s"), F.count(lx).alias("n")).first()
    if row["n"] is None or row["n"] < 2:
        return None, None
    return row["m"], row["s"]


def log_sigma_fence(matrix: DataFrame, column: str) -> Fence:
    """exp(m - 3s) .. exp(m + 2s) of the column's positive values."""
    m, s = log_stats(matrix, column)
    if m is None:
        return Fence(column, None, None)
    return Fence(column, _round(math.exp(m - 3 * s)), _round(math.exp(m + 2 * s)))


def daily_bill_fence(matrix: DataFrame, column: str, spend_fence: Fence) -> Fence:
    """Own log-normal lower bound; upper = the spend column's rounded upper bound / 2.5."""
    m, s = log_stats(matrix, column)
    lower = None if m is None else _round(math.exp(m - 3 * s))
    upper = None if spend_fence.upper is None else _round(spend_fence.upper / 2.5)
    return Fence(column, lower, upper)


def _suffix(column: str, prefix: str) -> str:
    return column[len(prefix):]


def fences(matrix: DataFrame, policy: OutlierPolicy, *, approximate: bool = False) -> list[Fence]:
    """The fence for every listed column that has a rule (tenure included)."""
    out: list[Fence] = []
    spend: dict[str, Fence] = {}
    listed = list(policy.columns)
    # all interquartile fences read their exact quartiles in the same two passes
    iqr_cols = [c for c in listed if (policy.mode == "iqr" and (c.startswith("rto") or c.startswith("avg_daily_bill")))
                or (policy.mode == "default" and c.startswith("trn_days"))]
    quartiles = {} if approximate or not iqr_cols else {
        c: tuple(q) for c, q in exact_quantiles_many(matrix, {c: (c, [0.25, 0.75]) for c in iqr_cols}).items()}
    # spend fences first, so daily-bill fences can pair with them in any listed order
    ordered = sorted(listed, key=lambda c: 0 if c.startswith("rto") else 1)
    for col in ordered:
        if col.startswith(TENURE_COLUMN):
            out.append(Fence(col, float(policy.min_enrollment), None))
        elif policy.mode == "iqr" and (col.startswith("rto") or col.startswith("avg_daily_bill")):
            out.append(iqr_fence(matrix, col, 2.0, approximate=approximate, quartiles=quartiles.get(col)))
        elif policy.mode == "default" and col.startswith("rto"):
            f = log_sigma_fence(matrix, col)
            spend[_suffix(col, "rto")] = f
            out.append(f)
        elif policy.mode == "default" and col.startswith("avg_daily_bill"):
            key = _suffix(col, "avg_daily_bill")
            if key not in spend:
                raise ValueError(f"{col} needs its spend column rto{key} among the fenced columns")
            out.append(daily_bill_fence(matrix, col, spend[key]))
        elif policy.mode == "default" and col.startswith("trn_days"):
            out.append(iqr_fence(matrix, col, 1.5, approximate=approximate, quartiles=quartiles.get(col)))
        else:
            log.info("no outlier rule for column %s in mode %s; skipped", col, policy.mode)
    order = {c: i for i, c in enumerate(listed)}
    return sorted(out, key=lambda f: order[f.column])


def _passes(fs: list[Fence], *, tenure: bool | None = None) -> Column:
    cond = F.lit(True)
    for f in fs:
        is_tenure = f.column.startswith(TENURE_COLUMN)
        if tenure is None or tenure == is_tenure:
            cond = cond & f.keeps()
    return cond


def remove_outliers(matrix: DataFrame, policy: OutlierPolicy, *, approximate: bool = False,
                    fitted: list[Fence] | None = None) -> DataFrame:
    """Matrix rows that pass the tenure rule and every fence."""
    fs = fitted if fitted is not None else fences(matrix, policy, approximate=approximate)
    return matrix.where(_passes(fs))


def fence_report(matrix: DataFrame, fs: list[Fence]) -> DataFrame:
    """column_name, lower, upper and the count of matrix rows each fence keeps."""
    spark = matrix.sparkSession
    counts = matrix.agg(*[F.count_if(f.keeps()).alias(f"k{i}") for i, f in enumerate(fs)]).first()
    rows = [(f.column, f.lower, f.upper, int(counts[f"k{i}"])) for i, f in enumerate(fs)]
    return spark.createDataFrame(rows, "column_name string, lower double, upper double, kept bigint")


def outlier_funnel(matrix: DataFrame, policy: OutlierPolicy, *, fitted: list[Fence] | None = None) -> DataFrame:
    """Rows before filtering, dropped by tenure, dropped by fences, and remaining."""
    fs = fitted if fitted is not None else fences(matrix, policy)
    tenure_ok = _passes(fs, tenure=True)
    fences_ok = _passes(fs, tenure=False)
    return matrix.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(~tenure_ok).alias("dropped_tenure"),
        F.count_if(tenure_ok & ~fences_ok).alias("dropped_fences"),
        F.count_if(tenure_ok & fences_ok).alias("remaining"))
