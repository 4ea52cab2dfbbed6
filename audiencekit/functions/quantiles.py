"""Exact and approximate quantiles that never gather a column in one place.

``exact_quantiles`` returns the quantile linearly interpolated between the
order statistics at rank q * (n - 1) (the usual 'linear' definition).  Spark's
exact ``percentile`` aggregate keeps every distinct value of the column in a
single buffer; at hundreds of millions of customers that buffer no longer fits
one task.  Instead we

1. ask ``percentile_approx`` for a narrow value bracket around each wanted
   rank (its rank error is at most n / accuracy),
2. count, in one distributed pass, the values below each bracket and the
   occurrences of each distinct value inside it, and
3. walk those few counts on the driver to read the exact order statistics.

Only bracket contents reach the driver: about 6 n / accuracy distinct values
per quantile, whatever the size of the column.  If a bracket misses its rank
(it cannot with Spark's guarantee, but we check) it is widened and retried.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000


def _interpolate(lo: float, hi: float, frac: float) -> float:
    return lo + (hi - lo) * frac


def _merge(intervals: list[tuple[float, float]]) -> list[tuple[float, float]]:
    out: list[tuple[float, float]] = []
    for lo, hi in sorted(intervals):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], hi))
        else:
            out.append((lo, hi))
    return out


def exact_quantiles(df: DataFrame, column: str | Column, probs: Sequence[float], *,
                    accuracy: int = DEFAULT_ACCURACY) -> list[float | None]:
    """Exact linear-interpolation quantiles of a numeric column (nulls ignored).

    Returns one float per probability, or None for each when the column has
    no non-null value.
    """
    return exact_quantiles_many(df, {"v": (column, list(probs))}, accuracy=accuracy)["v"]


def exact_quantiles_many(df: DataFrame, wanted: dict, *, accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Exact quantiles of several columns in the same two passes.

    ``wanted`` maps a result name to (column, probabilities); the result maps
    each name to its list of quantiles (None entries for an all-null column).
    """
    names = list(wanted)
    cols = {n: (F.col(c) if isinstance(c, str) else c).cast("double") for n, (c, _) in wanted.items()}
    probs = {n: list(p) for n, (_, p) in wanted.items()}
    delta = 3.0 / accuracy
    aggs = []
    for i, n in enumerate(names):
        lows = [max(0.0, p - delta) for p in probs[n]]
        highs = [min(1.0, p + delta) for p in probs[n]]
        aggs += [F.count(cols[n]).alias(f"n{i}"), F.percentile_approx(cols[n], lows + highs, accuracy).alias(f"b{i}"),
                 F.min(cols[n]).alias(f"lo{i}"), F.max(cols[n]).alias(f"hi{i}")]
    stats = df.agg(*aggs).first()
    out: dict = {}
    brackets, counts = {}, {}
    for i, n in enumerate(names):
        counts[n] = stats[f"n{i}"]
        if not counts[n]:
            out[n] = [None for _ in probs[n]]
            continue
        k = len(probs[n])
        brackets[n] = [(stats[f"b{i}"][j], stats[f"b{i}"][k + j]) for j in range(k)]
    pending = [n for n in names if n not in out]
    for _ in range(3):
        if not pending:
            break
        got = _read_ranks_many(df, {n: (cols[n], counts[n], probs[n], brackets[n]) for n in pending})
        for n, res in got.items():
            if res is not None:
                out[n] = res
        pending = [n for n in pending if n not in out]
        # widen a bracket that missed its rank: fall back towards the full range
        for i, n in enumerate(names):
            if n in pending:
                brackets[n] = [(stats[f"lo{i}"], stats[f"hi{i}"]) for _ in probs[n]]
    if pending:
        raise RuntimeError("quantile bracket search did not converge")
    return out


def _read_ranks_many(df: DataFrame, specs: dict) -> dict:
    """One pass: per column, counts below each bracket and of each distinct value inside."""
    parts = []
    for n, (col, _, _, brackets) in specs.items():
        merged = _merge(brackets)
        gap = sum(((col > F.lit(hi)).cast("int") for _, hi in merged), F.lit(0))
        inside = None
        for lo, hi in merged:
            cond = col.between(F.lit(lo), F.lit(hi))
            inside = cond if inside is None else (inside | cond)
        parts.append(F.when(col.isNotNull(), F.struct(F.lit(n).alias("name"), gap.alias("gap"),
                                                       F.when(inside, col).alias("value"))))
    tagged = df.select(F.explode(F.array(*parts)).alias("t")).where(F.col("t").isNotNull()).select("t.*")
    rows = tagged.groupBy("name", "gap", "value").count().collect()
    result = {}
    for n, (_, total, probs, _) in specs.items():
        counted = [r for r in rows if r["name"] == n]
        result[n] = _walk(counted, total, probs)
    return result


def _walk(counted, n: int, probs) -> list[float] | None:
    # order: the gap's outside values (value null) come before the bracket's values
    counted = sorted(counted, key=lambda r: (r["gap"], r["value"] is not None, r["value"] or 0.0))
    runs: list[tuple[int, int, float]] = []
    pos = 0
    for r in counted:
        if r["value"] is not None:
            runs.append((pos, pos + r["count"], r["value"]))
        pos += r["count"]
    if pos != n:
        return None

    def at(rank: int) -> float | None:
        for start, end, value in runs:
            if start <= rank < end:
                return value
        return None

    out = []
    for p in probs:
        rn = (n - 1) * p
        lo_rank, hi_rank = math.floor(rn), math.ceil(rn)
        lo_v, hi_v = at(lo_rank), at(hi_rank)
        if lo_v is None or hi_v is None:
            return None
        out.append(lo_v if lo_rank == hi_rank else _interpolate(lo_v, hi_v, rn - lo_rank))
    return out


def approx_quantiles(df: DataFrame, column: str | Column, probs: Sequence[float], *,
                     accuracy: int = 10_000) -> list[float | None]:
    """Quantiles whose rank lies within n / accuracy of the exact rank."""
    col = (F.col(column) if isinstance(column, str) else column).cast("double")
    row = df.select(F.percentile_approx(col, list(probs), accuracy).alias("q")).first()
    if row["q"] is None:
        return [None for _ in probs]
    return list(row["q"])
