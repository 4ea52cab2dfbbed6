"""Calendar periods: tag facts with the [start, end) period that contains them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.columns import date_literal


def period_bounds(day: Column, begin: dt.date, freq: str | int = "month") -> tuple[Column, Column]:
    """(start, end) of the period containing ``day``.

    ``freq='month'`` gives calendar months; an integer gives consecutive
    fixed-length periods of that many days starting at ``begin``.
    """
    if freq == "month":
        start = F.trunc(day, "month")
        return start, F.add_months(start, 1)
    if isinstance(freq, int) and freq > 0:
        offset = F.floor(F.datediff(day, date_literal(begin)) / F.lit(freq)).cast("int") * F.lit(freq)
        start = F.date_add(date_literal(begin), offset)
        return start, F.date_add(start, F.lit(freq))
    raise ValueError(f"unknown period frequency {freq!r}")


def assign_periods(facts: DataFrame, begin: dt.date, end: dt.date, freq: str | int = "month",
                   *, day: str = "day") -> DataFrame:
    """Add ``period_start`` and ``period_end`` for rows whose day lies in [begin, end)."""
    d = F.col(day)
    start, stop = period_bounds(d, begin, freq)
    return (facts.where((d >= date_literal(begin)) & (d < date_literal(end)))
                 .withColumn("period_start", start)
                 .withColumn("period_end", stop))
