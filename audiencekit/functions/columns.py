"""Small column expressions used across the library."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts_literal(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, compared with stored wall-clock time (no zone shift)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def day_of(ts: str | Column = "ts") -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def is_valid_sale(begin: dt.date | dt.datetime | None = None,
                  end: dt.date | dt.datetime | None = None,
                  *, require_customer: bool = True) -> Column:
    """A real customer in a real store, a sale, and begin <= ts < end.

    Every comparison with a null is null, so a null in any checked column
    fails the filter.
    """
    cond = (F.col("store_id") > 0) & (F.col("operation_type") == 1)
    if require_customer:
        cond = (F.col("customer_id") > 0) & cond
    if begin is not None:
        cond = cond & (F.col("ts") >= ts_literal(begin))
    if end is not None:
        cond = cond & (F.col("ts") < ts_literal(end))
    return cond


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, 0 when den is 0 (never a division error)."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def distinct_ids(df: DataFrame, column: str = "customer_id") -> DataFrame:
    """One row per non-null id; used for audiences that may repeat ids."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def numeric_columns(df: DataFrame) -> list[str]:
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
