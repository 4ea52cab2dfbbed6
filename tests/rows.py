"""Tiny hand-built input tables for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from audiencekit.sources.tables import SCHEMAS


def ts(y, m, d, hh=12, mm=0):
    return dt.datetime(y, m, d, hh, mm)


def rid(n: int) -> bytes:
    return n.to_bytes(16, "big")


def lines(spark, rows):
    """rows: (customer, receipt, store, ts, op, product, amount[, loaded_at])"""
    out = []
    for r in rows:
        r = list(r)
        if len(r) == 7:
            r.append(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
        r[1] = rid(r[1]) if isinstance(r[1], int) else r[1]
        r[6] = None if r[6] is None else Decimal(str(r[6]))
        out.append(tuple(r))
    return spark.createDataFrame(out, SCHEMAS["receipt_lines"])


def receipts(spark, rows):
    """rows: (customer, receipt, store, ts, amount, op[, loaded_at])"""
    out = []
    for r in rows:
        r = list(r)
        if len(r) == 6:
            r.append(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
        r[1] = rid(r[1]) if isinstance(r[1], int) else r[1]
        r[4] = None if r[4] is None else Decimal(str(r[4]))
        out.append(tuple(r))
    return spark.createDataFrame(out, SCHEMAS["receipts"])


def stores(spark, rows):
    return spark.createDataFrame([(s, reg, fmt, dt.date(2020, 1, 1), None) for s, reg, fmt in rows],
                                 SCHEMAS["stores"])


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "customer_id bigint")
