"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ("receipt_lines", "receipts", "stores", "products", "customers", "segments",
          "eligible_customers", "audience")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{round(v, 3):+020.3f}"))
        else:
            key.append((1, repr(v)))
    return key


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_equal(left, right, *, rel=1e-9):
    """Multiset equality with float tolerance; returns (ok, message)."""
    left = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel=rel) for x, y in zip(a, b)):
            return False, f"row {i} differs:\n  spark  {a}\n  duckdb {b}"
    return True, ""


def assert_matches_sql(df, con, sql: str, *, rel=1e-9):
    got = [tuple(r) for r in df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert names == df.columns, f"columns differ: {df.columns} vs {names}"
    ok, msg = rows_equal(got, want, rel=rel)
    assert ok, msg
