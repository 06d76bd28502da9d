"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "daily_obs",
    "stations",
    "cities",
    "obs_files",
    "weather_replies",
    "predictions",
    "model_metrics",
    "scenarios",
    "scaler_stats",
    "model_weights",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row):
    return tuple((v is None, repr(v) if not isinstance(v, (int, float)) else round(float(v), 6)) for v in row)


def _close(a, b, rel, abs_):
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(actual, expected, rel: float = 1e-9, abs_: float = 1e-9):
    """Order-insensitive comparison of (columns, rows) pairs with a float tolerance."""
    acols, arows = actual
    ecols, erows = expected
    assert acols == ecols, (acols, ecols)
    a = sorted(arows, key=_sort_key)
    e = sorted(erows, key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(acols, ra, re_):
            assert _close(va, ve, rel, abs_), (c, ra, re_)


def check_against_sql(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9):
    con = duck(tables_dir)
    expected = duck_rows(con, sql)
    ecols = expected[0]
    actual = spark_rows(spark_df.select(*ecols))
    assert sorted(spark_df.columns) == sorted(ecols), (spark_df.columns, ecols)
    assert_same(actual, expected, rel, abs_)
