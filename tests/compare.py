"""Compare result tables as multisets of rows, tolerant of float rounding and of how
each engine returns timestamps."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "order_messages", "order_details", "index_snapshot", "bulk_responses", "stream_progress",
    "checkpoint_log", "events", "orders",
)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(spark_df):
    return sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=repr)


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in res), key=repr)


def assert_same_rows(actual, expected, context=""):
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    diff = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not diff, f"{context}: first differences {diff[:3]}"
