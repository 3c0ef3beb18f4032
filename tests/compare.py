"""Comparing a Spark result with a DuckDB statement over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("feed_messages", "ticks", "trips", "devices", "cameras")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_arrow(table, digits: int = 6) -> Counter:
    cols = table.column_names
    return Counter(tuple(norm(r[c], digits) for c in cols) for r in table.to_pylist())


def spark_rows(df, digits: int = 6) -> tuple[list[str], Counter]:
    table = df.toArrow()
    return table.column_names, rows_of_arrow(table, digits)


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    table = con.sql(sql).to_arrow_table()
    return table.column_names, rows_of_arrow(table, digits)


def assert_same(df, con, sql: str, digits: int = 6) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:5]
        only_d = list((d_rows - s_rows).items())[:5]
        raise AssertionError(f"rows differ: spark-only {only_s} duckdb-only {only_d}")
    return sum(s_rows.values())
