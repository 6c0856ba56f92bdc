"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "bank",
    "department",
    "employee",
    "merchant",
    "terminal",
    "warehouse",
    "staging_dep",
    "service_order",
    "service_order_assignment",
    "service_order_intake",
    "assignment_log",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def sql_rows(con, sql):
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=sort_key)
