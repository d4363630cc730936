"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "locations", "weather_codes", "cargo_types", "warehouses", "warehouse_cargo",
    "warehouse_changes", "forecast_responses", "daily_forecasts", "risk_assessments",
]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_multiset(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[dict], list[str]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


def diff(spark_df, con, sql: str) -> str:
    """Empty string when equal; otherwise a short description of the difference."""
    ours = spark_rows(spark_df)
    theirs, cols = duck_rows(con, sql)
    if set(cols) != set(spark_df.columns):
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    a, b = as_multiset(ours, cols), as_multiset(theirs, cols)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"{sum(a.values())} vs {sum(b.values())} rows; only spark: {list(only_a.items())[:3]}; "
            f"only sql: {list(only_b.items())[:3]}")
