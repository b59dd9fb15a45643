"""Helpers to compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "primary_deals", "secondary_deals", "project_deals", "revision_feed", "supplement",
    "cfg_new", "cfg_resale", "cfg_inventory", "cfg_tier", "holidays",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def spark_rows(df) -> Counter:
    return rows([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> Counter:
    return rows(con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
