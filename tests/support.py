"""Helpers shared by the tests: DuckDB views over input folders and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

INPUTS = ("sites", "complaints", "outages", "availability")


def data_dir(scale: str) -> str:
    """Folder of one scale (e.g. ``sf0.01``) under the TEST_DATA_DIR test-data root."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the four inputs under ``base`` registered as views."""
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duckdb(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def multiset_diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty string when both row lists are equal as multisets, else a short description."""
    a, b = Counter(left), Counter(right)
    if a == b:
        return ""
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return (
        f"{len(left)} vs {len(right)} rows; only in first: {only_left}; only in second: {only_right}"
    )
