"""Row predicates shared by the operators.

All compare exactly (case, blanks and accents count) and treat NULL as not matching, so a
filter built from them drops rows with NULL in the tested column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ntz(day: date) -> Column:
    """Timestamp-without-zone literal at midnight of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def in_period(ts: Column, start: date, end: date) -> Column:
    """``start <= ts < end``; NULL fails. A plain range, so Parquet can skip row groups."""
    return (ts >= ntz(start)) & (ts < ntz(end))


def in_list(column: Column, values: Sequence[str]) -> Column:
    """Exact membership; an empty list matches nothing."""
    values = list(values)
    return column.isin(*values) if values else F.lit(False)


def in_cities(df: DataFrame, cities: Sequence[str], column: str = "city") -> DataFrame:
    """Rows whose city is exactly one of ``cities``."""
    return df.where(in_list(F.col(column), cities))


def in_technologies(df: DataFrame, technologies: Sequence[str], column: str = "technology") -> DataFrame:
    """Rows whose technology is exactly one of ``technologies``, with no normalisation."""
    return df.where(in_list(F.col(column), technologies))


def since_week(df: DataFrame, first_week: str, column: str = "yearweek") -> DataFrame:
    """Rows whose week key is at least ``first_week`` compared as text; no upper bound."""
    return df.where(F.col(column) >= F.lit(first_week))
