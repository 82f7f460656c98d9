"""Null handling and display rounding of report measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_fill(value: Column) -> Column:
    """Count that is 0 where no row supplied one."""
    return F.coalesce(value, F.lit(0))


def merge_counts(*values: Column) -> Column:
    """NULL-safe sum of counts, used to fold one fault type into another."""
    total = zero_fill(values[0])
    for value in values[1:]:
        total = total + zero_fill(value)
    return total


def round_measure(value: Column) -> Column:
    """Whole number for display, halves to the even neighbour (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(value, 0).cast("long")


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL so that later casts and sums treat it as missing."""
    return F.nanvl(value, F.lit(None).cast("double"))
