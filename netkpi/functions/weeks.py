"""Week keys and their calendar decoding.

The report's week key is ``YYYYWW``: the calendar year, then a Monday-based week number
00-53 in which week 01 is the first week with four or more days in that year. A week that
spans New Year therefore has two keys (2024-12-30 is ``202453``, 2025-01-01 is
``202501``). This is not the ISO week: days before the year's week 01 get week 00 and days
after its last full week get 53, both inside the calendar year.

Keys are decoded for display as ISO weeks (the Monday of ISO week ``WW`` of ISO year
``YYYY``), so ``202453`` and ``202501`` share the start date 2024-12-30.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_week(ts: Column) -> Column:
    """Week number 0-53 of a date or timestamp within its calendar year (NULL stays NULL).

    Within a year the number equals the ISO week, except that early-January days still in
    the previous ISO year get 0 and late-December days already in the next ISO year get 53.
    """
    iso_week = F.weekofyear(ts)
    month = F.month(ts)
    return (
        F.when((month == 1) & (iso_week >= 52), F.lit(0))
        .when((month == 12) & (iso_week == 1), F.lit(53))
        .otherwise(iso_week)
    )


def yearweek_key(ts: Column) -> Column:
    """``YYYYWW`` week key of a date or timestamp: calendar year and two-digit week."""
    return F.concat(F.year(ts).cast("string"), F.lpad(calendar_week(ts).cast("string"), 2, "0"))


def split_yearweek(key: Column) -> tuple[Column, Column]:
    """Integer year (first four characters) and week (last two) of a week key.

    A key that does not hold digits in those places gives NULL rather than failing.
    """
    text = key.cast("string")
    year = F.substring(text, 1, 4).try_cast("int")
    week = F.substring(text, 5, 2).try_cast("int")
    return year, week


def week_start(year: Column, week: Column) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``, extended linearly to weeks 0 and 53.

    ISO week 01 is the week holding January 4th, so its Monday is January 4th minus that
    day's weekday; every further week adds seven days.
    """
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_add(jan4, (week - F.lit(1)) * F.lit(7) - F.weekday(jan4))


def month_labels(day: Column) -> tuple[Column, Column]:
    """English ``Mon yyyy`` label and ``Mon`` abbreviation of a date."""
    return F.date_format(day, "MMM yyyy"), F.date_format(day, "MMM")


def first_day_of_week_key(key: str) -> date:
    """First calendar day whose week key is at least ``key`` when keys compare as text.

    Used to carry a lower bound on week keys down to event timestamps, where the Parquet
    reader can use it to skip data.
    """
    year, week = int(key[:4]), int(key[4:6])
    jan1 = date(year, 1, 1)
    jan4 = date(year, 1, 4)
    monday = jan4 - timedelta(days=jan4.weekday()) + timedelta(weeks=week - 1)
    return min(max(monday, jan1), date(year + 1, 1, 1))
