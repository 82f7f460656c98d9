"""Week keys and their decoding, checked day by day against independent definitions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from netkpi.functions.weeks import first_day_of_week_key, week_start, yearweek_key, split_yearweek


def monday_week(day: date) -> int:
    """Week 0-53 of ``day`` counted from scratch: weeks start on Monday, week 1 is the
    first week with four or more days in the year, earlier days are week 0."""
    jan1 = date(day.year, 1, 1)
    if jan1.weekday() <= 3:
        # Jan 1 falls Monday to Thursday: its week has four or more days in the year.
        week1 = jan1 - timedelta(days=jan1.weekday())
    else:
        week1 = jan1 + timedelta(days=7 - jan1.weekday())
    if day < week1:
        return 0
    return (day - week1).days // 7 + 1


def key_of(day: date) -> str:
    return f"{day.year}{monday_week(day):02d}"


CALENDAR = [
    ("2020-12-31", "202053", "2020-12-28"),
    ("2021-01-01", "202100", "2020-12-28"),
    ("2021-01-04", "202101", "2021-01-04"),
    ("2023-01-01", "202300", "2022-12-26"),
    ("2024-02-11", "202406", "2024-02-05"),
    ("2024-02-12", "202407", "2024-02-12"),
    ("2024-12-29", "202452", "2024-12-23"),
    ("2024-12-30", "202453", "2024-12-30"),
    ("2025-01-01", "202501", "2024-12-30"),
    ("2025-01-06", "202502", "2025-01-06"),
    ("2025-12-29", "202553", "2025-12-29"),
    ("2026-01-01", "202601", "2025-12-29"),
    ("2027-01-01", "202700", "2026-12-28"),
]


def test_calendar_vectors(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in CALENDAR], "d string").select(
        F.col("d"), F.col("d").cast("date").alias("day")
    )
    year, week = split_yearweek(yearweek_key(F.col("day")))
    rows = df.select(
        "d", yearweek_key(F.col("day")).alias("key"), week_start(year, week).cast("string").alias("start")
    ).collect()
    got = {r["d"]: (r["key"], r["start"]) for r in rows}
    for d, key, start in CALENDAR:
        assert got[d] == (key, start), d


def test_every_day_1990_2040_matches_independent_definition(spark):
    days = spark.sql(
        "SELECT explode(sequence(DATE'1990-01-01', DATE'2040-12-31', INTERVAL 1 DAY)) AS day"
    )
    timestamps = days.select("day", F.col("day").cast("timestamp_ntz").alias("ts"))
    rows = timestamps.select("day", yearweek_key(F.col("day")).alias("k1"), yearweek_key(F.col("ts")).alias("k2")).collect()
    assert len(rows) == 18628
    for r in rows:
        expected = key_of(r["day"])
        assert r["k1"] == expected and r["k2"] == expected, r


def iso_monday(year: int, week: int) -> date:
    jan4 = date(year, 1, 4)
    return jan4 - timedelta(days=jan4.weekday()) + timedelta(weeks=week - 1)


def test_week_start_of_every_key_is_iso_monday(spark):
    keys = [f"{y}{w:02d}" for y in range(1990, 2041) for w in range(0, 54)]
    df = spark.createDataFrame([(k,) for k in keys], "yearweek string")
    year, week = split_yearweek(F.col("yearweek"))
    rows = df.select("yearweek", week_start(year, week).alias("start")).collect()
    for r in rows:
        y, w = int(r["yearweek"][:4]), int(r["yearweek"][4:])
        assert r["start"] == iso_monday(y, w), r
        if 1 <= w <= 52:
            assert r["start"] == date.fromisocalendar(y, w, 1)


def test_null_timestamp_gives_null_key(spark):
    row = spark.createDataFrame([(None,)], "ts timestamp_ntz").select(yearweek_key(F.col("ts")).alias("k")).first()
    assert row["k"] is None


@pytest.mark.parametrize("key", ["202453", "202501", "202400", "202100", "202353", "202601", "202552"])
def test_first_day_of_week_key_bounds_keys(key):
    first = first_day_of_week_key(key)
    assert key_of(first) >= key
    assert key_of(first - timedelta(days=1)) < key
