"""The report spine: availability rows that define which report rows exist.

The spine is small (weeks x cities x generations), so joining aggregated facts onto it is
cheap; the facts are always reduced to one row per key before they meet the spine, which
also keeps counts from being multiplied by repeated spine rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkpi.config import DEFAULT_CONFIG, KEY, PIVOT_FAULT_COLUMNS, ReportConfig
from netkpi.functions.measures import zero_fill
from netkpi.operators.predicates import in_list

SPINE_COLUMNS = (
    "yearweek",
    "city",
    "technology",
    "availability_pct",
    "site_unavail_hours",
    "cell_unavail_hours",
    "site_count",
)


def report_spine(availability: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Availability rows of a report generation from the first report week on.

    Week keys compare as text and there is no upper bound. Cities are not filtered, and
    repeated rows stay repeated.
    """
    return availability.where(
        in_list(F.col("technology"), config.technologies) & (F.col("yearweek") >= F.lit(config.first_week))
    ).select(*SPINE_COLUMNS)


def spine_keys(spine: DataFrame) -> DataFrame:
    """Distinct (yearweek, city, technology) of the spine."""
    return spine.select(*KEY).distinct()


def availability_disposition(availability: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every availability row with its fate: unlisted_technology, before_first_week or kept."""
    fate = (
        F.when(
            ~F.coalesce(F.col("technology").isin(*config.technologies), F.lit(False)),
            F.lit("unlisted_technology"),
        )
        .when(
            ~F.coalesce(F.col("yearweek") >= F.lit(config.first_week), F.lit(False)),
            F.lit("before_first_week"),
        )
        .otherwise(F.lit("kept"))
    )
    return availability.select(*KEY, fate.alias("fate"))


def spine_duplicate_keys(spine: DataFrame) -> DataFrame:
    """Spine keys listed more than once, with their row count and number of distinct rows."""
    distinct_rows = spine.groupBy(*SPINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy(*KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("row_count") >= 2)
    )


def spine_with_complaints(spine: DataFrame, weekly_complaint_counts: DataFrame) -> DataFrame:
    """Every spine row with the weekly complaint count of its key, 0 when there is none.

    The counts hold at most one row per (week, report city, generation), a bound that
    grows with calendar time only, so they are broadcast and the spine is not shuffled.
    """
    return spine.join(F.broadcast(weekly_complaint_counts), list(KEY), "left").select(
        *SPINE_COLUMNS, zero_fill(F.col("complaint_count")).alias("complaint_count")
    )


def spine_with_faults(spine: DataFrame, fault_pivot: DataFrame) -> DataFrame:
    """Every spine row with the fourteen fault-type counts of its key, 0 when there are none.

    The pivot holds at most one row per (week, report city, generation) plus one NULL-week
    row per city and generation, so it is broadcast and the spine is not shuffled.
    """
    return spine.join(F.broadcast(fault_pivot), list(KEY), "left").select(
        *SPINE_COLUMNS, *[zero_fill(F.col(c)).alias(c) for c in PIVOT_FAULT_COLUMNS]
    )


def unmatched_counts(counts: DataFrame, spine: DataFrame) -> DataFrame:
    """Rows of a per-key count table that no spine row receives (exact key match)."""
    return counts.join(spine_keys(spine), list(KEY), "left_anti")


def spine_coverage(spine: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per spine week, how many of the report's city-generation keys are present and which are missing.

    Keys are written ``city/technology``; only the report cities and generations count, so
    rows of other cities stay in the report but do not cover a key. The expected key list
    is built from the configuration (cities x generations), never from the data, so no
    product of data rows is formed.
    """
    expected = [f"{city}/{tech}" for city in config.cities for tech in config.technologies]
    listed = F.when(
        F.col("city").isin(*config.cities), F.concat_ws("/", F.col("city"), F.col("technology"))
    )
    present = spine.groupBy("yearweek").agg(F.collect_set(listed).alias("present"))
    wanted = F.array(*[F.lit(k) for k in expected])
    return present.select(
        "yearweek",
        F.size("present").cast("long").alias("present_keys"),
        F.array_sort(F.array_except(wanted, F.col("present"))).alias("missing_keys"),
    )
