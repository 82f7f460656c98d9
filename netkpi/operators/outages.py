"""Outage operators: report cities and generations, weekly counts and the fault pivot.

The pivot is fused into a single aggregation with one conditional count per fault type,
so the outage facts are shuffled once, after map-side partial aggregation, instead of
once for the per-type counts and again for the pivot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkpi.config import DEFAULT_CONFIG, KEY, ReportConfig
from netkpi.functions.labels import fault_count_columns
from netkpi.functions.weeks import yearweek_key
from netkpi.operators.predicates import in_list, ntz


def listed_outages(outages: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outages in a report city and a report generation, compared exactly; all columns."""
    return outages.where(
        in_list(F.col("city"), config.cities) & in_list(F.col("technology"), config.technologies)
    )


def weekly_outages(outages: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listed outages counted per (yearweek, city, technology, fault_type) of their start.

    A NULL start gives a NULL week; NULL weeks and NULL fault types form their own groups.
    """
    return (
        listed_outages(outages, config)
        .select(
            yearweek_key(F.col("started_at")).alias("yearweek"),
            "city",
            "technology",
            "fault_type",
        )
        .groupBy("yearweek", "city", "technology", "fault_type")
        .agg(F.count(F.lit(1)).alias("outage_count"))
    )


def weekly_fault_pivot(
    outages: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    started_from: date | None = None,
) -> DataFrame:
    """Fourteen zero-filled fault-type counts per (yearweek, city, technology) of listed outages.

    ``started_from`` optionally narrows the scan to outages started on or after a day;
    NULL starts then drop, which is right whenever only real weeks are wanted.
    """
    condition = in_list(F.col("city"), config.cities) & in_list(F.col("technology"), config.technologies)
    if started_from is not None:
        condition = condition & (F.col("started_at") >= ntz(started_from))
    return (
        outages.where(condition)
        .select(
            yearweek_key(F.col("started_at")).alias("yearweek"),
            "city",
            "technology",
            "fault_type",
        )
        .groupBy(*KEY)
        .agg(*fault_count_columns(F.col("fault_type"), config))
    )


def pivot_fault_counts(weekly_outage_counts: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fourteen zero-filled fault-type columns per key from per-type weekly outage counts.

    The two-step form of weekly_fault_pivot for callers that already hold the output of
    weekly_outages: each column sums outage_count over the key's rows of that exact type;
    a key with only other or NULL types gets a row of zeros.
    """
    return weekly_outage_counts.groupBy(*KEY).agg(
        *[
            F.coalesce(
                F.sum(F.when(F.col("fault_type") == F.lit(label), F.col("outage_count")).otherwise(0)),
                F.lit(0),
            )
            .cast("long")
            .alias(column)
            for column, label in config.fault_types
        ]
    )


def outage_disposition(
    outages: DataFrame, spine_keys: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every outage row with the first rule that keeps it out of the report's fault columns.

    fate is unlisted_city, unlisted_technology, unreported_type, no_spine_row or counted.
    ``spine_keys`` holds the distinct (yearweek, city, technology) of the report spine.
    """
    reported = [label for column, label in config.fault_types if column != "service_faults"]
    rows = outages.select(
        "incident_id",
        yearweek_key(F.col("started_at")).alias("yearweek"),
        "city",
        "technology",
        "fault_type",
    )
    flagged = rows.join(spine_keys.withColumn("in_spine", F.lit(True)), list(KEY), "left")
    fate = (
        F.when(~F.coalesce(F.col("city").isin(*config.cities), F.lit(False)), F.lit("unlisted_city"))
        .when(
            ~F.coalesce(F.col("technology").isin(*config.technologies), F.lit(False)),
            F.lit("unlisted_technology"),
        )
        .when(~F.coalesce(F.col("fault_type").isin(*reported), F.lit(False)), F.lit("unreported_type"))
        .when(F.col("in_spine").isNull(), F.lit("no_spine_row"))
        .otherwise(F.lit("counted"))
    )
    return flagged.select(
        "incident_id", "yearweek", "city", "technology", "fault_type", fate.alias("fate")
    )


def arrival_lag(complaints: DataFrame, outages: DataFrame) -> DataFrame:
    """How late rows arrive, per source and calendar month of loading.

    Columns: source (complaints or outages), load_month (first day), rows, dated_rows (rows
    with an event time), late_rows (loaded on or after the Monday that closes the event's
    week) and max_lag_days (largest whole-day gap between event and loading). Late rows are
    what an incremental refresh must reach back for. Each scan task reduces its rows to a
    handful of partial aggregates before the shuffle.
    """

    def per_month(df: DataFrame, source: str, event: str) -> DataFrame:
        week_closes = F.date_add(F.to_date(F.date_trunc("week", F.col(event))), 7)
        return df.groupBy(
            F.lit(source).alias("source"),
            F.to_date(F.date_trunc("month", "loaded_at")).alias("load_month"),
        ).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(event).alias("dated_rows"),
            F.count_if(F.to_date("loaded_at") >= week_closes).alias("late_rows"),
            F.max(F.datediff(F.col("loaded_at"), F.col(event))).alias("max_lag_days"),
        )

    return per_month(complaints, "complaints", "opened_at").unionByName(
        per_month(outages, "outages", "started_at")
    )
