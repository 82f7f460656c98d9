"""The weekly KPI report.

One row per spine row with availability figures, the week's network complaint count and
outage counts by fault type. The plan is one lazy DataFrame:

    complaints -> period, class, generation -> join sites -> per (week, city, generation) -+
    outages -> cities, generations -> per (week, city, generation) x 14 types -------------+-> left joins
    availability -> generations, first week  (the spine)  --------------------------------+   onto spine

Both fact tables are reduced to one row per key before they meet the spine, and
their scans carry a lower time bound derived from the first report week, so Parquet row
groups of older history are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkpi.config import DEFAULT_CONFIG, KEY, REPORT_FAULT_COLUMNS, ReportConfig
from netkpi.functions.measures import merge_counts, zero_fill
from netkpi.functions.weeks import first_day_of_week_key
from netkpi.operators.complaints import weekly_complaints
from netkpi.operators.outages import weekly_fault_pivot
from netkpi.operators.spine import report_spine


def report_columns(joined: DataFrame) -> DataFrame:
    """The report's twenty columns from a spine joined with complaint and fault counts."""
    faults = []
    for column in REPORT_FAULT_COLUMNS:
        if column == "power_faults":
            faults.append(
                merge_counts(F.col("power_faults"), F.col("power_failure_faults")).alias(column)
            )
        else:
            faults.append(zero_fill(F.col(column)).alias(column))
    return joined.select(
        "yearweek",
        "technology",
        "city",
        "availability_pct",
        "site_unavail_hours",
        "cell_unavail_hours",
        zero_fill(F.col("site_count")).alias("site_count"),
        zero_fill(F.col("complaint_count")).alias("complaint_count"),
        *faults,
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Report order: yearweek, city, technology ascending, NULLs first."""
    return report.orderBy(
        F.col("yearweek").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
        F.col("technology").asc_nulls_first(),
    )


def assemble_report(spine: DataFrame, complaint_counts: DataFrame, fault_pivot: DataFrame) -> DataFrame:
    """Left-join per-key complaint counts and fault pivot onto the spine (unsorted).

    Both count tables hold at most one row per (week, report city, report generation):
    7 x 4 keys a week, about 1,500 rows per year of data however many events there are.
    That bound lets them be broadcast outright, so the spine is never shuffled.
    """
    joined = spine.join(F.broadcast(complaint_counts), list(KEY), "left").join(
        F.broadcast(fault_pivot), list(KEY), "left"
    )
    return report_columns(joined)


def weekly_report(
    complaints: DataFrame,
    sites: DataFrame,
    outages: DataFrame,
    availability: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    sort: bool = True,
) -> DataFrame:
    """The weekly KPI report, sorted by yearweek, city, technology unless ``sort`` is False."""
    first_day = first_day_of_week_key(config.first_week)
    report = assemble_report(
        report_spine(availability, config),
        weekly_complaints(complaints, sites, config, opened_from=first_day),
        weekly_fault_pivot(outages, config, started_from=first_day),
    )
    return sort_report(report) if sort else report


def report_totals(report: DataFrame) -> DataFrame:
    """One row: number of report rows, total complaints and total reported faults."""
    fault_sum = None
    for column in REPORT_FAULT_COLUMNS:
        term = F.coalesce(F.col(column), F.lit(0))
        fault_sum = term if fault_sum is None else fault_sum + term
    return report.agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.coalesce(F.sum("complaint_count"), F.lit(0)).cast("long").alias("complaint_total"),
        F.coalesce(F.sum(fault_sum), F.lit(0)).cast("long").alias("fault_total"),
    )
