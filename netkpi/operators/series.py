"""Chart-ready series of a report slice.

A slice may hold one city or many: every window here is partitioned by city, so the same
code serves the single-city dashboard and the all-cities precomputation in one job, and
intensities, fault totals and month markers never mix cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netkpi.config import INTENSITY_EPSILON, KEY, REPORT_FAULT_COLUMNS, SHADE_SLOPE
from netkpi.functions.measures import round_measure
from netkpi.functions.weeks import month_labels, split_yearweek, week_start

INTENSITY_METRICS = ("complaint_count", "site_unavail_hours", "site_count")
PANEL_OF_METRIC = (
    ("availability_pct", "availability"),
    ("complaint_count", "complaints"),
    ("site_unavail_hours", "site_hours"),
    ("site_count", "site_count"),
)


def week_calendar(keys: DataFrame) -> DataFrame:
    """Each distinct non-NULL week key decoded to year, week, week_start and month labels."""
    weeks = keys.where(F.col("yearweek").isNotNull()).select("yearweek").distinct()
    return decode_weeks(weeks)


def decode_weeks(weeks: DataFrame) -> DataFrame:
    """Add year, week, week_start, month_year and month to rows holding a yearweek."""
    year, week = split_yearweek(F.col("yearweek"))
    decoded = weeks.withColumns({"year": year, "week": week})
    decoded = decoded.withColumn("week_start", week_start(F.col("year"), F.col("week")))
    month_year, month = month_labels(F.col("week_start"))
    return decoded.withColumns({"month_year": month_year, "month": month})


def complaint_series(report: DataFrame) -> DataFrame:
    """Complaint counts summed per (yearweek, city, technology); keys with a NULL drop."""
    return (
        report.where(
            F.col("yearweek").isNotNull() & F.col("city").isNotNull() & F.col("technology").isNotNull()
        )
        .groupBy(*KEY)
        .agg(F.sum("complaint_count").cast("long").alias("complaint_count"))
    )


def weekly_fault_totals(slice_df: DataFrame, by: tuple[str, ...] = ("yearweek",)) -> DataFrame:
    """Each report fault column summed per ``by`` over the slice rows, zeros kept."""
    present = [c for c in REPORT_FAULT_COLUMNS if c in slice_df.columns]
    return slice_df.groupBy(*by).agg(*[F.sum(c).cast("long").alias(c) for c in present])


def weekly_fault_totals_by_city(report: DataFrame) -> DataFrame:
    """Fault totals per (city, yearweek) over all technologies, for every non-NULL city."""
    return weekly_fault_totals(report.where(F.col("city").isNotNull()), by=("city", "yearweek"))


def fault_series(totals: DataFrame, by: tuple[str, ...] = ("yearweek",)) -> DataFrame:
    """Fault totals reshaped to one row per (``by``, fault) with its fault_count."""
    faults = [c for c in REPORT_FAULT_COLUMNS if c in totals.columns]
    return totals.unpivot(list(by), faults, "fault", "fault_count")


def metric_series(slice_df: DataFrame) -> DataFrame:
    """Long series (metric, city, technology, yearweek, value) of the slice.

    Availability, site hours and site count give one row per slice row; complaints give
    one row per complaint_series key, summed over repeated slice rows.
    """
    spine_metrics = slice_df.select(
        "city",
        "technology",
        "yearweek",
        F.col("availability_pct").cast("double").alias("availability_pct"),
        F.col("site_unavail_hours").cast("double").alias("site_unavail_hours"),
        F.col("site_count").cast("double").alias("site_count"),
    ).unpivot(
        ["city", "technology", "yearweek"],
        ["availability_pct", "site_unavail_hours", "site_count"],
        "metric",
        "value",
    )
    complaints = complaint_series(slice_df).select(
        F.lit("complaint_count").alias("metric"),
        "city",
        "technology",
        "yearweek",
        F.col("complaint_count").cast("double").alias("value"),
    )
    return spine_metrics.select("metric", "city", "technology", "yearweek", "value").unionByName(
        complaints
    )


def with_intensity(series: DataFrame) -> DataFrame:
    """Add intensity = (v - min) / (max - min + 1e-6) and shade = 1 - 0.7 * intensity.

    min and max are taken over non-NULL values of the same city, metric and technology;
    a constant series gives 0 and a NULL value gives NULL.
    """
    group = Window.partitionBy("city", "metric", "technology")
    low = F.min("value").over(group)
    high = F.max("value").over(group)
    intensity = (F.col("value") - low) / (high - low + F.lit(INTENSITY_EPSILON))
    return series.withColumn("intensity", intensity).withColumn(
        "shade", F.lit(1.0) - F.lit(SHADE_SLOPE) * F.col("intensity")
    )


def metric_intensity(slice_df: DataFrame) -> DataFrame:
    """Charted bar measures of the slice with their intensity and shade, unrounded."""
    bars = metric_series(slice_df).where(F.col("metric").isin(*INTENSITY_METRICS))
    return with_intensity(bars).select(
        "metric", "city", "technology", "yearweek", "value", "intensity", "shade"
    )


def first_week_per_month(slice_df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Smallest slice week carrying each month label (per ``by``); gaps are not filled."""
    weeks = decode_weeks(slice_df.select(*by, "yearweek").distinct())
    return weeks.groupBy(*by, "month_year").agg(F.min("yearweek").alias("yearweek"))


def month_markers(slice_df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each distinct slice week with its month label on the month's first week, else ''."""
    weeks = decode_weeks(slice_df.where(F.col("yearweek").isNotNull()).select(*by, "yearweek").distinct())
    first = F.min("yearweek").over(Window.partitionBy(*by, "month_year"))
    label = F.when(F.col("yearweek") == first, F.col("month_year")).otherwise(F.lit(""))
    return weeks.select(*by, "yearweek", "month_year", label.alias("label"))


def display_rounding(report: DataFrame) -> DataFrame:
    """Complaints, site hours and site count rounded half to even for display."""
    return report.select(
        "yearweek",
        "city",
        "technology",
        round_measure(F.col("complaint_count")).alias("complaint_display"),
        round_measure(F.col("site_unavail_hours")).alias("site_hours_display"),
        round_measure(F.col("site_count")).alias("site_count_display"),
    )


def kpi_panels(slice_df: DataFrame) -> DataFrame:
    """The numbers behind the five dashboard panels of one or more city slices.

    Columns: panel, city, series, yearweek, value, display_value, intensity, month_label.
    availability and faults carry their value unchanged and no intensity; complaints,
    site_hours and site_count carry the value rounded half to even and its intensity.
    """
    measures = with_intensity(metric_series(slice_df))
    panel = F.lit(None).cast("string")
    for metric, name in PANEL_OF_METRIC:
        panel = F.when(F.col("metric") == F.lit(metric), F.lit(name)).otherwise(panel)
    is_bar = F.col("metric").isin(*INTENSITY_METRICS)
    metric_panels = measures.select(
        panel.alias("panel"),
        "city",
        F.col("technology").alias("series"),
        "yearweek",
        "value",
        F.when(is_bar, round_measure(F.col("value")).cast("double"))
        .otherwise(F.col("value"))
        .alias("display_value"),
        F.when(is_bar, F.col("intensity")).alias("intensity"),
    )
    faults = fault_series(weekly_fault_totals(slice_df, by=("city", "yearweek")), by=("city", "yearweek"))
    fault_panel = faults.select(
        F.lit("faults").alias("panel"),
        "city",
        F.col("fault").alias("series"),
        "yearweek",
        F.col("fault_count").cast("double").alias("value"),
        F.col("fault_count").cast("double").alias("display_value"),
        F.lit(None).cast("double").alias("intensity"),
    )
    markers = month_markers(slice_df, by=("city",)).select(
        "city", "yearweek", F.col("label").alias("month_label")
    )
    return (
        metric_panels.unionByName(fault_panel)
        .join(markers, ["city", "yearweek"], "left")
        .select("panel", "city", "series", "yearweek", "value", "display_value", "intensity", "month_label")
    )
