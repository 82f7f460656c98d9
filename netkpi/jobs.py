"""Ready-to-run jobs over a folder holding the four inputs as ``<name>.parquet``.

Each function takes a SparkSession and the input folder and returns a lazy DataFrame;
nothing is collected. Jobs that keep stored tables (snapshots) place them in a fresh
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkpi.functions.weeks import yearweek_key
from netkpi.operators import complaints as complaint_ops
from netkpi.operators import outages as outage_ops
from netkpi.operators import insights, selection, series
from netkpi.operators import spine as spine_ops
from netkpi.operators.selection import DEFAULT_CITY, DEFAULT_TECHS
from netkpi.plans import report as report_plan
from netkpi.plans.snapshot import snapshot_report, stored_city_slice, store_report
from netkpi.plans.sql_report import weekly_report_sql as report_from_sql
from netkpi.plans.storage import workspace
from netkpi.sources.records import wire_schema, write_records
from netkpi.sources import tables


def _report(spark: SparkSession, base: str, sort: bool = False) -> DataFrame:
    inputs = tables.load_inputs(spark, base)
    return report_plan.weekly_report(
        inputs["complaints"], inputs["sites"], inputs["outages"], inputs["availability"], sort=sort
    )


def _slice(spark: SparkSession, base: str, city: str, techs: Sequence[str]) -> DataFrame:
    return selection.report_slice(_report(spark, base), city, techs)


# Loads


def load_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Complaint extracts read with the declared complaint schema."""
    return tables.load_complaints(spark, base)


def load_sites(spark: SparkSession, base: str) -> DataFrame:
    """Site roster read with the declared site schema."""
    return tables.load_sites(spark, base)


def load_outages(spark: SparkSession, base: str) -> DataFrame:
    """Outage extracts read with the declared outage schema."""
    return tables.load_outages(spark, base)


def load_availability(spark: SparkSession, base: str) -> DataFrame:
    """Weekly availability view read with the declared schema, NaN measures as NULL."""
    return tables.load_availability(spark, base)


# Complaints


def classify_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Network class of every complaint's feedback label."""
    return complaint_ops.classify_feedback(tables.load_complaints(spark, base))


def normalize_technology(spark: SparkSession, base: str) -> DataFrame:
    """Radio generation of every complaint's raw technology label."""
    return complaint_ops.normalize_technology(tables.load_complaints(spark, base))


def complaints_in_period(spark: SparkSession, base: str) -> DataFrame:
    """Complaints opened within the reporting period."""
    return complaint_ops.complaints_in_period(tables.load_complaints(spark, base))


def complaints_with_city(spark: SparkSession, base: str) -> DataFrame:
    """Complaints paired with the city of every roster row of their site."""
    return complaint_ops.complaints_with_city(
        tables.load_complaints(spark, base),
        tables.load_sites(spark, base),
    )


def categorized_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Complaints in the period with city, network class and generation."""
    return complaint_ops.categorized_complaints(
        tables.load_complaints(spark, base),
        tables.load_sites(spark, base),
    )


def network_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Complaints the weekly counts include."""
    return complaint_ops.network_complaints(
        tables.load_complaints(spark, base),
        tables.load_sites(spark, base),
    )


def weekly_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Network complaint counts per week, city and generation."""
    return complaint_ops.weekly_complaints(
        tables.load_complaints(spark, base),
        tables.load_sites(spark, base),
    )


def complaint_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Complaints in the period per week, city, generation and class, nothing excluded."""
    return complaint_ops.complaint_class_counts(
        tables.load_complaints(spark, base),
        tables.load_sites(spark, base),
    )


def complaint_disposition(spark: SparkSession, base: str) -> DataFrame:
    """Every complaint row with the first rule that keeps it out of the counts, or counted."""
    return complaint_ops.complaint_disposition(
        tables.load_complaints(spark, base),
        tables.load_sites(spark, base),
    )


def duplicate_sites(spark: SparkSession, base: str) -> DataFrame:
    """Site ids listed more than once in the roster."""
    return complaint_ops.duplicate_sites(tables.load_sites(spark, base))


def date_week_keys(spark: SparkSession, base: str) -> DataFrame:
    """Week key of every distinct date on which a complaint opened or an outage started."""
    days = (
        tables.load_complaints(spark, base)
        .select(F.to_date("opened_at").alias("day"))
        .unionByName(tables.load_outages(spark, base).select(F.to_date("started_at").alias("day")))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    return days.select("day", yearweek_key(F.col("day")).alias("yearweek"))


# Outages


def listed_outages(spark: SparkSession, base: str) -> DataFrame:
    """Outages in the report cities and generations."""
    return outage_ops.listed_outages(tables.load_outages(spark, base))


def weekly_outages(spark: SparkSession, base: str) -> DataFrame:
    """Outage counts per week, city, technology and fault type."""
    return outage_ops.weekly_outages(tables.load_outages(spark, base))


def weekly_fault_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Fourteen fault-type counts per week, city and technology."""
    return outage_ops.weekly_fault_pivot(tables.load_outages(spark, base))


def outage_disposition(spark: SparkSession, base: str) -> DataFrame:
    """Every outage row with the first rule that keeps it out of the report, or counted."""
    spine = spine_ops.report_spine(tables.load_availability(spark, base))
    return outage_ops.outage_disposition(
        tables.load_outages(spark, base),
        spine_ops.spine_keys(spine),
    )


# Spine


def report_spine(spark: SparkSession, base: str) -> DataFrame:
    """Availability rows that define the report's rows."""
    return spine_ops.report_spine(tables.load_availability(spark, base))


def availability_disposition(spark: SparkSession, base: str) -> DataFrame:
    """Every availability row, kept as a report row or dropped and why."""
    return spine_ops.availability_disposition(tables.load_availability(spark, base))


def spine_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Report keys that the availability view lists more than once."""
    return spine_ops.spine_duplicate_keys(
        spine_ops.report_spine(tables.load_availability(spark, base)),
    )


def spine_with_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Spine rows with their weekly network complaint count."""
    spine = spine_ops.report_spine(tables.load_availability(spark, base))
    counts = complaint_ops.weekly_complaints(
        tables.load_complaints(spark, base), tables.load_sites(spark, base)
    )
    return spine_ops.spine_with_complaints(spine, counts)


def spine_with_faults(spark: SparkSession, base: str) -> DataFrame:
    """Spine rows with their fourteen weekly fault-type counts."""
    spine = spine_ops.report_spine(tables.load_availability(spark, base))
    return spine_ops.spine_with_faults(
        spine,
        outage_ops.weekly_fault_pivot(tables.load_outages(spark, base)),
    )


def unmatched_complaint_counts(spark: SparkSession, base: str) -> DataFrame:
    """Weekly complaint counts that no report row receives."""
    spine = spine_ops.report_spine(tables.load_availability(spark, base))
    counts = complaint_ops.weekly_complaints(
        tables.load_complaints(spark, base), tables.load_sites(spark, base)
    )
    return spine_ops.unmatched_counts(counts, spine)


def unmatched_fault_counts(spark: SparkSession, base: str) -> DataFrame:
    """Weekly fault-type counts that no report row receives."""
    spine = spine_ops.report_spine(tables.load_availability(spark, base))
    return spine_ops.unmatched_counts(
        outage_ops.weekly_fault_pivot(tables.load_outages(spark, base)),
        spine,
    )


def spine_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per report week, the report city-generation keys present and missing in the spine_ops."""
    return spine_ops.spine_coverage(spine_ops.report_spine(tables.load_availability(spark, base)))


def batch_touched_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar month of loading, the report weeks an incremental refresh of it rewrites."""
    return complaint_ops.batch_touched_weeks(
        tables.load_complaints(spark, base),
        tables.load_sites(spark, base),
        tables.load_outages(spark, base),
        spine_ops.report_spine(tables.load_availability(spark, base)),
    )


def report_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Report counts per key before and after each month's arrivals."""
    return complaint_ops.report_revisions(
        tables.load_complaints(spark, base),
        tables.load_sites(spark, base),
        tables.load_outages(spark, base),
        spine_ops.report_spine(tables.load_availability(spark, base)),
    )


def arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """How late complaint and outage rows arrive, per month of loading."""
    return outage_ops.arrival_lag(
        tables.load_complaints(spark, base),
        tables.load_outages(spark, base),
    )


# Report


def weekly_report(spark: SparkSession, base: str) -> DataFrame:
    """The weekly KPI report in report order."""
    return _report(spark, base, sort=True)


def weekly_report_sql(spark: SparkSession, base: str) -> DataFrame:
    """The weekly KPI report from the parameterised SQL statement."""
    inputs = tables.load_inputs(spark, base)
    return report_from_sql(
        spark, inputs["complaints"], inputs["sites"], inputs["outages"], inputs["availability"]
    )


def report_totals(spark: SparkSession, base: str) -> DataFrame:
    """Row count, complaint total and reported-fault total of the report."""
    return report_plan.report_totals(_report(spark, base))


def rounded_measures(spark: SparkSession, base: str) -> DataFrame:
    """Report measures rounded half to even for display."""
    return series.display_rounding(_report(spark, base))


def report_snapshot(spark: SparkSession, base: str, city: str = DEFAULT_CITY) -> DataFrame:
    """One city's rows read back from the report stored once, partitioned by city."""
    path = workspace(spark, "report_snapshot")
    store_report(_report(spark, base), path)
    return stored_city_slice(spark, path, city)


def report_records_export(spark: SparkSession, base: str) -> DataFrame:
    """The report written as JSON records under its wire names, as read back from the files."""
    path = workspace(spark, "report_records")
    write_records(_report(spark, base), path)
    return spark.read.schema(wire_schema()).json(path)


# Selections


def report_slice(
    spark: SparkSession, base: str, city: str = DEFAULT_CITY, techs: Sequence[str] = DEFAULT_TECHS
) -> DataFrame:
    """Report rows of one city and some technologies."""
    return _slice(spark, base, city, techs)


def slice_fault_columns(
    spark: SparkSession, base: str, city: str = DEFAULT_CITY, techs: Sequence[str] = DEFAULT_TECHS
) -> DataFrame:
    """Key and fault columns of the slice."""
    return selection.slice_fault_columns(_slice(spark, base, city, techs)).select(
        "yearweek", "city", "technology", *[c for c in selection.REPORT_FAULT_COLUMNS]
    )


def city_options(spark: SparkSession, base: str) -> DataFrame:
    """Cities offered for selection, in report order."""
    return selection.city_options(_report(spark, base))


def technology_options(spark: SparkSession, base: str) -> DataFrame:
    """Technologies offered for selection, in report order."""
    return selection.technology_options(_report(spark, base))


def week_options(spark: SparkSession, base: str) -> DataFrame:
    """Report weeks in order."""
    return selection.week_options(_report(spark, base))


def default_selection(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's default city and technology."""
    return selection.default_selection(_report(spark, base))


# Series


def week_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Every availability week key decoded to calendar fields."""
    return series.week_calendar(tables.load_availability(spark, base)).select(
        "yearweek", "year", "week", "week_start", "month_year", "month"
    )


def complaint_series(spark: SparkSession, base: str) -> DataFrame:
    """Report complaint counts summed per week, city and technology."""
    return series.complaint_series(_report(spark, base))


def weekly_fault_totals(
    spark: SparkSession, base: str, city: str = DEFAULT_CITY, techs: Sequence[str] = DEFAULT_TECHS
) -> DataFrame:
    """Fault totals per week of the slice."""
    return series.weekly_fault_totals(_slice(spark, base, city, techs))


def weekly_fault_totals_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Fault totals per city and week over all technologies."""
    return series.weekly_fault_totals_by_city(_report(spark, base))


def fault_series(
    spark: SparkSession, base: str, city: str = DEFAULT_CITY, techs: Sequence[str] = DEFAULT_TECHS
) -> DataFrame:
    """Fault totals of the slice as one series per fault type."""
    return series.fault_series(series.weekly_fault_totals(_slice(spark, base, city, techs)))


def metric_series(
    spark: SparkSession, base: str, city: str = DEFAULT_CITY, techs: Sequence[str] = DEFAULT_TECHS
) -> DataFrame:
    """Long metric series of the slice."""
    return series.metric_series(_slice(spark, base, city, techs))


def metric_intensity(
    spark: SparkSession, base: str, city: str = DEFAULT_CITY, techs: Sequence[str] = DEFAULT_TECHS
) -> DataFrame:
    """Intensity and shade of the slice's bar measures."""
    return series.metric_intensity(_slice(spark, base, city, techs))


def first_week_per_month(
    spark: SparkSession, base: str, city: str = DEFAULT_CITY, techs: Sequence[str] = DEFAULT_TECHS
) -> DataFrame:
    """First week of each month label in the slice."""
    return series.first_week_per_month(_slice(spark, base, city, techs)).select("month_year", "yearweek")


def month_markers(
    spark: SparkSession, base: str, city: str = DEFAULT_CITY, techs: Sequence[str] = DEFAULT_TECHS
) -> DataFrame:
    """Time-axis month labels of the slice's weeks."""
    return series.month_markers(_slice(spark, base, city, techs))


def kpi_panels(
    spark: SparkSession, base: str, city: str = DEFAULT_CITY, techs: Sequence[str] = DEFAULT_TECHS
) -> DataFrame:
    """The five dashboard panels of the slice."""
    return series.kpi_panels(_slice(spark, base, city, techs))


def kpi_panels_all_cities(spark: SparkSession, base: str) -> DataFrame:
    """The five panels of every city with all technologies, in one job."""
    report = _report(spark, base)
    # Every technology offered is a non-NULL technology of the report, and every such
    # technology is offered, so selecting them all keeps exactly the rows with one.
    slices = report.where(F.col("city").isNotNull() & F.col("technology").isNotNull())
    return series.kpi_panels(slices)


def dashboard_first_load(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's first view: default selection and its panels, from a stored report."""
    stored = snapshot_report(spark, _report(spark, base), workspace(spark, "dashboard_report"))
    return series.kpi_panels(selection.default_slice(stored))


# Analyses


def site_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """The ten sites with the most network complaints in every week and city."""
    return insights.site_hotspots(tables.load_complaints(spark, base), tables.load_sites(spark, base))


def complaints_after_outages(spark: SparkSession, base: str) -> DataFrame:
    """Every network complaint with the last outage before it in its city and generation."""
    return insights.complaints_after_outages(
        tables.load_complaints(spark, base), tables.load_sites(spark, base), tables.load_outages(spark, base)
    )


def fault_complaint_correlation(spark: SparkSession, base: str) -> DataFrame:
    """How closely weekly complaints follow each fault type, per city and technology."""
    return insights.fault_complaint_correlation(_report(spark, base))


def count_inflation(spark: SparkSession, base: str) -> DataFrame:
    """Weekly counts beside the distinct current tickets and incidents behind them."""
    return insights.count_inflation(
        tables.load_complaints(spark, base), tables.load_sites(spark, base), tables.load_outages(spark, base)
    )


def label_repairs(spark: SparkSession, base: str) -> DataFrame:
    """Labels and site ids that the report misses only because of case or spaces."""
    return insights.label_repairs(
        tables.load_complaints(spark, base), tables.load_sites(spark, base), tables.load_outages(spark, base)
    )
