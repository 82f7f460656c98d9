"""Selections over the report: slices, option lists in report order and defaults.

Option lists rank distinct values by their first row in report order (yearweek, city,
technology ascending, NULLs first). Each is computed as a per-value minimum followed by a
ranking of the few distinct values, so nothing but those values ever meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netkpi.config import DEFAULT_CONFIG, KEY, REPORT_FAULT_COLUMNS, ReportConfig
from netkpi.operators.predicates import in_list

DEFAULT_CITY = "Riyadh"
DEFAULT_TECHS = ("4G", "5G")


def report_slice(report: DataFrame, city: str = DEFAULT_CITY, techs: Sequence[str] = DEFAULT_TECHS) -> DataFrame:
    """Report rows of one city (exact match) and the listed technologies; [] gives no rows."""
    return report.where((F.col("city") == F.lit(city)) & in_list(F.col("technology"), techs))


def slice_fault_columns(slice_df: DataFrame, wanted: Sequence[str] = REPORT_FAULT_COLUMNS) -> DataFrame:
    """Key columns and whichever of the wanted fault columns exist, in declared order."""
    present = [c for c in wanted if c in slice_df.columns]
    return slice_df.select(*KEY, *present)


def _report_order(city: Column) -> Column:
    # NULL city sorts first in report order; the flag keeps that explicit inside a struct.
    return F.struct(
        F.col("yearweek"),
        city.isNotNull().alias("has_city"),
        city.alias("city_value"),
        F.col("technology"),
    )


def _ranked(firsts: DataFrame, value: str) -> DataFrame:
    # One row per distinct option value, so this unpartitioned window sorts a short list.
    order = Window.orderBy(F.col("first_row"), F.col(value))
    return firsts.select(value, F.row_number().over(order).alias("position"))


def city_options(report: DataFrame) -> DataFrame:
    """Distinct non-NULL cities with position 1, 2, ... by first appearance in report order."""
    firsts = (
        report.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.min(_report_order(F.col("city"))).alias("first_row"))
    )
    return _ranked(firsts, "city")


def technology_options(report: DataFrame) -> DataFrame:
    """Distinct non-NULL technologies with position by first appearance in report order."""
    firsts = (
        report.where(F.col("technology").isNotNull())
        .groupBy("technology")
        .agg(F.min(_report_order(F.col("city"))).alias("first_row"))
    )
    return _ranked(firsts, "technology")


def week_options(report: DataFrame) -> DataFrame:
    """Distinct non-NULL report weeks with position in ascending text order."""
    weeks = report.where(F.col("yearweek").isNotNull()).select("yearweek").distinct()
    return weeks.select(
        "yearweek", F.row_number().over(Window.orderBy("yearweek")).alias("position")
    )


def default_selection(report: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row (city, technology) for the dashboard's first view, or none without cities.

    The city is the first in report order. The technology is the preferred one when any
    report row has it, else the first technology in report order; it is chosen from the
    whole report, so the pair may match no row. Computed as one global aggregation.
    """
    preferred = F.lit(config.preferred_technology)
    picked = report.agg(
        F.min(F.when(F.col("city").isNotNull(), F.struct("yearweek", "city"))).alias("first_city"),
        F.max(F.coalesce(F.col("technology") == preferred, F.lit(False))).alias("has_preferred"),
        F.min(F.when(F.col("technology").isNotNull(), _report_order(F.col("city")))).alias("first_tech"),
    )
    return picked.where(F.col("first_city").isNotNull()).select(
        F.col("first_city.city").alias("city"),
        F.when(F.col("has_preferred"), preferred)
        .otherwise(F.col("first_tech.technology"))
        .alias("technology"),
    )


def default_slice(report: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report rows of the default selection; empty when the chosen pair matches no row.

    The one-row selection is applied with a semi join, so the slice stays one lazy plan.
    """
    chosen = default_selection(report, config)
    return report.join(chosen, ["city", "technology"], "left_semi").select(*report.columns)
