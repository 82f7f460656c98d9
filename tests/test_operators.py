"""Smaller operators: predicates, the two-step pivot, default slice and the SQL runner."""

from pyspark.sql import functions as F

import golden
from netkpi.operators.outages import pivot_fault_counts, weekly_fault_pivot, weekly_outages
from netkpi.operators.predicates import in_cities, in_technologies, since_week
from netkpi.operators.selection import default_selection, default_slice, report_slice
from netkpi.plans.report import weekly_report
from netkpi.plans.sql_report import run_sql
from support import data_dir, multiset_diff, rows_of_spark
from netkpi.sources.tables import load_outages


def test_predicates_compare_exactly(spark):
    df = spark.createDataFrame(
        [("Riyadh", "4G", "202453"), ("riyadh", "4G", "202501"), ("Riyadh ", "4g", "202452"), (None, None, None)],
        "city string, technology string, yearweek string",
    )
    assert in_cities(df, ["Riyadh"]).count() == 1
    assert in_cities(df, []).count() == 0
    assert in_technologies(df, ["4G"]).count() == 2
    assert since_week(df, "202453").count() == 2


def test_two_step_pivot_equals_fused_pivot(spark):
    outages = load_outages(spark, data_dir("odd"))
    two_step = pivot_fault_counts(weekly_outages(outages))
    assert multiset_diff(rows_of_spark(two_step), rows_of_spark(weekly_fault_pivot(outages))) == ""


def test_default_slice(spark):
    i = golden.inputs(spark)
    report = weekly_report(i["complaints"], i["sites"], i["outages"], i["availability"], sort=False)
    assert multiset_diff(rows_of_spark(default_slice(report)), rows_of_spark(report_slice(report, "Riyadh", ["4G"]))) == ""
    # No 4G row in Jeddah's only week: the chosen pair can match no row at all.
    jeddah = report.where(F.col("city") != "Riyadh")
    assert [tuple(r) for r in default_selection(jeddah).collect()] == [("Jeddah", "4G")]
    assert default_slice(jeddah).count() == 0


def test_run_sql_binds_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    out = run_sql(spark, "SELECT s FROM t WHERE n >= :low", {"t": df}, {"low": 2})
    assert [r.s for r in out.collect()] == ["b"]


def test_report_config_rejects_bad_settings():
    import pytest
    from datetime import date

    from netkpi.config import ReportConfig

    for bad in (
        dict(first_week="2025-01"),
        dict(first_week="202560"),
        dict(period_start=date(2026, 1, 1), period_end=date(2025, 1, 1)),
        dict(cities=()),
    ):
        with pytest.raises(ValueError):
            ReportConfig(**bad)
    assert ReportConfig(first_week="202501").first_week == "202501"
