"""The command-line runner writes a job's result."""

import pytest

from netkpi.__main__ import available_jobs, main
from support import data_dir


def test_runner_writes_job_output(spark, scratch):
    assert "weekly_report" in available_jobs() and "kpi_panels_all_cities" in available_jobs()
    out = scratch("cli")
    assert main(["report_totals", data_dir("sf0.001"), out, "--format", "json"]) == 0
    row = spark.read.json(out).first()
    assert row.report_rows > 0 and row.complaint_total >= 0


def test_runner_takes_a_city_and_technologies(spark, scratch):
    out = scratch("cli")
    assert main(["report_slice", data_dir("sf0.001"), out, "--city", "Jeddah", "--technology", "3G", "--technology", "4G"]) == 0
    rows = spark.read.parquet(out).select("city", "technology").distinct().collect()
    assert sorted(map(tuple, rows)) == [("Jeddah", "3G"), ("Jeddah", "4G")]
    with pytest.raises(SystemExit):
        main(["report_totals", data_dir("sf0.001"), out, "--city", "Jeddah"])
