"""The hand-worked data set: report rows, selections and chart series."""

import pytest
from pyspark.sql import functions as F

import golden
from netkpi.config import REPORT_FAULT_COLUMNS
from netkpi.operators import insights, selection, series
from netkpi.plans.report import weekly_report


@pytest.fixture(scope="module")
def report(spark):
    i = golden.inputs(spark)
    return weekly_report(i["complaints"], i["sites"], i["outages"], i["availability"]).cache()


def test_report_rows_in_order(report):
    rows = report.collect()
    assert len(rows) == len(golden.REPORT)
    for row, expected in zip(rows, golden.REPORT):
        yw, tech, city, pct, hours, cell, count, complaints, faults = expected
        assert (row.yearweek, row.technology, row.city) == (yw, tech, city)
        assert (row.availability_pct, row.site_unavail_hours, row.cell_unavail_hours) == (pct, hours, cell)
        assert (row.site_count, row.complaint_count) == (count, complaints)
        for column in REPORT_FAULT_COLUMNS:
            assert row[column] == faults.get(column, 0), (yw, city, tech, column)


def test_option_lists_follow_report_order(report):
    cities = [r.city for r in selection.city_options(report).orderBy("position").collect()]
    techs = [r.technology for r in selection.technology_options(report).orderBy("position").collect()]
    assert cities == ["Riyadh", "Jeddah", "Tabuk"]
    assert techs == ["4G", "3G", "5G"]
    default = selection.default_selection(report).collect()
    assert [(r.city, r.technology) for r in default] == [("Riyadh", "4G")]
    assert selection.report_slice(report, "Riyadh", ["4G"]).count() == 4
    assert selection.report_slice(report, "Riyadh", []).count() == 0


def test_series_of_riyadh_4g_5g(report):
    sl = selection.report_slice(report, "Riyadh", ["4G", "5G"])
    markers = {r.yearweek: r.label for r in series.month_markers(sl).collect()}
    assert markers == {"202453": "Dec 2024", "202501": "", "202502": "Jan 2025", "202601": "Dec 2025"}
    hours = {
        r.yearweek: r
        for r in series.kpi_panels(sl).where((F.col("panel") == "site_hours") & (F.col("series") == "4G")).collect()
    }
    assert {k: v.display_value for k, v in hours.items()} == {"202453": 2.0, "202501": 4.0, "202502": 12.0, "202601": 8.0}
    expected = {"202453": 0.0, "202501": 0.09999999, "202502": 0.99999990, "202601": 0.49999995}
    for week, value in expected.items():
        assert hours[week].intensity == pytest.approx(value, abs=1e-8)
    five_g = series.kpi_panels(sl).where((F.col("panel") == "site_hours") & (F.col("series") == "5G")).collect()
    assert [(r.display_value, r.intensity) for r in five_g] == [(0.0, 0.0)]
    totals = {r.yearweek: r.asDict() for r in series.weekly_fault_totals(sl).collect()}
    assert totals["202453"]["power_faults"] == 2
    assert totals["202501"]["hardware_faults"] == 1
    assert totals["202502"]["link_faults"] == 2
    assert totals["202601"]["software_faults"] == 1
    faults = series.fault_series(series.weekly_fault_totals(sl))
    assert faults.count() == 4 * 12


def test_rounding_is_half_to_even(report):
    rows = {r.yearweek + r.technology + r.city: r for r in series.display_rounding(report).collect()}
    assert rows["2024534GRiyadh"].site_hours_display == 2
    assert rows["2025014GRiyadh"].site_hours_display == 4
    assert rows["2025024GRiyadh"].site_hours_display == 12
    assert rows["2025023GJeddah"].site_hours_display is None


def test_analyses_of_hand_made_rows(spark):
    i = golden.inputs(spark)
    after = insights.complaints_after_outages(i["complaints"], i["sites"], i["outages"]).collect()
    # Complaint 10 follows the later of two 5G outages of its day, complaint 2 the later of two 4G ones.
    assert {r.complaint_id: r.incident_id for r in after} == {1: None, 2: 101, 3: 101, 7: None, 10: 106, 11: None}

    assert {r.lag_seconds for r in after if r.complaint_id == 2} == {79199}

    spots = insights.site_hotspots(i["complaints"], i["sites"], k=1).collect()
    assert {(r.yearweek, r.city, r.site_id, r.complaint_count, r.operation_count, r.site_rank) for r in spots} == {
        ("202453", "Riyadh", "S1", 2, 1, 1),
        ("202501", "Riyadh", "S1", 1, 0, 1),
        ("202502", "Riyadh", "S1", 2, 0, 1),
        ("202502", "Jeddah", "S2", 2, 0, 1),
    }
    inflated = insights.count_inflation(i["complaints"], i["sites"], i["outages"]).where("excess > 0").collect()
    assert [(r.source, r.yearweek, r.city, r.counted_rows, r.current_items) for r in inflated] == [
        ("complaints", "202502", "Jeddah", 2, 1)
    ]
