"""Audit fates on the hand-worked data set, one rule at a time."""

from collections import Counter

import golden
from netkpi.operators.complaints import complaint_disposition, duplicate_sites
from netkpi.operators.outages import outage_disposition
from netkpi.operators.spine import availability_disposition, report_spine, spine_keys


def test_complaint_fates(spark):
    i = golden.inputs(spark)
    fates = Counter((r.complaint_id, r.fate) for r in complaint_disposition(i["complaints"], i["sites"]).collect())
    assert fates == Counter(
        {
            (1, "counted"): 1,
            (2, "counted"): 1,
            (3, "counted"): 1,
            (4, "excluded_class"): 1,
            (5, "excluded_class"): 1,
            (6, "unknown_technology"): 1,
            (7, "counted"): 2,  # the site is listed twice
            (8, "unlisted_city"): 1,
            (9, "unknown_site"): 1,
            (10, "counted"): 1,
            (11, "counted"): 1,
            (12, "out_of_period"): 1,
        }
    )


def test_outage_fates(spark):
    i = golden.inputs(spark)
    keys = spine_keys(report_spine(i["availability"]))
    got = [r.fate for r in outage_disposition(i["outages"], keys).orderBy("incident_id").collect()]
    assert got == [
        "counted",
        "counted",
        "counted",
        "unreported_type",
        "counted",
        "counted",
        "unreported_type",
        "unlisted_technology",
        "unlisted_city",
        "counted",
    ]


def test_availability_fates(spark):
    i = golden.inputs(spark)
    got = Counter(r.fate for r in availability_disposition(i["availability"]).collect())
    assert got == Counter({"kept": 7, "before_first_week": 1, "unlisted_technology": 1})


def test_duplicate_sites(spark):
    i = golden.inputs(spark)
    rows = [tuple(r) for r in duplicate_sites(i["sites"]).collect()]
    assert rows == [("S2", 2, 1, ["Jeddah"])]
