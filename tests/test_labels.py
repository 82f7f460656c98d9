"""Exact label mapping: variants, blanks, case and NULL fall to the catch-all value."""

from pyspark.sql import functions as F

from netkpi.functions.labels import complaint_technology, network_indicator

FEEDBACK = {
    "Add Sector": "Optimization",
    "Congested": "Optimization",
    "Plan Site": "Optimization",
    "Out of Scope": "Optimization",
    "No Network issue": "Optimization",
    "Covered": "Optimization",
    "KPIs are fine": "Optimization",
    "Missing Information": "Non Network",
    "Wrong Coordinates": "Non Network",
    "Operation issue": "Operation",
    "congested": "Unknown",
    " Congested": "Unknown",
    "Covered ": "Unknown",
    "OPERATION ISSUE": "Unknown",
    "Plan  Site": "Unknown",
    "Operation issue ": "Unknown",
    "": "Unknown",
    "Pending": "Unknown",
    None: "Unknown",
}

TECHNOLOGY = {
    "LTE TDD": "4G",
    "LTE FDD": "4G",
    "2G": "2G",
    "3G": "3G",
    "5G": "5G",
    "4G": "Unknown",
    "lte fdd": "Unknown",
    "LTE-TDD": "Unknown",
    "5G ": "Unknown",
    "NR": "Unknown",
    None: "Unknown",
}


def test_network_indicator(spark):
    df = spark.createDataFrame([(k,) for k in FEEDBACK], "feedback string")
    got = {r[0]: r[1] for r in df.select("feedback", network_indicator(F.col("feedback"))).collect()}
    assert got == FEEDBACK


def test_complaint_technology(spark):
    df = spark.createDataFrame([(k,) for k in TECHNOLOGY], "technology string")
    got = {r[0]: r[1] for r in df.select("technology", complaint_technology(F.col("technology"))).collect()}
    assert got == TECHNOLOGY
