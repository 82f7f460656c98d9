"""A small hand-made data set whose report was worked out by hand (all values made up)."""

from datetime import datetime

from pyspark.sql import SparkSession

from netkpi import schemas


def ts(text: str | None):
    return None if text is None else datetime.fromisoformat(text)


SITES = [("S1", "Riyadh"), ("S2", "Jeddah"), ("S2", "Jeddah"), ("S3", "Tabuk")]

COMPLAINTS = [
    (1, "2024-12-30 00:00:00", "S1", "Congested", "LTE TDD"),
    (2, "2024-12-31 23:59:59", "S1", "Operation issue", "LTE FDD"),
    (3, "2025-01-01 00:00:00", "S1", "No Network issue", "LTE FDD"),
    (4, "2025-01-02 09:00:00", "S1", "Wrong Coordinates", "LTE FDD"),
    (5, "2025-01-02 09:00:00", "S1", None, "LTE FDD"),
    (6, "2025-01-02 09:00:00", "S1", "Covered", "4G"),
    (7, "2025-01-06 09:00:00", "S2", "Plan Site", "3G"),
    (8, "2025-01-06 09:00:00", "S3", "Congested", "LTE TDD"),
    (9, "2025-01-06 09:00:00", "S9", "Congested", "LTE TDD"),
    (10, "2025-01-07 09:00:00", "S1", "Add Sector", "5G"),
    (11, "2025-01-07 09:00:00", "S1", "Add Sector", "2G"),
    (12, "2026-01-01 00:00:00", "S1", "Congested", "LTE TDD"),
]

OUTAGES = [
    ("2024-12-31 01:00:00", "Riyadh", "4G", "Power"),
    ("2024-12-31 02:00:00", "Riyadh", "4G", "Power Failure"),
    ("2025-01-01 01:00:00", "Riyadh", "4G", "Hardware"),
    ("2025-01-01 02:00:00", "Riyadh", "4G", "Service"),
    ("2025-01-06 01:00:00", "Riyadh", "4G", "Link"),
    ("2025-01-07 01:00:00", "Riyadh", "5G", "Link"),
    ("2025-01-07 02:00:00", "Riyadh", "5G", None),
    ("2025-01-07 03:00:00", "Riyadh", "LTE TDD", "Power"),
    ("2025-01-07 04:00:00", "Tabuk", "4G", "Power"),
    ("2026-01-01 01:00:00", "Riyadh", "4G", "Software"),
]

AVAILABILITY = [
    ("202452", "Riyadh", "4G", 99.0, 1.0, 2.0, 1),
    ("202453", "Riyadh", "4G", 99.5, 2.5, 10.0, 3),
    ("202501", "Riyadh", "4G", 99.0, 3.5, 12.0, None),
    ("202502", "Riyadh", "4G", 98.0, 12.5, 40.0, 6),
    ("202502", "Riyadh", "5G", 99.75, 0.5, 1.0, 1),
    ("202502", "Jeddah", "3G", 97.0, None, 8.0, 2),
    ("202502", "Tabuk", "4G", 96.0, 4.0, 9.0, 1),
    ("202502", "Riyadh", "WiFi", 95.0, 1.0, 1.0, 1),
    ("202601", "Riyadh", "4G", 99.25, 7.5, 20.0, 3),
]

# Expected report rows: key and measures, complaint count, and the non-zero fault columns.
REPORT = [
    ("202453", "4G", "Riyadh", 99.5, 2.5, 10.0, 3, 2, {"power_faults": 2}),
    ("202501", "4G", "Riyadh", 99.0, 3.5, 12.0, 0, 1, {"hardware_faults": 1}),
    ("202502", "3G", "Jeddah", 97.0, None, 8.0, 2, 2, {}),
    ("202502", "4G", "Riyadh", 98.0, 12.5, 40.0, 6, 0, {"link_faults": 1}),
    ("202502", "5G", "Riyadh", 99.75, 0.5, 1.0, 1, 1, {"link_faults": 1}),
    ("202502", "4G", "Tabuk", 96.0, 4.0, 9.0, 1, 0, {}),
    ("202601", "4G", "Riyadh", 99.25, 7.5, 20.0, 3, 0, {"software_faults": 1}),
]


def inputs(spark: SparkSession) -> dict:
    complaints = [
        (i, ts(t), s, f, tech, None, ts("2026-02-01 00:00:00")) for i, t, s, f, tech in COMPLAINTS
    ]
    outages = [
        (100 + n, ts(t), c, tech, ft, ts("2026-02-01 00:00:00")) for n, (t, c, tech, ft) in enumerate(OUTAGES)
    ]
    return {
        "sites": spark.createDataFrame(SITES, schemas.SITES),
        "complaints": spark.createDataFrame(complaints, schemas.COMPLAINTS),
        "outages": spark.createDataFrame(outages, schemas.OUTAGES),
        "availability": spark.createDataFrame(AVAILABILITY, schemas.AVAILABILITY),
    }
