"""Declared schemas of the four inputs and of the report."""

from __future__ import annotations

from pyspark.sql import types as T

from netkpi.config import PIVOT_FAULT_COLUMNS, REPORT_FAULT_COLUMNS

SITES = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

COMPLAINTS = T.StructType(
    [
        T.StructField("complaint_id", T.LongType()),
        T.StructField("opened_at", T.TimestampNTZType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("feedback", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

OUTAGES = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("fault_type", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

AVAILABILITY = T.StructType(
    [
        T.StructField("yearweek", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("availability_pct", T.DoubleType()),
        T.StructField("site_unavail_hours", T.DoubleType()),
        T.StructField("cell_unavail_hours", T.DoubleType()),
        T.StructField("site_count", T.LongType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("yearweek", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("availability_pct", T.DoubleType()),
        T.StructField("site_unavail_hours", T.DoubleType()),
        T.StructField("cell_unavail_hours", T.DoubleType()),
        T.StructField("site_count", T.LongType()),
        T.StructField("complaint_count", T.LongType()),
    ]
    + [T.StructField(name, T.LongType()) for name in REPORT_FAULT_COLUMNS]
)

REPORT_COLUMNS = tuple(field.name for field in REPORT.fields)

FAULT_PIVOT = T.StructType(
    [
        T.StructField("yearweek", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("technology", T.StringType()),
    ]
    + [T.StructField(name, T.LongType()) for name in PIVOT_FAULT_COLUMNS]
)

# Wire names of report columns in exported JSON records, in report column order.
WIRE_NAMES = (
    ("yearweek", "YEARWEEK"),
    ("technology", "Technology"),
    ("city", "City"),
    ("availability_pct", "Cell Availability Rate %"),
    ("site_unavail_hours", "Site_Unavail_TotalHours"),
    ("cell_unavail_hours", "Cell_Unavail_TotalHours"),
    ("site_count", "siteCount"),
    ("complaint_count", "ComplaintCount"),
    ("client_far_end_faults", "ClientFarEndFaults"),
    ("decommissioned_faults", "DecomissionedFaults"),
    ("environment_faults", "EnvironmentFaults"),
    ("hardware_faults", "HardwareFaults"),
    ("isp_faults", "ISPFaults"),
    ("link_faults", "LinkFaults"),
    ("mgmt_loss_faults", "MgmtLossFaults"),
    ("mdt_violation_faults", "MDTViolationFaults"),
    ("osp_faults", "OSPFaults"),
    ("performance_faults", "PerformanceFaults"),
    ("power_faults", "PowerFaults"),
    ("software_faults", "SoftwareFaults"),
)
