"""netkpi: weekly mobile-network KPI reporting on Spark.

The package builds one weekly report per (week, city, radio technology): availability
figures from the operator's weekly view, joined with counts of network complaints and of
outage incidents by fault type. Around that report it offers slices, option lists,
calendar labels and chart-ready series, audits that explain why input rows were or were
not counted, current-state merges of re-delivered extracts, incremental and streaming
maintenance of the report, and readers and writers for Parquet, JSON records and JDBC.

Every operator is a plain function of DataFrames (or Columns) that returns a lazy
DataFrame, so callers compose them with ``DataFrame.transform`` and Catalyst plans the
whole chain at once.
"""

from netkpi.config import DEFAULT_CONFIG, ReportConfig

__all__ = ["DEFAULT_CONFIG", "ReportConfig"]
