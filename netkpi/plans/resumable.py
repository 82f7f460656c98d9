"""Write the weekly report week by week so that a stopped run can resume.

The report is written into a table partitioned by ``yearweek``, a group of weeks per write
job; each job overwrites only the week partitions it holds. A work folder, the same for all
runs of one job, keeps what a restart needs:

* ``report``: the report, saved once, so neither later groups nor later runs recompute it.
* ``written``: the weeks whose write job has finished. Only these count as written: a week
  that a stopped job left half-moved is written again, in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkpi.plans.storage import latest_committed_version, path_exists, version_numbers, version_path
from netkpi.schemas import REPORT, REPORT_COLUMNS


def saved_report(spark: SparkSession, report: DataFrame, work: str) -> DataFrame:
    """The copy of ``report`` in the work folder, written now unless an earlier run finished it."""
    store = f"{work}/report"
    path = latest_committed_version(spark, store)
    if path is None:
        path = version_path(store, max(version_numbers(spark, store), default=0) + 1)
        report.write.mode("errorifexists").parquet(path)
    return spark.read.schema(REPORT).parquet(path).select(*REPORT_COLUMNS)


def remaining_weeks(spark: SparkSession, saved: DataFrame, work: str) -> list[str | None]:
    """Weeks of the saved report that no finished write job holds, in order, the NULL week first."""
    weeks = saved.select("yearweek").distinct()
    if path_exists(spark, f"{work}/written"):
        weeks = weeks.subtract(spark.read.schema("yearweek string").parquet(f"{work}/written"))
    return sorted((row["yearweek"] for row in weeks.collect()), key=lambda w: (w is not None, w))


def write_weeks(saved: DataFrame, table: str, work: str, weeks: list[str | None]) -> None:
    """Write these weeks of the saved report into ``table`` in one job, then note them as written."""
    condition = F.col("yearweek").isin(*[w for w in weeks if w is not None])
    if None in weeks:
        condition = F.col("yearweek").isNull() | condition
    rows = saved.where(condition)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("yearweek")
        .parquet(table)
    )
    rows.select("yearweek").distinct().write.mode("append").parquet(f"{work}/written")


def write_report_by_week(
    spark: SparkSession, report: DataFrame, table: str, work: str, weeks_per_job: int = 13
) -> None:
    """Write ``report`` into ``table`` by week, skipping weeks that a run with this work folder finished.

    A new report needs a new work folder.
    """
    saved = saved_report(spark, report, work)
    remaining = remaining_weeks(spark, saved, work)
    if not remaining and not path_exists(spark, table):
        # An empty report still leaves a readable, empty table behind.
        saved.where(F.lit(False)).write.mode("errorifexists").partitionBy("yearweek").parquet(table)
    for i in range(0, len(remaining), weeks_per_job):
        write_weeks(saved, table, work, remaining[i : i + weeks_per_job])


def read_weekly_table(spark: SparkSession, table: str) -> DataFrame:
    """The table written by write_report_by_week, with report columns."""
    return spark.read.schema(REPORT).parquet(table).select(*REPORT_COLUMNS)
