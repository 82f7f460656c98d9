"""Keep a stored weekly report current while all of its inputs keep arriving.

Two stored tables, both in parts by week, so that a delivery touches only the weeks it affects, however many
came before it:

* ``inputs``: what the deliveries brought, as counts. Complaints are counted per week, site and generation,
  outages per week, city and generation; availability rows and the site roster are kept as they are. Every row
  names its source, so that a corrected delivery replaces its earlier rows and a repeated one changes nothing.
  Complaints of a site that no roster lists yet wait here until it arrives.
* ``report``: the report's rows. Every version of ``inputs`` notes the weeks it affects. A refresh rebuilds those
  that changed since the report was last built, which also makes up for a run that stopped half-way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkpi.config import DEFAULT_CONFIG, KEY, PIVOT_FAULT_COLUMNS, ReportConfig
from netkpi.functions.weeks import first_day_of_week_key
from netkpi.operators.complaints import weekly_site_complaints
from netkpi.operators.outages import weekly_fault_pivot
from netkpi.operators.predicates import in_cities
from netkpi.operators.spine import SPINE_COLUMNS, report_spine
from netkpi.plans.parts import PART, PartTable, week_part
from netkpi.plans.report import report_columns, sort_report
from netkpi.schemas import AVAILABILITY, REPORT, REPORT_COLUMNS

COUNT_COLUMNS = ("complaint_count", *PIVOT_FAULT_COLUMNS)
INPUTS = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("source", "kind", "site_id")]
    + AVAILABILITY.fields
    + [T.StructField(name, T.LongType()) for name in COUNT_COLUMNS]
)
SITES_PART = "sites"
# The source of rosters and availability views that are delivered whole each time.
WHOLE = "whole"


def _inputs(rows: DataFrame, kind: str, source: str, part: Column) -> DataFrame:
    """Rows of one kind with their source and part; columns they lack are filled when kinds are put together."""
    return rows.withColumns({"kind": F.lit(kind), "source": F.lit(source), PART: part})


def _delivered(
    complaints: DataFrame, outages: DataFrame, sites: DataFrame, availability: DataFrame,
    batch: str, reference: str, config: ReportConfig,
) -> DataFrame:
    """A delivery as rows of ``inputs``; weeks before the first report week are left out."""
    first_day = first_day_of_week_key(config.first_week)
    reported = F.col("yearweek") >= F.lit(config.first_week)
    rows = [
        _inputs(weekly_site_complaints(complaints, config, first_day).where(reported), "complaints", batch, week_part()),
        _inputs(weekly_fault_pivot(outages, config, first_day).where(reported), "outages", batch, week_part()),
        _inputs(report_spine(availability, config), "availability", reference, week_part()),
        _inputs(in_cities(sites, config.cities), "site", reference, F.lit(SITES_PART)),
    ]
    return reduce(lambda one, more: one.unionByName(more, allowMissingColumns=True), rows).select(*INPUTS.fieldNames(), PART)


def _digests(delivered: DataFrame) -> dict[str, dict[str, str]]:
    """Per source and part, a digest of its rows: at most one value per week of history and delivery."""
    # JSON names its fields, so that a NULL in one column differs from a NULL in another.
    row = F.xxhash64(F.to_json(F.struct(*INPUTS.fieldNames()))).cast("decimal(38,0)")
    found: dict[str, dict[str, str]] = {}
    for r in delivered.groupBy("source", PART).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("digest")).collect():
        found.setdefault(r["source"], {})[r[PART]] = f"{r['n']}:{r['digest']}"
    return found


def _weeks_of_sites(inputs: DataFrame, old: DataFrame, new: DataFrame) -> set[str]:
    """Parts with complaints of sites whose roster rows differ between two rosters."""
    old, new = old.select("site_id", "city"), new.select("site_id", "city")
    sites = old.exceptAll(new).unionByName(new.exceptAll(old)).select("site_id").distinct()
    weeks = inputs.where(F.col("kind") == "complaints").join(sites, "site_id", "left_semi")
    return {row[PART] for row in weeks.select(week_part().alias(PART)).distinct().collect()}


def _take_in(inputs: PartTable, delivered: DataFrame, sources: set[str]) -> None:
    """Replace what ``sources`` brought before by what they bring now, in the parts where that differs."""
    known = inputs.notes().get("digests", {})
    digests = _digests(delivered)
    changed = {
        part
        for source in sources
        for part in known.get(source, {}).keys() | digests.get(source, {}).keys()
        if known.get(source, {}).get(part) != digests.get(source, {}).get(part)
    }
    if not changed and inputs.latest():
        return
    rest = ~F.col("source").isin(*sources)
    touched = changed - {SITES_PART}
    if SITES_PART in changed and inputs.latest():
        roster = inputs.read([SITES_PART])
        arrived = delivered.where(F.col(PART) == SITES_PART).select(*INPUTS.fieldNames())
        weeks = inputs.read(inputs.parts().keys() - {SITES_PART})
        touched |= _weeks_of_sites(weeks, roster, roster.where(rest).unionByName(arrived))
    part = F.when(F.col("kind") == "site", F.lit(SITES_PART)).otherwise(week_part())
    rows = inputs.read(changed).where(rest).withColumn(PART, part)
    rows = rows.unionByName(delivered.where(F.col(PART).isin(*changed)))
    current = {source: parts for source, parts in known.items() if source not in sources} | digests
    inputs.replace(rows, changed, {"digests": current, "touched": sorted(touched)})


def _report_rows(inputs: PartTable, weeks: set[str]) -> DataFrame:
    """The report's rows of some weeks, from the stored inputs."""
    rows = inputs.read(weeks)
    roster = inputs.read([SITES_PART]).select("site_id", "city")
    complaints = rows.where(F.col("kind") == "complaints").drop("city").join(roster, "site_id")
    counts = complaints.select(*KEY, *COUNT_COLUMNS).unionByName(
        rows.where(F.col("kind") == "outages").select(*KEY, *COUNT_COLUMNS)
    )
    totals = counts.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    spine = rows.where(F.col("kind") == "availability").select(*SPINE_COLUMNS)
    return report_columns(spine.join(totals, list(KEY), "left")).withColumn(PART, week_part())


def refresh_report(
    spark: SparkSession,
    store: str,
    batch_id: str,
    complaints: DataFrame,
    outages: DataFrame,
    sites: DataFrame,
    availability: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    whole_reference: bool = True,
) -> int:
    """Merge one delivery into the stored report at ``store``; returns the number of the report's version.

    ``complaints`` and ``outages`` hold the rows of this delivery. So do ``sites`` and ``availability`` if
    ``whole_reference`` is False; otherwise they are the whole roster and view as of now, and rows missing from them are
    withdrawn. ``batch_id`` names the delivery: the same one again replaces its rows, and changes nothing if
    they are the same.
    """
    inputs, report = PartTable(spark, f"{store}/inputs", INPUTS), PartTable(spark, f"{store}/report", REPORT)
    batch = f"batch {batch_id}"
    reference = WHOLE if whole_reference else batch
    delivered = _delivered(complaints, outages, sites, availability, batch, reference, config).persist()
    try:
        _take_in(inputs, delivered, {batch, reference})
    finally:
        delivered.unpersist()
    newest, built = inputs.latest(), report.notes().get("built", 0)
    if newest > built:
        weeks = {week for version in range(built + 1, newest + 1) for week in inputs.notes(version)["touched"]}
        return report.replace(_report_rows(inputs, weeks), weeks, {"built": newest})
    return report.latest()


def read_refreshed_report(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The stored report in report order, as it is or as an earlier refresh left it."""
    return sort_report(PartTable(spark, f"{store}/report", REPORT).read(version=version).select(*REPORT_COLUMNS))


def report_history(spark: SparkSession, store: str, versions: dict, label: str) -> DataFrame:
    """The report's rows as several refreshes left them, each version's under its label (a column declared by ``label``)."""
    return PartTable(spark, f"{store}/report", REPORT).read_versions(versions, label)
