"""Streaming maintenance of weekly counts and of the report.

Complaint and outage extracts land as Parquet files in landing folders; each job reads
its folder as a file stream, oldest files first. A micro-batch takes files up to a
number of bytes, so that small files don't each cost one. No watermark is set: a row that
arrives months after its event still updates its own week. Progress (offsets and aggregation state) lives in the query's
checkpoint folder, so a restarted query resumes exactly where the last committed batch
ended, neither losing nor recounting rows.

* Weekly complaint counts and the weekly fault pivot are streaming aggregations keyed by
  (yearweek, city, technology). Their state holds one row per key, which grows with the
  number of weeks, not with the number of events. A micro-batch hands on the keys whose
  counts it changed, and these are merged into the output table's parts of their weeks.
  The state is split into the session's ``spark.sql.shuffle.partitions`` parts when the
  query first starts and keeps that split on restart, so start it from a session sized
  for the state.
* The report stream unions both fact streams into one and hands each micro-batch to the
  incremental report refresh, keyed by the batch id, so a replayed batch overwrites its
  own partial counts instead of adding them twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from netkpi.config import DEFAULT_CONFIG, KEY, ReportConfig
from netkpi.functions.labels import complaint_technology, fault_count_columns, network_indicator
from netkpi.functions.weeks import yearweek_key
from netkpi.operators.complaints import is_network_complaint
from netkpi.operators.predicates import in_cities, in_period
from netkpi.operators.outages import listed_outages
from netkpi.plans.incremental import refresh_report
from netkpi.plans.parts import PART, PartTable, week_part

#: Bytes of landed files in a micro-batch.
BATCH_BYTES = 1 << 30


def read_landing(spark: SparkSession, folder: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """File stream over a landing folder of Parquet extracts, oldest files first.

    A micro-batch takes files of up to ``batch_bytes`` together, or a single larger one.
    A file counts however old it is: Spark would skip those a week older than the newest one.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def streaming_weekly_complaints(
    complaints: DataFrame, sites: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Streaming count of network complaints per (yearweek, city, technology).

    The static roster is filtered to report cities and joined to each micro-batch.
    """
    report_sites = in_cities(sites, config.cities).select("site_id", "city")
    rows = complaints.where(
        in_period(F.col("opened_at"), config.period_start, config.period_end)
    ).select(
        yearweek_key(F.col("opened_at")).alias("yearweek"),
        "site_id",
        complaint_technology(F.col("technology"), config).alias("technology"),
        network_indicator(F.col("feedback"), config).alias("network_indicator"),
    )
    joined = rows.join(report_sites, "site_id", "inner").where(
        is_network_complaint(F.col("network_indicator"), F.col("technology"), F.col("city"), config)
    )
    return joined.groupBy(*KEY).agg(F.count(F.lit(1)).alias("complaint_count"))


def streaming_fault_pivot(outages: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming fourteen-column fault pivot per (yearweek, city, technology)."""
    return (
        listed_outages(outages, config)
        .select(
            yearweek_key(F.col("started_at")).alias("yearweek"), "city", "technology", "fault_type"
        )
        .groupBy(*KEY)
        .agg(*fault_count_columns(F.col("fault_type"), config))
    )


def _merge_counts(store: str, schema: T.StructType):
    def merge(batch: DataFrame, batch_id: int) -> None:
        table = PartTable(batch.sparkSession, store, schema)
        changed = batch.persist()
        try:
            weeks = {row[PART] for row in changed.select(week_part().alias(PART)).distinct().collect()}
            if weeks:
                # Counts are totals: a replayed batch puts the same ones in their place.
                stored = table.read(weeks)
                keys = changed.select(*[F.col(name).alias(f"changed_{name}") for name in KEY])
                same = reduce(Column.__and__, [stored[name].eqNullSafe(keys[f"changed_{name}"]) for name in KEY])
                others = stored.join(keys, same, "left_anti")
                table.replace(others.unionByName(changed).withColumn(PART, week_part()), weeks)
        finally:
            changed.unpersist()

    return merge


def read_counts(spark: SparkSession, store: str, schema: T.StructType | str) -> DataFrame:
    """Current counts written by start_counts."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return PartTable(spark, store, schema).read()


def start_counts(aggregate: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation by (yearweek, city, technology), merging changed counts into the table at ``output``."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_counts(output, aggregate.schema))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_EVENT_COLUMNS = ("kind", "event_at", "site_id", "feedback", "technology", "city", "fault_type")


def _as_events(complaints: DataFrame, outages: DataFrame) -> DataFrame:
    complaint_events = complaints.select(
        F.lit("complaint").alias("kind"),
        F.col("opened_at").alias("event_at"),
        "site_id",
        "feedback",
        "technology",
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("fault_type"),
    )
    outage_events = outages.select(
        F.lit("outage").alias("kind"),
        F.col("started_at").alias("event_at"),
        F.lit(None).cast("string").alias("site_id"),
        F.lit(None).cast("string").alias("feedback"),
        "technology",
        "city",
        "fault_type",
    )
    return complaint_events.unionByName(outage_events)


def _refresh_batch(
    spark: SparkSession, store: str, sites: DataFrame, availability: DataFrame, config: ReportConfig
):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            complaints = batch.where(F.col("kind") == "complaint").select(
                F.lit(None).cast("long").alias("complaint_id"),
                F.col("event_at").alias("opened_at"),
                "site_id",
                "feedback",
                "technology",
            )
            outages = batch.where(F.col("kind") == "outage").select(
                F.col("event_at").alias("started_at"), "city", "technology", "fault_type"
            )
            refresh_report(
                spark, store, f"{batch_id:012d}", complaints, outages, sites, availability, config
            )
        finally:
            batch.unpersist()

    return process


def start_report_stream(
    spark: SparkSession,
    complaints: DataFrame,
    outages: DataFrame,
    sites: DataFrame,
    availability: DataFrame,
    store: str,
    checkpoint: str,
    config: ReportConfig = DEFAULT_CONFIG,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the stored report at ``store`` current from complaint and outage streams."""
    events = _as_events(complaints, outages)
    writer = (
        events.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_refresh_batch(spark, store, sites, availability, config))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
