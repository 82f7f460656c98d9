"""Analyses around the weekly report: where complaints gather, what precedes them, and what distorts the counts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netkpi.config import DEFAULT_CONFIG, KEY, REPORT_FAULT_COLUMNS, ReportConfig
from netkpi.functions.weeks import yearweek_key
from netkpi.operators.complaints import counted_rows, network_complaints
from netkpi.operators.outages import listed_outages


def site_hotspots(
    complaints: DataFrame, sites: DataFrame, k: int = 10, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The k sites with the most network complaints of every (yearweek, city); ties at rank k all stay.

    Rows are counted, so repeated complaints and sites count each time. city_share is the site's part of
    all network complaints of that week and city. Only one row per site and week is ever ranked.
    """
    per_site = (
        counted_rows(complaints, sites, config, counted_only=True)
        .groupBy("yearweek", "city", "site_id")
        .agg(
            F.count(F.lit(1)).alias("complaint_count"),
            F.count_if(F.col("network_indicator") == "Optimization").alias("optimization_count"),
            F.count_if(F.col("network_indicator") == "Operation").alias("operation_count"),
        )
    )
    place = Window.partitionBy("yearweek", "city")
    return per_site.select(
        "*",
        F.rank().over(place.orderBy(F.desc("complaint_count"))).alias("site_rank"),
        (F.col("complaint_count") / F.sum("complaint_count").over(place)).alias("city_share"),
    ).where(F.col("site_rank") <= k)


def count_inflation(
    complaints: DataFrame, sites: DataFrame, outages: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Counted rows beside the distinct current tickets and incidents behind them, per source and report key.

    An item is current under a key when one of its rows with the greatest loaded_at counts there. The excess
    comes from re-deliveries, old versions and repeated sites.
    """

    def compared(source: str, counted: DataFrame, every_row: DataFrame, item: str) -> DataFrame:
        per_item = counted.groupBy(*KEY, item).agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("counted_at"))
        newest = every_row.groupBy(item).agg(F.max("loaded_at").alias("newest_at"))
        current = F.count_if(F.col("counted_at") == F.col("newest_at"))
        return (
            per_item.join(newest, item)
            .groupBy(F.lit(source).alias("source"), *KEY)
            .agg(F.sum("n").alias("counted_rows"), current.alias("current_items"))
            .withColumn("excess", F.col("counted_rows") - F.col("current_items"))
        )

    tickets = counted_rows(complaints, sites, config, counted_only=True, keep=("complaint_id", "loaded_at"))
    incidents = listed_outages(outages, config).withColumn("yearweek", yearweek_key(F.col("started_at")))
    return compared("complaints", tickets, complaints, "complaint_id").unionByName(
        compared("outages", incidents, outages, "incident_id")
    )


def fault_complaint_correlation(report: DataFrame, before_week: str = "202601") -> DataFrame:
    """Pearson correlation of weekly complaints with each fault type, per city and technology of the report.

    Weeks from ``before_week`` on are left out, since no complaints are counted there. The correlation is NULL
    when either count never changes.
    """
    weekly = report.where(F.col("city").isNotNull() & (F.col("yearweek") < before_week)).dropDuplicates(list(KEY))
    series = weekly.unpivot([*KEY, "complaint_count"], list(REPORT_FAULT_COLUMNS), "fault", "faults")
    changes = (F.min("complaint_count") < F.max("complaint_count")) & (F.min("faults") < F.max("faults"))
    # corr() itself fails on constant counts where ANSI mode is on.
    spread = F.stddev_pop("complaint_count") * F.stddev_pop("faults")
    # Adding zero turns a rounded -0.0 into 0.0.
    correlation = F.round(F.try_divide(F.covar_pop("complaint_count", "faults"), spread), 6) + F.lit(0.0)
    return series.groupBy("city", "technology", "fault").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("complaint_count").alias("complaints"),
        F.sum("faults").alias("fault_total"),
        F.when(changes, correlation).alias("correlation"),
    ).withColumnRenamed("fault_total", "faults")


def complaints_after_outages(
    complaints: DataFrame, sites: DataFrame, outages: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every network complaint with the outage that last began before it in its city and generation.

    Ties go to the smallest incident_id, then fault_type. A complaint without an earlier outage stays, with NULLs.

    Both sides are first reduced to one row per instant. An instant's outage is then looked for within its
    hour, and else taken from the last earlier hour that has one, so no task holds a whole city.
    """
    rows = network_complaints(complaints, sites, config).select(
        "complaint_id", "opened_at", "city", F.col("complaint_technology").alias("technology")
    )
    place = ["city", "technology"]
    first = F.min(F.struct("incident_id", F.col("fault_type").isNull().alias("untyped"), "fault_type"))
    starts = (
        listed_outages(outages, config)
        .where(F.col("started_at").isNotNull())
        .groupBy(*place, F.col("started_at").alias("at"))
        .agg(first.alias("first"))
        .select(*place, "at", F.struct("at", "first").alias("outage"))
    )
    openings = rows.select(*place, F.col("opened_at").alias("at")).distinct()
    hour = (F.col("at") - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval hour").cast("long")
    instants = starts.unionByName(openings, allowMissingColumns=True).withColumn("hour", hour)

    earlier_hours = Window.partitionBy(*place).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy(*place, "hour").agg(F.max("outage").alias("newest"))
    hours = hours.select(*place, "hour", F.max("newest").over(earlier_hours).alias("earlier"))
    # The default frame takes in rows of the same instant.
    within = F.max("outage").over(Window.partitionBy(*place, "hour").orderBy("at"))
    found = (
        instants.select(*place, "hour", "at", "outage", within.alias("within"))
        .where(F.col("outage").isNull())
        .join(hours, [*place, "hour"])
        .select(*place, F.col("at").alias("opened_at"), F.coalesce("within", "earlier").alias("last"))
    )
    return rows.join(found, [*place, "opened_at"], "left").select(
        "complaint_id",
        "opened_at",
        *place,
        F.col("last.first.incident_id").alias("incident_id"),
        F.col("last.at").alias("started_at"),
        F.col("last.first.fault_type").alias("fault_type"),
        (F.col("opened_at") - F.col("last.at")).cast("interval second").cast("long").alias("lag_seconds"),
    )


def _plain(text: Column) -> Column:
    """Text without spaces and with A-Z in lower case."""
    return F.translate(text, ascii_uppercase + " ", ascii_lowercase)


def label_repairs(
    complaints: DataFrame, sites: DataFrame, outages: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stored labels and site ids that differ from a known one only by case or spaces, with the rows affected."""
    feedback = config.optimization_feedback + config.non_network_feedback + config.operation_feedback
    labels = {
        ("complaints", "feedback"): feedback,
        ("complaints", "technology"): [raw for raw, _ in config.raw_technology_map],
        ("sites", "city"): config.cities,
        ("outages", "city"): config.cities,
        ("outages", "technology"): config.technologies,
        ("outages", "fault_type"): [label for _, label in config.fault_types],
    }
    column = ["table_name", "column_name"]
    known = complaints.sparkSession.createDataFrame(
        [(*place, value) for place, values in labels.items() for value in values],
        "table_name string, column_name string, known_value string",
    ).unionByName(
        sites.select(
            F.lit("complaints").alias("table_name"), F.lit("site_id").alias("column_name"), F.col("site_id").alias("known_value")
        ).distinct()
    )

    def stored(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
        values = table.select(*columns).unpivot([], columns, "column_name", "stored_value")
        counts = values.groupBy("column_name", "stored_value").agg(F.count(F.lit(1)).alias("row_count"))
        return counts.select(F.lit(name).alias("table_name"), "*")

    held = (
        stored(complaints, "complaints", ["feedback", "technology", "site_id"])
        .unionByName(stored(sites, "sites", ["city"]))
        .unionByName(stored(outages, "outages", ["city", "technology", "fault_type"]))
    )
    unknown = held.join(known.withColumnRenamed("known_value", "stored_value"), [*column, "stored_value"], "left_anti")
    return (
        unknown.withColumn("plain", _plain(F.col("stored_value")))
        .join(known.withColumn("plain", _plain(F.col("known_value"))), [*column, "plain"])
        .select(*column, "stored_value", "known_value", "row_count")
    )
