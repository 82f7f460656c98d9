"""Complaint operators: period, site city, class and generation, weekly counts.

Weekly counting joins the site roster first and aggregates second. The roster is a small
dimension table, so Spark broadcasts it after checking its size, and each scan task then
reduces its complaints to partial counts per (week, city, generation), at most 28 keys a
week, before anything is shuffled. A site that holds a large share of all tickets never
meets a shuffle by site. Should the roster outgrow the broadcast threshold, the join falls
back to a sort-merge join whose hot-site partition adaptive execution splits. Joined rows
are counted, so a site listed twice counts its complaints twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netkpi.config import DEFAULT_CONFIG, ReportConfig
from netkpi.functions.labels import complaint_technology, network_indicator
from netkpi.functions.weeks import yearweek_key
from netkpi.operators.predicates import in_cities, in_period


def classify_feedback(complaints: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """complaint_id, feedback as stored and its network_indicator, one row per complaint row."""
    return complaints.select(
        "complaint_id",
        "feedback",
        network_indicator(F.col("feedback"), config).alias("network_indicator"),
    )


def normalize_technology(complaints: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """complaint_id, raw technology and its complaint_technology, one row per complaint row."""
    return complaints.select(
        "complaint_id",
        "technology",
        complaint_technology(F.col("technology"), config).alias("complaint_technology"),
    )


def complaints_in_period(complaints: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Complaints opened within the reporting period, all columns unchanged."""
    return complaints.where(in_period(F.col("opened_at"), config.period_start, config.period_end))


def complaints_with_city(complaints: DataFrame, sites: DataFrame) -> DataFrame:
    """Each complaint paired with every roster row of its site (exact site_id match).

    Complaints with an unknown or NULL site drop; a site listed n times yields n rows.
    """
    return complaints.select(
        "complaint_id", "opened_at", "site_id", "feedback", "technology"
    ).join(sites.select("site_id", "city"), "site_id", "inner").select(
        "complaint_id", "opened_at", "site_id", "feedback", "technology", "city"
    )


def categorized_complaints(
    complaints: DataFrame, sites: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Complaints in the period with city, network class and generation attached."""
    with_city = complaints_with_city(complaints_in_period(complaints, config), sites)
    return with_city.select(
        "complaint_id",
        "opened_at",
        "city",
        network_indicator(F.col("feedback"), config).alias("network_indicator"),
        complaint_technology(F.col("technology"), config).alias("complaint_technology"),
    )


def is_network_complaint(indicator: Column, technology: Column, city: Column, config: ReportConfig) -> Column:
    """Counted class, known generation and one of the report cities (NULL city fails)."""
    return (
        indicator.isin(*config.counted_classes)
        & (technology != F.lit("Unknown"))
        & city.isin(*config.cities)
    )


def network_complaints(
    complaints: DataFrame, sites: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Categorized complaints that the weekly counts include."""
    categorized = categorized_complaints(complaints, sites, config)
    return categorized.where(
        is_network_complaint(
            F.col("network_indicator"), F.col("complaint_technology"), F.col("city"), config
        )
    )


def dated_rows(
    complaints: DataFrame,
    config: ReportConfig,
    counted_only: bool,
    opened_from: date | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Complaints in the period as yearweek, site_id, generation and class.

    ``counted_only`` keeps network complaints of known generations only; ``keep`` names further
    complaint columns to carry along.
    """
    start = config.period_start if opened_from is None else max(config.period_start, opened_from)
    indicator = network_indicator(F.col("feedback"), config)
    technology = complaint_technology(F.col("technology"), config)
    condition = in_period(F.col("opened_at"), start, config.period_end)
    if counted_only:
        condition = condition & indicator.isin(*config.counted_classes) & (technology != F.lit("Unknown"))
    return complaints.where(condition).select(
        yearweek_key(F.col("opened_at")).alias("yearweek"),
        "site_id",
        technology.alias("technology"),
        indicator.alias("network_indicator"),
        *keep,
    )


def counted_rows(
    complaints: DataFrame,
    sites: DataFrame,
    config: ReportConfig,
    counted_only: bool,
    opened_from: date | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Complaints in the period joined to their roster rows: yearweek, city, generation, class.

    ``counted_only`` keeps network complaints of the report cities only; ``keep`` names
    further complaint columns to carry along.
    """
    if counted_only:
        sites = in_cities(sites, config.cities)
    rows = dated_rows(complaints, config, counted_only, opened_from, keep)
    return rows.join(sites.select("site_id", "city"), "site_id", "inner")


def weekly_site_complaints(
    complaints: DataFrame, config: ReportConfig = DEFAULT_CONFIG, opened_from: date | None = None
) -> DataFrame:
    """Network complaints counted per (yearweek, site_id, technology), whether or not a roster lists the site."""
    return (
        dated_rows(complaints, config, counted_only=True, opened_from=opened_from)
        .where(F.col("site_id").isNotNull())
        .groupBy("yearweek", "site_id", "technology")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
    )


def weekly_complaints(
    complaints: DataFrame,
    sites: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    opened_from: date | None = None,
) -> DataFrame:
    """Network complaints counted per (yearweek, city, technology); rows, not distinct ids.

    ``opened_from`` optionally narrows the scan to complaints opened on or after a day,
    e.g. the first day of the first report week, when only those weeks are needed.
    """
    return (
        counted_rows(complaints, sites, config, counted_only=True, opened_from=opened_from)
        .groupBy("yearweek", "city", "technology")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
    )


def complaint_class_counts(
    complaints: DataFrame, sites: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Complaints in the period per (yearweek, city, generation, class), nothing excluded.

    A NULL city forms its own group.
    """
    return (
        counted_rows(complaints, sites, config, counted_only=False)
        .groupBy("yearweek", "city", F.col("technology").alias("complaint_technology"), "network_indicator")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
    )


def complaint_disposition(
    complaints: DataFrame, sites: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every complaint row (per matching roster row) with the first rule that excludes it.

    fate is out_of_period, unknown_site, excluded_class, unknown_technology, unlisted_city
    or counted. Unmatched complaints appear once with a NULL city.
    """
    indicator = network_indicator(F.col("feedback"), config)
    technology = complaint_technology(F.col("technology"), config)
    joined = complaints.select(
        "complaint_id", "opened_at", "site_id", "feedback", "technology"
    ).join(
        sites.select("site_id", "city", F.lit(True).alias("site_known")), "site_id", "left"
    )
    fate = (
        F.when(
            ~F.coalesce(
                in_period(F.col("opened_at"), config.period_start, config.period_end), F.lit(False)
            ),
            F.lit("out_of_period"),
        )
        .when(F.col("site_known").isNull(), F.lit("unknown_site"))
        .when(~indicator.isin(*config.counted_classes), F.lit("excluded_class"))
        .when(technology == F.lit("Unknown"), F.lit("unknown_technology"))
        .when(~F.coalesce(F.col("city").isin(*config.cities), F.lit(False)), F.lit("unlisted_city"))
        .otherwise(F.lit("counted"))
    )
    return joined.select(
        "complaint_id",
        "site_id",
        "city",
        yearweek_key(F.col("opened_at")).alias("yearweek"),
        technology.alias("complaint_technology"),
        fate.alias("fate"),
    )


def duplicate_sites(sites: DataFrame) -> DataFrame:
    """Site ids listed more than once, with their row count and sorted distinct cities."""
    return (
        sites.groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array_sort(F.collect_set("city")).alias("cities"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            "site_id",
            "row_count",
            F.size("cities").cast("long").alias("city_count"),
            "cities",
        )
    )


def batch_touched_weeks(
    complaints: DataFrame,
    sites: DataFrame,
    outages: DataFrame,
    spine: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Report weeks that rows loaded in each calendar month feed, i.e. the weeks an
    incremental refresh of that month's batch rewrites.

    A week counts for a month when a network complaint or a listed outage loaded that month
    falls in it and the spine has the week. Columns: load_month (first day), touched_weeks,
    first_week, last_week. Rows are reduced to distinct (month, week) pairs in their scan
    tasks before anything is shuffled.
    """
    complaint_weeks = counted_rows(complaints, sites, config, counted_only=True, keep=("loaded_at",)).select(
        F.to_date(F.date_trunc("month", "loaded_at")).alias("load_month"), "yearweek"
    )
    outage_weeks = (
        outages.where(F.col("city").isin(*config.cities) & F.col("technology").isin(*config.technologies))
        .select(
            F.to_date(F.date_trunc("month", "loaded_at")).alias("load_month"),
            yearweek_key(F.col("started_at")).alias("yearweek"),
        )
        .where(F.col("yearweek").isNotNull())
    )
    weeks = complaint_weeks.unionByName(outage_weeks).distinct()
    spine_weeks = spine.select("yearweek").distinct()
    return (
        weeks.join(spine_weeks, "yearweek", "left_semi")
        .groupBy("load_month")
        .agg(
            F.count(F.lit(1)).alias("touched_weeks"),
            F.min("yearweek").alias("first_week"),
            F.max("yearweek").alias("last_week"),
        )
    )


def report_revisions(
    complaints: DataFrame,
    sites: DataFrame,
    outages: DataFrame,
    spine: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """How each month's arrivals revise the report's counts, per report key.

    For every calendar month of loading and (yearweek, city, technology) of the spine that
    the month's rows feed: the key's complaint count and reported-fault count (the twelve
    fault columns together) before and after that month's rows arrived. A row with
    ``*_before`` above zero is a late correction of a week already reported.

    Counts are reduced to one row per (month, key) in the scan tasks; the running totals
    are a window per key ordered by month, holding at most one row per month of loading.
    """
    from netkpi.operators.outages import listed_outages

    load_month = F.to_date(F.date_trunc("month", "loaded_at")).alias("load_month")
    complaint_part = (
        counted_rows(complaints, sites, config, counted_only=True, keep=("loaded_at",))
        .groupBy(load_month, "yearweek", "city", "technology")
        .agg(F.count(F.lit(1)).alias("complaints"), F.lit(0).cast("long").alias("faults"))
    )
    reported = [label for column, label in config.fault_types if column != "service_faults"]
    fault_part = (
        listed_outages(outages, config)
        .select(
            load_month,
            yearweek_key(F.col("started_at")).alias("yearweek"),
            "city",
            "technology",
            F.col("fault_type").isin(*reported).alias("reported"),
        )
        .where(F.col("yearweek").isNotNull())
        .groupBy("load_month", "yearweek", "city", "technology")
        .agg(F.lit(0).cast("long").alias("complaints"), F.count_if(F.col("reported")).alias("faults"))
    )
    per_month = (
        complaint_part.unionByName(fault_part)
        .groupBy("load_month", "yearweek", "city", "technology")
        .agg(F.sum("complaints").alias("complaints"), F.sum("faults").alias("faults"))
        .where((F.col("complaints") > 0) | (F.col("faults") > 0))
        .join(spine.select("yearweek", "city", "technology").distinct(), ["yearweek", "city", "technology"], "left_semi")
    )
    running = Window.partitionBy("yearweek", "city", "technology").orderBy("load_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    complaints_after = F.sum("complaints").over(running)
    faults_after = F.sum("faults").over(running)
    return per_month.select(
        "load_month",
        "yearweek",
        "city",
        "technology",
        (complaints_after - F.col("complaints")).cast("long").alias("complaints_before"),
        complaints_after.cast("long").alias("complaints_after"),
        (faults_after - F.col("faults")).cast("long").alias("faults_before"),
        faults_after.cast("long").alias("faults_after"),
    )
