"""Relations between jobs that have no single DuckDB statement."""

from pyspark.sql import functions as F

import netkpi.jobs as jobs
from netkpi.operators import selection
from netkpi.operators import series
from netkpi.sources.tables import load_inputs
from netkpi.plans.report import weekly_report
from support import data_dir, multiset_diff, rows_of_spark


def _report(spark, base):
    i = load_inputs(spark, base)
    return weekly_report(i["complaints"], i["sites"], i["outages"], i["availability"], sort=False)


def test_dashboard_first_load_is_panels_of_default_selection(spark):
    base = data_dir("odd")
    report = _report(spark, base)
    chosen = selection.default_selection(report).first()
    expected = series.kpi_panels(selection.report_slice(report, chosen.city, [chosen.technology]))
    assert multiset_diff(rows_of_spark(jobs.dashboard_first_load(spark, base)), rows_of_spark(expected)) == ""


def test_all_cities_equals_per_city_panels(spark):
    base = data_dir("sf0.001")
    report = _report(spark, base)
    techs = [r.technology for r in selection.technology_options(report).collect()]
    everything = jobs.kpi_panels_all_cities(spark, base).cache()
    cities = [r.city for r in selection.city_options(report).collect()]
    assert sorted(r.city for r in everything.select("city").distinct().collect()) == sorted(cities)
    for city in cities[:3]:
        one = series.kpi_panels(selection.report_slice(report, city, techs))
        assert multiset_diff(rows_of_spark(everything.where(F.col("city") == city)), rows_of_spark(one)) == ""


def test_fault_totals_by_city_equal_slice_totals(spark):
    base = data_dir("sf0.001")
    report = _report(spark, base)
    by_city = series.weekly_fault_totals_by_city(report).where(F.col("city") == "Jeddah").drop("city")
    single = series.weekly_fault_totals(selection.report_slice(report, "Jeddah", ["2G", "3G", "4G", "5G"]))
    assert multiset_diff(rows_of_spark(by_city), rows_of_spark(single)) == ""


def test_disposition_laws(spark):
    base = data_dir("odd")
    counted = (
        jobs.complaint_disposition(spark, base)
        .where(F.col("fate") == "counted")
        .groupBy("yearweek", "city", F.col("complaint_technology").alias("technology"))
        .agg(F.count(F.lit(1)).alias("complaint_count"))
    )
    assert multiset_diff(rows_of_spark(counted), rows_of_spark(jobs.weekly_complaints(spark, base))) == ""
    kept = jobs.availability_disposition(spark, base).where(F.col("fate") == "kept").drop("fate")
    spine = jobs.report_spine(spark, base).select("yearweek", "city", "technology")
    assert multiset_diff(rows_of_spark(kept), rows_of_spark(spine)) == ""


def test_report_properties(spark):
    base = data_dir("odd")
    report = jobs.weekly_report(spark, base)
    assert report.count() == jobs.report_spine(spark, base).count()
    counts = [c for c, t in report.dtypes if t == "bigint"]
    nulls = report.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in counts]).first()
    assert all(v == 0 for v in nulls.asDict().values())


def test_input_order_and_partitioning_do_not_matter(spark):
    base = data_dir("sf0.001")
    i = load_inputs(spark, base)
    shuffled = {name: df.repartition(7).orderBy(F.rand(3)) for name, df in i.items()}
    a = weekly_report(i["complaints"], i["sites"], i["outages"], i["availability"])
    b = weekly_report(shuffled["complaints"], shuffled["sites"], shuffled["outages"], shuffled["availability"])
    assert rows_of_spark(a) == rows_of_spark(b)


def test_last_revision_equals_the_report(spark):
    from pyspark.sql import Window

    base = data_dir("odd")
    revisions = jobs.report_revisions(spark, base)
    last = Window.partitionBy("yearweek", "city", "technology").orderBy(F.col("load_month").desc())
    final = (
        revisions.withColumn("rank", F.row_number().over(last))
        .where(F.col("rank") == 1)
        .select("yearweek", "city", "technology", "complaints_after", "faults_after")
    )
    faults = sum(F.col(c) for c in series.REPORT_FAULT_COLUMNS)
    report = (
        jobs.weekly_report(spark, base)
        .select("yearweek", "city", "technology", "complaint_count", faults.alias("faults"))
        .where((F.col("complaint_count") > 0) | (F.col("faults") > 0))
        .distinct()
    )
    assert multiset_diff(rows_of_spark(final), rows_of_spark(report)) == ""


def test_intensity_is_bounded_and_monotone(spark):
    from pyspark.sql import Window

    base = data_dir("odd")
    report = _report(spark, base)
    everything = report.where(F.col("city").isNotNull())
    scaled = series.metric_intensity(everything).where(F.col("value").isNotNull())
    bounds = scaled.agg(F.min("intensity").alias("low"), F.max("intensity").alias("high")).first()
    assert bounds.low >= 0.0 and bounds.high < 1.0
    ordered = Window.partitionBy("city", "metric", "technology").orderBy("value", "intensity")
    steps = scaled.withColumn("previous", F.lag("intensity").over(ordered))
    assert steps.where(F.col("previous") > F.col("intensity")).count() == 0
    shade = scaled.where(F.abs(F.col("shade") - (1 - 0.7 * F.col("intensity"))) > 1e-12).count()
    assert shade == 0
