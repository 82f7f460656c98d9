"""Plan shape: filters and columns reach the scans, no Python evaluation, no products."""

import netkpi.jobs as jobs
from support import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def setup_module(module):
    from pyspark.sql import SparkSession

    # Print scan metadata (pushed filters, read schema) in full.
    SparkSession.getActiveSession().conf.set("spark.sql.maxMetadataStringLength", "100000")


def test_report_plan_pushes_filters_and_prunes_columns(spark):
    plan = physical(jobs.weekly_report(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    complaints_scan = [line for line in plan.splitlines() if "complaints.parquet" in line][0]
    assert "GreaterThanOrEqual(opened_at" in complaints_scan and "LessThan(opened_at" in complaints_scan
    assert "remarks" not in complaints_scan
    outages_scan = [line for line in plan.splitlines() if "outages.parquet" in line][0]
    assert "In(city" in outages_scan and "GreaterThanOrEqual(started_at" in outages_scan


def test_no_job_uses_python_rows_or_products(spark):
    base = data_dir("sf0.001")
    for name in ("kpi_panels", "complaint_disposition", "outage_disposition", "city_options", "default_selection"):
        plan = physical(getattr(jobs, name)(spark, base))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, name


def test_spine_is_not_shuffled(spark):
    plan = physical(jobs.weekly_report(spark, data_dir("sf0.001")))
    lines = plan.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scan = next(i for i, line in enumerate(lines) if "availability.parquet" in line)
    level, exchanges = depth(lines[scan]), []
    for above in reversed(lines[:scan]):
        if depth(above) < level:
            level = depth(above)
            if above.strip(" :+-").startswith("Exchange"):
                exchanges.append(above.strip(" :+-"))
    assert len(exchanges) == 1 and exchanges[0].startswith("Exchange rangepartitioning"), exchanges


def test_complaints_meet_the_roster_before_the_first_shuffle(spark):
    plan = physical(jobs.weekly_complaints(spark, data_dir("sf0.001")))
    lines = plan.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scan = next(i for i, line in enumerate(lines) if "complaints.parquet" in line)
    level, chain = depth(lines[scan]), []
    for above in reversed(lines[:scan]):
        if depth(above) < level:
            level = depth(above)
            chain.append(above.strip(" :+-*()0123456789 "))
    first_exchange = next(i for i, node in enumerate(chain) if node.startswith("Exchange"))
    assert any(node.startswith("BroadcastHashJoin") for node in chain[:first_exchange]), chain
    assert any(node.startswith("HashAggregate") for node in chain[:first_exchange]), chain
