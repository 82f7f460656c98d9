"""Stored reports keep every city as it is, and changed technology labels reach the SQL report."""

from dataclasses import replace

from pyspark.sql import functions as F

from netkpi.config import DEFAULT_CONFIG
from netkpi.plans.snapshot import snapshot_report, stored_city_slice
from netkpi.plans.report import weekly_report
from netkpi.plans.sql_report import weekly_report_sql
from netkpi.schemas import COMPLAINTS, REPORT
from netkpi.streaming.jobs import read_landing
import golden


def test_empty_null_and_padded_cities_survive_storing(spark, scratch):
    cities = ["", None, "Riyadh ", "Riyadh"]
    blank = spark.createDataFrame([(c,) for c in cities], "city string")
    report = blank.select(*[F.col("city") if f.name == "city" else F.lit(None).cast(f.dataType).alias(f.name) for f in REPORT.fields])
    path = scratch("cities") + "/report"
    stored = snapshot_report(spark, report, path)
    assert sorted((r.city for r in stored.collect()), key=str) == sorted(cities, key=str)
    assert [r.city for r in stored_city_slice(spark, path, "").collect()] == [""]
    assert [r.city for r in stored_city_slice(spark, path, "Riyadh").collect()] == ["Riyadh"]


def test_sql_report_follows_a_changed_label_map(spark):
    labels = tuple((a, "5G" if a == "4G" else b) for a, b in DEFAULT_CONFIG.raw_technology_map) + (("NR", "5G"),)
    config = replace(DEFAULT_CONFIG, raw_technology_map=tuple(dict(labels).items()))
    found = golden.inputs(spark)
    inputs = [found[name] for name in ("complaints", "sites", "outages", "availability")]
    assert sorted(map(str, weekly_report(*inputs, config).collect())) == sorted(map(str, weekly_report_sql(spark, *inputs, config).collect()))


def test_old_landing_files_are_read(spark, scratch):
    import os
    import time

    folder = scratch("landing") + "/files"
    row = spark.createDataFrame([], COMPLAINTS).sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in COMPLAINTS.fields])
    row.coalesce(1).write.mode("append").parquet(folder)
    local = folder.removeprefix("file:")
    for name in os.listdir(local):
        if name.endswith(".parquet"):
            os.utime(f"{local}/{name}", (time.time() - 864_000,) * 2)
    row.coalesce(1).write.mode("append").parquet(folder)
    query = read_landing(spark, folder, COMPLAINTS).writeStream.format("memory").queryName("landed").trigger(availableNow=True)
    query.option("checkpointLocation", scratch("landing") + "/state").start().awaitTermination()
    assert spark.table("landed").count() == 2
