"""Declared-schema reads, NaN handling and JSON record round trips."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkpi import schemas
from netkpi.sources.records import read_records, write_records
from netkpi.sources.tables import SchemaMismatch, clean_availability, conform, read_table
from support import data_dir


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("S1",)], "site_id string")
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.SITES)


def test_unconvertible_type_fails(spark):
    df = spark.createDataFrame([(1, "x", "S1", "f", "t", "r", "y")], "complaint_id long, opened_at string, site_id string, feedback string, technology string, remarks string, loaded_at string")
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.COMPLAINTS)


def test_numeric_week_key_and_nan(spark):
    df = spark.createDataFrame(
        [(202453, "Riyadh", "4G", float("nan"), 1.5, None, 3)],
        "yearweek int, city string, technology string, availability_pct double, site_unavail_hours double, cell_unavail_hours double, site_count int",
    )
    row = clean_availability(conform(df, schemas.AVAILABILITY)).first()
    assert row.yearweek == "202453" and row.availability_pct is None and row.site_count == 3
    assert dict(clean_availability(conform(df, schemas.AVAILABILITY)).dtypes)["site_count"] == "bigint"


def test_parquet_read_keeps_values(spark):
    df = read_table(spark, f"{data_dir('odd')}/complaints.parquet", schemas.COMPLAINTS)
    assert df.schema == schemas.COMPLAINTS
    assert dict(df.dtypes)["opened_at"] == "timestamp_ntz"
    # Untrimmed variants survive the read.
    assert df.where(F.col("feedback") == "Covered ").count() > 0


def test_records_round_trip_with_nulls_and_decimal_counts(spark, scratch):
    row = ("202502", "3G", None, 97.0, None, 8.0, 2, 2) + (0,) * 12
    report = spark.createDataFrame([row], schemas.REPORT)
    plain, decimal = scratch("plain"), scratch("decimal")
    write_records(report, plain)
    longs = [f.name for f in schemas.REPORT.fields if f.dataType.typeName() == "long"]
    write_records(report.withColumns({c: F.col(c).cast("double") for c in longs}), decimal)
    text = spark.read.text(decimal).first()[0]
    assert '"ComplaintCount":2.0' in text and '"City":null' in text and '"Cell Availability Rate %":97.0' in text
    for path in (plain, decimal):
        back = read_records(spark, path)
        assert back.schema == schemas.REPORT
        assert back.collect() == report.collect()


def test_records_missing_key_reads_null(spark, scratch):
    path = scratch("partial")
    # A made-up exported record that lacks most keys.
    spark.createDataFrame([('{"YEARWEEK": "202501", "ComplaintCount": 3.0}',)], "value string").write.text(path)
    row = read_records(spark, path).first()
    assert row.yearweek == "202501" and row.complaint_count == 3 and row.city is None and row.site_count is None


def test_wall_clock_timestamps_do_not_depend_on_session_settings(spark):
    path = f"{data_dir('sf0.001')}/outages.parquet"
    expected = read_table(spark, path, schemas.OUTAGES).orderBy("incident_id", "loaded_at").limit(50).collect()
    old_infer = spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Riyadh")
        df = read_table(spark, path, schemas.OUTAGES)
        assert dict(df.dtypes)["started_at"] == "timestamp_ntz"
        got = df.orderBy("incident_id", "loaded_at").limit(50).collect()
    finally:
        spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", old_infer)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert got == expected


def test_zoned_timestamps_fail_the_schema_check(spark, scratch):
    path = scratch("zoned")
    spark.createDataFrame([("S1", "Riyadh")], "site_id string, city string").withColumn(
        "stamp", F.current_timestamp()
    ).write.parquet(path)
    declared = T.StructType(schemas.SITES.fields + [T.StructField("stamp", T.TimestampNTZType())])
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, declared)


def test_numeric_week_key_in_records_reads_as_digits(spark, scratch):
    path = scratch("numeric")
    # A made-up record whose exporter wrote the week key as a number.
    spark.createDataFrame([('{"YEARWEEK": 202453, "City": "Riyadh", "siteCount": 3}',)], "value string").write.text(path)
    row = read_records(spark, path).first()
    assert row.yearweek == "202453" and row.city == "Riyadh" and row.site_count == 3


def test_a_file_without_a_declared_column_fails(spark, scratch):
    whole = spark.createDataFrame([("S1", "Riyadh")], schemas.SITES)
    for first, second in ((whole, whole.drop("city")), (whole.drop("city"), whole)):
        path = scratch("two files")
        first.coalesce(1).write.parquet(path)
        second.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch):
            read_table(spark, path, schemas.SITES)


def test_files_may_store_a_column_in_different_types(spark, scratch):
    path = scratch("types")
    keys = spark.createDataFrame([(7,)], "site_id int").withColumn("city", F.lit("Abha")).coalesce(1)
    keys.write.parquet(path)
    keys.select("city", F.col("site_id").cast("string"), F.lit(1).alias("more")).write.mode("append").parquet(path)
    assert read_table(spark, path, schemas.SITES).collect() == [("7", "Abha")] * 2


def test_record_arrays_in_all_layouts_load_together(spark, scratch):
    path = scratch("arrays")
    # Made-up exported records: one a line, arrays on one line, and arrays over several lines.
    files = [
        '{"YEARWEEK": "202501", "siteCount": 1}\n\n{"YEARWEEK": "202502", "siteCount": 2.0}',
        '[{"YEARWEEK": "202503", "siteCount": 3}, {"YEARWEEK": "202504", "siteCount": 4.0}]\n[]\n[{"YEARWEEK": "202505"}]',
        '[\n  {"YEARWEEK": "202506",\n   "siteCount": 6.0},\n  {"YEARWEEK": "202507", "siteCount": null}\n]',
        '[{"YEARWEEK": "202508", "City": "]"}\n,{"YEARWEEK": "202509"}]',
    ]
    for text in files:
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(path)
    rows = read_records(spark, path).collect()
    counts = {"202501": 1, "202502": 2, "202503": 3, "202504": 4, "202506": 6}
    assert sorted((r.yearweek, r.site_count) for r in rows) == [(w, counts.get(w)) for w in map(str, range(202501, 202510))]
