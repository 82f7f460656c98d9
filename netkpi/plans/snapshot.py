"""Compute the report once, store it partitioned by city, serve slices from the copy.

Serving many selections from a stored copy costs one pass over the inputs in total.
Partitioning by city turns a city slice into a partition-pruned read of one folder.
The partition is a form of the city that is never empty, as Spark stores empty text and NULL
alike; the city itself is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkpi.schemas import REPORT, REPORT_COLUMNS


PART = "city_part"


def city_part(city: Column) -> Column:
    """The partition of a city: its name after a mark that tells NULL from all names."""
    return F.coalesce(F.concat(F.lit("name:"), city), F.lit("none"))


def store_report(report: DataFrame, path: str) -> None:
    """Write the whole report once as a Parquet table partitioned by city."""
    parts = report.withColumn(PART, city_part(F.col("city")))
    parts.write.mode("errorifexists").partitionBy(PART).parquet(path)


def read_stored_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored report with the report schema (city read back as text, never inferred)."""
    return _stored(spark, path).select(*REPORT_COLUMNS)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*REPORT.fields]).add(PART, T.StringType())).parquet(path)


def stored_city_slice(spark: SparkSession, path: str, city: str) -> DataFrame:
    """Rows of one city (exact match) read from the stored report by partition pruning."""
    rows = _stored(spark, path).where((F.col(PART) == city_part(F.lit(city))) & (F.col("city") == F.lit(city)))
    return rows.select(*REPORT_COLUMNS)


def snapshot_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Store the report at ``path`` and return the stored copy for reuse."""
    store_report(report, path)
    return read_stored_report(spark, path)
