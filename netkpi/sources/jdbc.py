"""Report inputs read over a JDBC connection.

A single JDBC query runs in one task. For the two fact tables, which grow with traffic,
pass a numeric ``partition_column`` with bounds so that Spark splits the read into
``num_partitions`` range queries that run in parallel; the dimension tables are small and
can be read in one task. The result is conformed to the declared schema just like a file
read, so a table with a missing or mistyped column fails early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from netkpi import schemas
from netkpi.sources.tables import clean_availability, conform


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC and conform it to ``schema``.

    With ``partition_column`` the read is split into ``num_partitions`` parallel range
    queries between the bounds (rows outside the bounds are still read, by the first and
    last query).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    # Database timestamps are wall-clock times; Spark takes them for zoned ones otherwise.
    reader = reader.option("fetchsize", str(fetch_size)).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), schema)


def load_inputs_jdbc(
    spark: SparkSession,
    url: str,
    tables: dict[str, str],
    properties: dict[str, str] | None = None,
    fact_partitions: dict[str, tuple[str, int, int, int]] | None = None,
) -> dict[str, DataFrame]:
    """The four report inputs read over JDBC.

    ``tables`` maps sites, complaints, outages and availability to database table names.
    ``fact_partitions`` maps an input to (column, lower, upper, partitions) for a parallel
    read, e.g. ``{"complaints": ("complaint_id", lo, hi, 64)}``.
    """
    declared = {
        "sites": schemas.SITES,
        "complaints": schemas.COMPLAINTS,
        "outages": schemas.OUTAGES,
        "availability": schemas.AVAILABILITY,
    }
    frames = {}
    for name, schema in declared.items():
        split = (fact_partitions or {}).get(name)
        kwargs = {}
        if split is not None:
            column, lower, upper, parts = split
            kwargs = dict(
                partition_column=column,
                lower_bound=lower,
                upper_bound=upper,
                num_partitions=parts,
            )
        frames[name] = read_jdbc(spark, url, tables[name], schema, properties, **kwargs)
    frames["availability"] = clean_availability(frames["availability"])
    return frames
