"""JSON records of the report under its wire names.

Records are written as JSON Lines (one object per row), which splits across tasks when
read back, and every key is written even when its value is NULL. Exporters also write arrays
of records, on one line or spread over several. Reading takes all of these together. It uses
a declared schema in which counts are doubles, because exporters may write a count as
``2.0``; such values are then cast to whole numbers. A missing key reads as NULL and no row is
dropped.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkpi.schemas import REPORT, REPORT_COLUMNS, WIRE_NAMES


def to_wire_names(report: DataFrame) -> DataFrame:
    """Report columns renamed to their wire names, in report order."""
    return report.select(*[F.col(name).alias(wire) for name, wire in WIRE_NAMES])


def write_records(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write report rows as JSON Lines objects keyed by wire names, NULLs included."""
    (
        to_wire_names(report)
        .write.mode(mode)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def _wire_schema() -> T.StructType:
    types = {field.name: field.dataType for field in REPORT.fields}
    fields = []
    for name, wire in WIRE_NAMES:
        declared = types[name]
        read_as = T.DoubleType() if isinstance(declared, T.LongType) else declared
        fields.append(T.StructField(wire, read_as))
    return T.StructType(fields)


def wire_schema() -> T.StructType:
    """Schema of exported records: wire names with the report's own types."""
    types = {field.name: field.dataType for field in REPORT.fields}
    return T.StructType([T.StructField(wire, types[name]) for name, wire in WIRE_NAMES])


def _files_by_layout(spark: SparkSession, path: str | list[str]) -> dict[bool, list[str]]:
    """File names by whether a JSON value spreads over several of the file's lines.

    If one does, some line isn't enclosed in brackets: where a value goes on after a closing bracket, the next
    line starts with a comma or another closing bracket.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.trim("value").alias("line"))
    enclosed = F.col("line").rlike(r"^(\{.*\}|\[.*\])?$")
    found: dict[bool, list[str]] = {}
    for row in lines.groupBy("file").agg(F.bool_or(~enclosed).alias("spread")).collect():
        found.setdefault(row["spread"], []).append(unquote(row["file"]))
    return found


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read JSON report records with a declared schema and map wire names to columns.

    Files may hold one record a line, arrays on one line each, or one array over several lines. A file of the
    last kind is read by a single task.
    """
    reader = spark.read.schema(_wire_schema()).option("mode", "FAILFAST")
    tables = [reader.option("multiLine", spread).json(files) for spread, files in _files_by_layout(spark, path).items()]
    if not tables:
        return spark.createDataFrame([], REPORT)
    types = {field.name: field.dataType for field in REPORT.fields}
    return reduce(DataFrame.unionByName, tables).select(
        *[F.col(f"`{wire}`").cast(types[name]).alias(name) for name, wire in WIRE_NAMES]
    ).select(*REPORT_COLUMNS)
