"""Typed reads of the four report inputs.

Each input is read against a declared schema rather than an inferred one. The source's
own schema (the footer of every Parquet file, a JDBC result set or any DataFrame) is checked
first: a column missing from any file, or one whose type cannot be converted to the declared
type, fails the read instead of silently turning into NULLs. Values are otherwise passed through
unchanged: text is not trimmed or case-folded and timestamps keep microseconds without a
time zone. The only value change is NaN to NULL in the availability measures.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkpi import schemas
from netkpi.functions.measures import nan_to_null

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)
FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds one in a type that cannot be converted."""


def _convertible(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    if isinstance(target, T.StringType):
        # Text keys may arrive as numbers; their decimal digits are the key.
        return isinstance(source, (T.StringType, T.VarcharType, T.CharType) + _INTEGRAL)
    if isinstance(target, T.LongType):
        return isinstance(source, _INTEGRAL) or (
            isinstance(source, T.DecimalType) and source.scale == 0
        )
    if isinstance(target, T.DoubleType):
        return isinstance(source, _NUMERIC)
    if isinstance(target, T.TimestampNTZType):
        return isinstance(source, (T.TimestampNTZType, T.DateType))
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns of ``df`` in declared order and with declared types.

    Raises SchemaMismatch when a column is missing or cannot take its declared type.
    """
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    present = {field.name: field.dataType for field in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"column {field.name!r} is missing; found {sorted(present)}")
        source = present[field.name]
        if not _convertible(source, field.dataType):
            raise SchemaMismatch(
                f"column {field.name!r} has type {source.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )
        column = F.col(field.name)
        if source != field.dataType:
            column = column.cast(field.dataType)
        columns.append(column.alias(field.name))
    return df.select(*columns)


def _layouts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of a Parquet table by the layout that their footers state; only footers are read, many at once."""
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet
    no_row_groups = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS

    def layout(file: str) -> str:
        footer = parquet.hadoop.ParquetFileReader.readFooter(settings, jvm.org.apache.hadoop.fs.Path(file), no_row_groups)
        return footer.getFileMetaData().getSchema().toString()

    # Any declared column will do to list the files.
    files = [unquote(file) for file in spark.read.schema("any_column string").parquet(path).inputFiles()]
    found: dict[str, list[str]] = {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, text in zip(files, pool.map(layout, files)):
            found.setdefault(text, []).append(file)
    return found


def _stored_schema(spark: SparkSession, file: str, schema: T.StructType) -> T.StructType:
    """The declared columns as a file stores them; SchemaMismatch if it lacks one or holds an unfit type.

    Timestamps declared without a zone are taken as such where the session is set not to infer them.
    """
    infers_wall_clock = spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled", "true").lower() != "false"
    source = spark.read.parquet(file)
    declared = {field.name: field.dataType for field in schema.fields}
    stored = []
    for field in source.schema.fields:
        wall_clock = isinstance(field.dataType, T.TimestampType) and isinstance(declared.get(field.name), T.TimestampNTZType)
        kind = T.TimestampNTZType() if wall_clock and not infers_wall_clock else field.dataType
        stored.append(T.StructField(field.name, kind))
    conform(spark.createDataFrame([], T.StructType(stored)), schema)
    return T.StructType(sorted((f for f in stored if f.name in declared), key=lambda f: schema.fieldNames().index(f.name)))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table at ``path`` and conform it to ``schema``; every file must hold all declared columns.

    Only the footers are consulted to check the files; the scan itself is lazy, so column pruning and
    filter pushdown of later operators still reach the files. Files may store a column in different
    types, as long as each can take the declared one. Timestamps declared without a zone are read as such
    even when the session is set not to infer zone-less timestamps, so wall-clock values never shift
    with the session time zone. When the session does infer them, a zoned timestamp really is zoned and
    fails the schema check.
    """
    alike: dict[str, tuple[T.StructType, list[str]]] = {}
    for files in _layouts(spark, path).values():
        stored = _stored_schema(spark, files[0], schema)
        alike.setdefault(stored.json(), (stored, []))[1].extend(files)
    if not alike:
        return spark.createDataFrame([], schema)
    if len(alike) == 1:
        [(stored, _)] = alike.values()
        return conform(spark.read.schema(stored).parquet(path), schema)
    tables = [conform(spark.read.schema(stored).parquet(*files), schema) for stored, files in alike.values()]
    return reduce(DataFrame.unionByName, tables)


def _table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_sites(spark: SparkSession, base: str) -> DataFrame:
    """Site roster: site_id and city as text."""
    return read_table(spark, _table_path(base, "sites"), schemas.SITES)


def load_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Complaint tickets with the complaint schema, every row kept."""
    return read_table(spark, _table_path(base, "complaints"), schemas.COMPLAINTS)


def load_outages(spark: SparkSession, base: str) -> DataFrame:
    """Outage incidents with the outage schema, every row kept."""
    return read_table(spark, _table_path(base, "outages"), schemas.OUTAGES)


def clean_availability(df: DataFrame) -> DataFrame:
    """Availability rows with NaN measures turned into NULL; all else unchanged."""
    return df.withColumns(
        {
            name: nan_to_null(F.col(name))
            for name in ("availability_pct", "site_unavail_hours", "cell_unavail_hours")
        }
    )


def load_availability(spark: SparkSession, base: str) -> DataFrame:
    """Weekly availability view with the availability schema; NaN measures become NULL."""
    return clean_availability(
        read_table(spark, _table_path(base, "availability"), schemas.AVAILABILITY)
    )


def load_inputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The four report inputs stored as ``<name>.parquet`` under ``base``."""
    return {
        "complaints": load_complaints(spark, base),
        "sites": load_sites(spark, base),
        "outages": load_outages(spark, base),
        "availability": load_availability(spark, base),
    }
