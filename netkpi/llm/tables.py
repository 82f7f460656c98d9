"""Apply functions on blocks of texts to DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from netkpi.llm.words import blocks


def as_array(values: np.ndarray | list | pa.Array, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def add_columns(documents: DataFrame, fields: str, work: Callable[[pa.Array], Mapping], text: str = "text") -> DataFrame:
    """Add the columns `fields` (a DDL string), which `work` makes from the texts of a block of rows."""
    added = StructType.fromDDL(fields)
    schema = StructType([*documents.schema.fields, *added.fields])
    place = documents.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {f.name: to_arrow_type(f.dataType) for f in added.fields}
        for block in blocks(batches, place):
            made = work(block.column(place))
            yield pa.RecordBatch.from_arrays(
                [*block.columns, *(as_array(made[name], kind) for name, kind in kinds.items())],
                names=[*block.schema.names, *kinds],
            )

    return documents.mapInArrow(run, schema)


def keep_rows(documents: DataFrame, work: Callable[[pa.Array], np.ndarray], text: str = "text") -> DataFrame:
    """The rows whose text `work` marks, with all their columns."""
    place = documents.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, place):
            yield block.filter(pa.array(work(block.column(place)), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def unused_name(documents: DataFrame, wish: str) -> str:
    """A column name that the table doesn't have yet."""
    taken = {name.lower() for name in documents.columns}
    while wish.lower() in taken:
        wish = f"{wish}_"
    return wish


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's checkpoint folder, which all executors share."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    return os.path.join(base, f"{name}-{uuid4().hex}")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table below the checkpoint folder and read it again, which cuts its lineage."""
    path = shared_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends, for steps that hand on stored tables only."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
