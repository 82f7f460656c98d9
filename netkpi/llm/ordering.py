"""Places of rows within ordered groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netkpi.llm.tables import stored


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add `position`, each row's place from 0 on among its group's rows in ascending order, and `total`, their number.

    Sorted ranges of rows are numbered apart and then moved by the sizes of the ranges before them, so one
    group may hold most of the table. The ranges are written to the checkpoint folder, which fixes their
    bounds. `group` must not be null; nulls in `order` come first. `rows` may not have columns of the names
    position, total, piece and earlier.
    """
    pieces = stored(rows.repartitionByRange(group, *order).withColumn("piece", F.spark_partition_id()), "ordered")
    sizes = pieces.groupBy(group, "piece").agg(F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    places = sizes.select(
        group,
        "piece",
        F.sum("rows").over(whole).alias("total"),
        (F.sum("rows").over(whole.orderBy("piece")) - F.col("rows")).alias("earlier"),
    )
    place = F.row_number().over(Window.partitionBy(group, "piece").orderBy(*order))
    return (
        pieces.join(places, [group, "piece"])
        .withColumn("position", F.col("earlier") + place - 1)
        .drop("piece", "earlier")
    )
