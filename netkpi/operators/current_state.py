"""Latest version of each ticket or incident.

Extracts re-deliver rows and later versions of the same id. The current state keeps, per
id, the row with the greatest loaded_at; ties between different rows are broken by
comparing the whole row, so merging extracts in any order, or one extract twice, gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, key: str, version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the greatest ``version``, ties broken by the remaining columns."""
    others = [c for c in rows.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("best")
    return rows.groupBy(key).agg(best).select(
        key, *[F.col(f"best.{c}").alias(c) for c in [version, *others]]
    ).select(*rows.columns)


def merge_latest(
    current: DataFrame | None,
    batch: DataFrame,
    key: str,
    version: str = "loaded_at",
    partitions: int | None = None,
) -> DataFrame:
    """Current state after merging ``batch`` into ``current``.

    Only ids present in the batch are re-decided; all other current rows pass through an
    anti join untouched, so the aggregation works on the batch's ids alone. When
    ``current`` is bucketed by ``key`` into ``partitions`` buckets, pass that number: the
    re-decided rows are then hash-partitioned the same way, so the result can be written
    back bucketed without moving the untouched rows.
    """
    if current is None:
        contenders = batch if partitions is None else batch.repartition(partitions, key)
        return latest_versions(contenders, key, version)
    batch_ids = batch.select(key).distinct()
    untouched = current.join(batch_ids, key, "left_anti")
    contenders = current.join(batch_ids, key, "left_semi").unionByName(batch)
    if partitions is not None:
        contenders = contenders.repartition(partitions, key)
    return untouched.unionByName(latest_versions(contenders, key, version))
