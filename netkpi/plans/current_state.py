"""Stored current-state tables of complaints and outages.

A table is kept in ranges of ids, each a part of its own (see ``netkpi.plans.parts``). A merge reads and
rewrites only the ranges that hold ids of its extract; a range that outgrows ``range_rows`` is split where
its ids say. As new tickets get new ids, most extracts touch few ranges, however large the table is.
Of the ranges that it rewrites, a merge moves only the extract's rows and the stored rows with the same ids
between tasks; each task writes all other rows where it reads them.
Every merge makes a new version, so a merge that stops half-way changes nothing. Merges are idempotent: an
extract that is delivered again, in whatever order of rows, is known by its fingerprint and writes nothing;
one that repeats only some rows of earlier ones yields the same rows.
"""

from __future__ import annotations

import json
from bisect import insort

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkpi.operators.current_state import latest_versions
from netkpi.plans.parts import PART, PartTable

RANGE_ROWS = 5_000_000
#: Merges after which the rows of a range move too, since each merge may add small files to it.
MERGES_APART = 16


def range_of(key: str, starts: list[int]) -> Column:
    """The place in ``starts`` (ascending first ids of ranges but the first) of an id's range; NULL is in range 0.

    A binary search: the place grows by halving steps as long as the range there starts at or before the id.
    """
    firsts = F.from_json(F.lit(json.dumps([None, *starts])), "array<bigint>")
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)).cast("array<int>"),
        F.lit(0),
        lambda at, step: F.when(F.get(firsts, at + step) <= F.col(key), at + step).otherwise(at),
    )


def _split(ids: DataFrame, key: str, starts: list[int], range_rows: int) -> list[int]:
    """First ids of all ranges, once those that would hold too many of ``ids`` are split."""
    sizes = dict(ids.groupBy(range_of(key, starts).alias("range")).agg(F.approx_count_distinct(key)).collect())
    pieces = max((-(-n // range_rows) for n in sizes.values()), default=1)
    split = list(starts)
    if pieces > 1:
        large = [place for place, n in sizes.items() if n > range_rows]
        cuts = F.percentile_approx(key, [i / pieces for i in range(1, pieces)]).alias("cuts")
        ranges = ids.withColumn("range", range_of(key, starts)).where(F.col("range").isin(large)).groupBy("range").agg(cuts)
        for place, found in ranges.collect():
            # Every n-th of the largest range's cuts leaves a smaller one in fewer pieces.
            own = -(-sizes[place] // range_rows)
            for cut in {found[i * pieces // own - 1] for i in range(1, own)} - set(split):
                insort(split, cut)
    return split


def _survey(batch: DataFrame, key: str, starts: list[int]) -> tuple[list[int], str]:
    """The places of the ranges that an extract touches, and its fingerprint, whatever the order of its rows."""
    # Hashes pass over NULLs, so which columns are NULL is hashed too.
    columns = [*map(F.col, batch.columns), *[F.col(name).isNull() for name in batch.columns]]
    rows = batch.select(range_of(key, starts).alias("range"), F.xxhash64(*columns).alias("hash"))
    # Sums of 22 bits each can't overflow.
    sums = [F.sum(F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit((1 << 22) - 1))) for shift in (0, 22, 44)]
    found = rows.groupBy("range").agg(F.count(F.lit(1)), *sums).collect()
    return [row[0] for row in found], "/".join(str(sum(row[i] for row in found)) for i in range(1, 5))


def _name(first: int | None) -> str:
    return "start" if first is None else f"from-{first}"


def read_state(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The current state table; empty before the first merge."""
    return PartTable(spark, store, schema).read()


def merge_extract(
    spark: SparkSession,
    store: str,
    batch: DataFrame,
    key: str,
    schema: T.StructType,
    version: str = "loaded_at",
    range_rows: int = RANGE_ROWS,
    merges_apart: int = MERGES_APART,
) -> int:
    """Merge one extract into the stored state; returns the number of the newest version.

    ``key`` is a whole number. Per key the row with the greatest ``version`` stays.
    """
    table = PartTable(spark, store, schema)
    notes = table.notes()
    starts, merged, merges = notes.get("starts", []), notes.get("merged", []), notes.get("merges", {})
    batch = batch.select(*schema.fieldNames())
    touched, fingerprint = _survey(batch, key, starts)
    if fingerprint in merged:
        return table.latest()
    firsts = [None, *starts]
    replaced = {_name(firsts[place]) for place in touched}
    scattered = {name for name in replaced if merges.get(name, 0) >= merges_apart}
    stored = table.read(replaced - scattered)
    new_starts = _split(table.read(replaced).select(key).unionByName(batch.select(key)), key, starts, range_rows)
    names = F.from_json(F.lit(json.dumps([_name(first) for first in [None, *new_starts]])), "array<string>")
    added = {_name(first) for first in set(new_starts) - set(starts)}

    arriving = batch.select(F.col(key).alias("again"))
    again = stored.select(key).join(arriving, F.col(key).eqNullSafe(F.col("again")), "left_semi").toDF("again").persist()
    try:
        # Once counted, the ids have a known size, by which Spark decides whether to broadcast them.
        again.count()
        same = F.col(key).eqNullSafe(F.col("again"))
        contenders = stored.join(again, same, "left_semi").unionByName(table.read(scattered)).unionByName(batch)
        latest = latest_versions(contenders.repartitionByRange(key), key, version)
        rows = stored.join(again, same, "left_anti").unionByName(latest).withColumn(PART, F.get(names, range_of(key, new_starts)))
        new_notes = {
            "starts": new_starts,
            "merged": [*merged, fingerprint],
            "merges": merges | {name: 1 if name in scattered else merges.get(name, 0) + 1 for name in replaced | added},
        }
        return table.replace(rows, replaced | added, new_notes, in_place=True)
    finally:
        again.unpersist()
