"""Stored tables made of parts, of which a write replaces only those it affects.

A part is a folder of Parquet files, e.g. one week of a report. Each write puts the parts it replaces into
a new folder and then commits a version: a small file that lists the folders of all parts. Readers take
the newest version, or an older one, so that they never see a half-finished write, and a table stays
readable as it stood before.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkpi.plans.storage import child_names, delete, file_ages, open_files, read_text, write_text

PART = "part"
# A reader that hasn't finished after a day is taken for dead.
LONGEST_READ = 24 * 3600


class PartTable:
    """The table of ``schema`` stored under ``store``."""

    def __init__(self, spark: SparkSession, store: str, schema: T.StructType) -> None:
        self.spark, self.store, self.schema = spark, store.rstrip("/"), schema
        self._written: set[str] = set()

    def versions(self) -> list[int]:
        """Numbers of all committed versions, ascending."""
        names = file_ages(self.spark, f"{self.store}/versions")
        return sorted(int(name[1:10]) for name in names if name.startswith("v") and name.endswith(".json"))

    def latest(self) -> int:
        """Number of the newest version; 0 before the first write."""
        return max(self.versions(), default=0)

    def _version_file(self, version: int) -> str:
        return f"versions/v{version:09d}.json"

    def _listing(self, version: int | None) -> dict:
        version = self.latest() if version is None else version
        if not version:
            return {"parts": {}, "notes": {}}
        return json.loads(read_text(self.spark, f"{self.store}/{self._version_file(version)}"))

    def parts(self, version: int | None = None) -> dict[str, str]:
        """Names of the parts and their folders."""
        return self._listing(version)["parts"]

    def notes(self, version: int | None = None) -> dict:
        """What the write of a version noted down."""
        return self._listing(version)["notes"]

    def read(self, names: Collection[str] | None = None, version: int | None = None) -> DataFrame:
        """The rows of some parts, or of all; parts that don't exist have none."""
        folders = [f"{self.store}/{folder}" for name, folder in self.parts(version).items() if names is None or name in names]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_versions(self, versions: dict, label: str) -> DataFrame:
        """The rows of several versions, each with its version's label in a first column, declared by ``label``.

        Parts that versions share are read once.
        """
        labels: dict[str, list] = {}
        for name, version in versions.items():
            for folder in self.parts(version).values():
                labels.setdefault(folder, []).append((name,))
        schema = T.StructType.fromDDL(label)
        column = schema.fieldNames()[0]
        if not labels:
            return self.spark.createDataFrame([], T.StructType([*schema.fields, *self.schema.fields]))
        folders = [f"{self.store}/{folder}" for folder in labels]
        # The write and the part, i.e. the last two folders above the file, tell parts apart.
        place = F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -3), "/", 2)
        rows = self.spark.read.schema(self.schema).parquet(*folders).select("*", F.url_decode(place).alias("_place"))
        pairs = [(unquote(folder.partition("/")[2]), *name) for folder, names in labels.items() for name in names]
        known = self.spark.createDataFrame(pairs, T.StructType([T.StructField("_place", T.StringType()), *schema.fields]))
        return rows.join(known, "_place").select(column, *self.schema.fieldNames())

    def replace(self, rows: DataFrame, names: Collection[str], notes: dict | None = None, in_place: bool = False) -> int:
        """Replace the parts ``names`` by ``rows``, which name their part in column ``part``; returns the new version.

        A part without rows disappears. Every part is written by one task, or, if ``in_place``, by all tasks
        that hold rows of it, so that no row moves.
        """
        folder = f"data/{uuid.uuid4().hex}"
        if names:
            rows = rows.select(*self.schema.fieldNames(), PART)
            with open_files(self.spark, 64) if in_place else nullcontext():
                (rows if in_place else rows.repartition(PART)).write.partitionBy(PART).parquet(f"{self.store}/{folder}")
        found = [name for name in child_names(self.spark, f"{self.store}/{folder}") if name.startswith(f"{PART}=")]
        new = {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in found}
        if not new.keys() <= set(names):
            raise ValueError(f"rows of other parts than those to replace: {sorted(new.keys() - set(names))[:5]}")
        version = self.latest() + 1
        kept = {name: path for name, path in self.parts(version - 1).items() if name not in names}
        listing = {"parts": kept | new, "notes": notes or {}}
        write_text(self.spark, f"{self.store}/{self._version_file(version)}", json.dumps(listing))
        self._written |= {*new.values(), self._version_file(version)}
        return version

    @contextmanager
    def reading(self) -> Iterator[DataFrame]:
        """The table's newest version, which no expiry deletes while the block runs."""
        while True:
            version = self.latest()
            lease = f"{self.store}/readers/v{version:09d}-{uuid.uuid4().hex}"
            write_text(self.spark, lease, "")
            if not version or version in self.versions():
                break
            delete(self.spark, lease)
        try:
            yield self.read(version=version)
        finally:
            delete(self.spark, lease)

    def expire(self, keep: int = 2) -> None:
        """Delete what this object wrote and only versions before the last ``keep`` use, unless someone reads them."""
        versions = self.versions()
        leases = file_ages(self.spark, f"{self.store}/readers")
        read = {int(name[1:10]) for name, age in leases.items() if age < LONGEST_READ and not name.endswith(".tmp")}
        old = [v for v in versions[:-keep] if v not in read and self._version_file(v) in self._written]
        used = {path for v in versions if v not in old for path in self.parts(v).values()}
        unused = {path for v in old for path in self.parts(v).values()} - used
        # Versions go first: a reader never finds one whose parts are missing.
        for path in [self._version_file(v) for v in old] + sorted(unused & self._written):
            delete(self.spark, f"{self.store}/{path}")
            self._written.discard(path)


def week_part(column: str = "yearweek"):
    """The part of a week; rows without one have a part of their own."""
    return F.concat(F.lit("week-"), F.coalesce(column, F.lit("none")))
