"""Locations for stored tables and small file-system checks.

Jobs that keep state between runs (snapshots, current-state tables, incremental reports,
stream outputs) need a folder every executor can reach. By default that is a fresh
sub-folder of the session's ``spark.checkpoint.dir``, which a cluster points at shared
storage; callers may pass their own path instead. File checks go through the Hadoop
file system of the path, so they work the same on local disk, HDFS or object stores.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    """The session names no spark.checkpoint.dir to keep stored tables in."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder on shared storage, or pass a path explicitly"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/netkpi/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a table was completely written at ``path`` (its job left a _SUCCESS marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly under ``path`` (empty when it does not exist)."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]


VERSION_PREFIX = "v"


def version_numbers(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the ``v<NNNNNNNNN>`` version folders under ``store``, ascending."""
    found = []
    for name in child_names(spark, store):
        digits = name[len(VERSION_PREFIX):]
        if name.startswith(VERSION_PREFIX) and digits.isdigit():
            found.append(int(digits))
    return sorted(found)


def version_path(store: str, number: int) -> str:
    """Folder of version ``number`` under ``store``."""
    return f"{store.rstrip('/')}/{VERSION_PREFIX}{number:09d}"


def latest_committed_version(spark: SparkSession, store: str) -> str | None:
    """Folder of the newest completely written version under ``store``, or None."""
    for number in reversed(version_numbers(spark, store)):
        path = version_path(store, number)
        if committed(spark, path):
            return path
    return None


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (names starting with _ are ignored by readers)."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.create(hadoop_path, True).close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, hadoop_path = _fs_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file, which appears under its name only once it is complete."""
    fs, target = _fs_path(spark, path)
    _, unfinished = _fs_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(unfinished)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(unfinished, target):
        fs.delete(unfinished, False)
        raise FileExistsError(path)


def file_ages(spark: SparkSession, path: str) -> dict[str, float]:
    """Names of the files directly under ``path`` with their ages in seconds."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    files = [status for status in fs.listStatus(hadoop_path) if status.isFile()]
    return {status.getPath().getName(): time.time() - status.getModificationTime() / 1000 for status in files}


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made itself."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """While the block runs, a task that writes partitions keeps up to ``most`` files open instead of sorting its rows."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)
