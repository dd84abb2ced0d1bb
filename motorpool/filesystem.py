"""Small-file I/O through the Hadoop FileSystem API, for any storage that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(text: str) -> str:
    """Escape glob characters so that Spark's readers treat a path or file name literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries of ``folder`` that match a glob pattern; 0 if the folder does not exist."""
    fs, glob = locate(spark, f"{escape_glob(folder)}/{pattern}")
    return len(fs.globStatus(glob) or [])


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file names in ``folder`` (non-recursive)."""
    fs, hadoop_path = locate(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    return sorted(status.getPath().getName() for status in statuses if status.isFile())


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, which replaces ``path`` once the block succeeds.

    Any existing data is backed up as ``<path>.replaced-<time>``.
    """
    fs, target = locate(spark, path)
    staging_path = target.suffix(f".draft-{uuid.uuid4().hex}")
    yield staging_path.toString()
    backup_path = target.suffix(f".replaced-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")
    target_available = not fs.exists(target) or fs.rename(target, backup_path)
    if not (target_available and fs.rename(staging_path, target)):
        raise OSError(f"cannot put {staging_path} in the place of {path}")


def move_folder(spark: SparkSession, folder: str, path: str) -> None:
    """Move a folder within the same file system. Never overwrites."""
    fs, source = locate(spark, folder)
    _, target = locate(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot move {folder} to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Never overwrites."""
    fs, target = locate(spark, path)
    _, staging_path = locate(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(staging_path, target):
        raise FileExistsError(f"{path} was written by someone else")
