"""Folder and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Matches data files, committer metadata files and their checksums.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_)")


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark has committed a write to this folder."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def get_size_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def get_fingerprint(spark: SparkSession, location: str) -> tuple[int, ...]:
    """Return a fingerprint that changes on overwrite or append, or `()` if the path is missing.

    It consists of the size, file count and modification time (0 if unknown). Object stores have no
    folder timestamps, so a table's modification time is read from its success marker.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ()
    summary = file_system.getContentSummary(path)
    _, marker = _resolve_hadoop_path(spark, f"{location}/{SUCCESS_MARKER}")
    mtime_path = next(filter(file_system.isFile, (path, marker)), None)
    mtime = (
        0
        if mtime_path is None
        else file_system.getFileStatus(mtime_path).getModificationTime()
    )
    return summary.getLength(), summary.getFileCount(), mtime


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file. Spark's readers skip it if its name starts with an underscore."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def check_overwritable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if overwriting `path` would delete anything but Spark output."""
    unexpected = [
        name
        for name in list_folder(spark, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output; it holds {unexpected[:3]}"
        )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
