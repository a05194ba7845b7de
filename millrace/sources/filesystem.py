"""Folder operations on any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession

_temporary_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern. Intended for a few job folders, not for listing data files."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Return the folders matching ``pattern`` that contain a ``_SUCCESS`` marker from a committed Spark write."""
    return [
        path.removesuffix("/_SUCCESS") for path in glob(spark, f"{pattern}/_SUCCESS")
    ]


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is removed when the application ends. A folder that already exists is not adopted."""
    if path in _temporary_folders:
        return
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _temporary_folders.add(path)


def remove_temporary(spark: SparkSession, path: str) -> None:
    """Delete ``path`` only if this run created its parent folder with :func:`make_temporary_folder`."""
    if path.rpartition("/")[0] in _temporary_folders:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
