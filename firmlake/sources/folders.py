"""Folder utilities built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, which resolves the same way on every node."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted child names that match a glob. Intended for snapshots and markers, not data files."""
    filesystem, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in filesystem.globStatus(path) or ()
    )


def create(spark: SparkSession, folder: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create a marker file. It is empty, so it can never be partially written."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.create(path).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, location)
    with closing(filesystem.create(path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = _resolve_hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def create_temp_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that Hadoop deletes on application exit. Raise if it already exists."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if filesystem.exists(path):
        raise FileExistsError(folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(filesystem.makeQualified(path))
    return filesystem.makeQualified(path).toString()


def delete_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by :func:`create_temp_folder` before exit. No-op for any other folder."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if filesystem.cancelDeleteOnExit(path):
        filesystem.delete(path, True)


def new_result_folder(location: str) -> str:
    """Return a unique folder path under ``location``, so new results never overwrite earlier ones."""
    return f"{location.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
