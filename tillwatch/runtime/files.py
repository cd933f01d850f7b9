"""Helpers for paths and small text files on any Hadoop file system configured in Spark."""

from __future__ import annotations

from datetime import datetime, timedelta
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and independent of the working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return the modification time of a file or directory, in UTC."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    epoch_millis = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
