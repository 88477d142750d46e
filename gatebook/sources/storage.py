"""Helpers for directories and small text files, using Spark's Hadoop FileSystem clients."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Parquet codec for large tables. It compresses IDs much better than Spark's default.
CODEC = "zstd"


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a local path or URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in a directory that match a glob pattern."""
    escaped_folder = re.sub(r"[][{}*?]", r"\\\g<0>", folder)
    filesystem, path = resolve_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a file rather than a directory."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.getFileStatus(path).isFile()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves to the same location in any process."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def ensure_dir(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    filesystem, path = resolve_path(spark, location)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within its file system. The target must not already exist."""
    filesystem, path = resolve_path(spark, source)
    if exists(spark, target):
        raise FileExistsError(f"{target} is in the way")
    if not filesystem.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
