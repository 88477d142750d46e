"""Intermediate results, kept on shared storage so that they survive the loss of an executor."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from posixpath import normpath
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession

from gatebook.sources import storage
from gatebook.sources.buckets import BucketSpec

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_owned_dirs: set[str] = set()
_open_scopes: ContextVar[tuple[set[str], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def get_root_dir(spark: SparkSession) -> str:
    """Return this application's own folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster the setting is
    required, because a folder on one machine is neither visible to the others nor durable.
    """
    sc = spark.sparkContext
    with _lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and normpath(urlparse(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="gatebook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory and register it for cleanup."""
    path = f"{get_root_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    for tracked_dirs in (_owned_dirs, *_open_scopes.get()):
        tracked_dirs.add(path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage, preserving partitions and row order."""
    get_root_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_staged(rows: DataFrame, codec: str | None = None) -> str:
    path = new_temp_path(rows.sparkSession, "staged")
    rows.write.parquet(path, compression=codec)
    return path


def _remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch directory created by this process. Raise KeyError for any other path."""
    _owned_dirs.remove(path)
    filesystem, hadoop_path = storage.resolve_path(spark, path)
    filesystem.delete(hadoop_path, True)


def stage(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table, by default with the session's codec.

    Prefer this to :func:`checkpoint` for a large table that several steps read in part: they
    benefit from column pruning, and joins are planned using its actual size.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        _write_staged(rows, codec)
    )


class StagedSplit(NamedTuple):
    """Staged rows split by a condition: matching (``met``), ``others``, and all (``together``)."""

    met: DataFrame
    others: DataFrame
    together: DataFrame


def stage_split(
    rows: DataFrame, condition: Column, shuffle_key: str | None = None
) -> StagedSplit:
    """Stage matching and non-matching rows as two tables in a single pass.

    If the rows were just shuffled on ``shuffle_key``, each partition is stored as a bucket, so
    the combined rows can be joined or grouped on that key without another shuffle.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "staged")
    flagged_df = rows.withColumn("met", condition.eqNullSafe(True))
    bucket_spec = shuffle_key and BucketSpec.like_a_shuffle(spark, shuffle_key)
    if bucket_spec:
        bucket_spec.append(flagged_df, path, partition="met")
    else:
        flagged_df.write.partitionBy("met").parquet(path)

    def read_partition(name: str) -> DataFrame:
        storage.ensure_dir(spark, f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    matched_df = read_partition("met=true")
    unmatched_df = read_partition("met=false")
    combined_df = (
        bucket_spec.read(spark, path, rows.schema)
        if bucket_spec
        else matched_df.union(unmatched_df)
    )
    return StagedSplit(matched_df, unmatched_df, combined_df)


@contextmanager
def staged(rows: DataFrame, codec: str | None = None) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the table on exit so long-running jobs don't leak files."""
    path = _write_staged(rows, codec)
    try:
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        _remove_owned_dir(rows.sparkSession, path)


class CheckpointChain:
    """A sequence of staged tables, each replacing the previous one, as in an iterative job."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` like :func:`stage`, then delete the previous table in the chain."""
        previous_path, self._folder = self._folder, _write_staged(rows)
        if previous_path:
            _remove_owned_dir(rows.sparkSession, previous_path)
        return rows.sparkSession.read.schema(rows.schema).parquet(self._folder)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block."""
    created_dirs: set[str] = set()
    token = _open_scopes.set((*_open_scopes.get(), created_dirs))
    try:
        yield
    finally:
        _open_scopes.reset(token)
        for path in created_dirs & _owned_dirs:
            _remove_owned_dir(spark, path)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger a driver GC so that Spark deletes the shuffle files of finished steps.

    Spark only deletes them once their references are collected, which can otherwise take 30 minutes.
    """
    spark._jvm.System.gc()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within a block, have Spark delete each action's shuffle files as soon as the action ends.

    Use this when every step is staged, so that each needs disk space only for its own shuffles.
    """
    previous_value = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, True)
    try:
        yield
    finally:
        # When blocks overlap, only the one that enabled the setting restores it.
        if previous_value != "true":
            spark.conf.set(CLEANUP_SETTING, previous_value)


def release(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating any DataFrames that read them."""
    for path in list(_owned_dirs):
        _remove_owned_dir(spark, path)
