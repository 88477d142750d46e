"""Find stored outputs that are no longer referenced. Deleting them is left to the caller."""

from __future__ import annotations

from posixpath import basename, dirname

from pyspark.sql import SparkSession

from gatebook.sources import storage
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.keyed_table import COMMITS_DIR, ROWS, get_current_partition_paths


def _find_obsolete_paths(versioned_dir: VersionedDirectory) -> list[str]:
    versions = sorted(versioned_dir.complete())
    if basename(versioned_dir.folder) != COMMITS_DIR:
        return versioned_dir.before(max(versions, default=0))

    # A keyed table's latest commit may be replayed from the previous commit, so retain both.
    spark = versioned_dir.spark
    table_dir = dirname(versioned_dir.folder)
    restart_version = min(versions[-2:], default=0)
    referenced_paths = set(
        get_current_partition_paths(spark, table_dir, restart_version)
    )
    obsolete_paths = []
    for commit_path in versioned_dir.before(restart_version):
        partition_paths = storage.find(
            spark, f"{table_dir}/{ROWS}/commit={basename(commit_path)}", "*=*"
        )
        obsolete_paths += [
            path for path in partition_paths if path not in referenced_paths
        ]
        obsolete_paths += (
            [] if referenced_paths.intersection(partition_paths) else [commit_path]
        )
    return obsolete_paths


def find_superseded_paths(spark: SparkSession, output_dir: str) -> list[str]:
    """List superseded versions and partitions, and abandoned staging directories, under ``output_dir``."""
    parent_dirs = set(
        map(dirname, storage.find(spark, output_dir, "{,*/,*/*/}edition-*"))
    )
    return [
        path
        for parent_dir in sorted(parent_dirs)
        for path in _find_obsolete_paths(VersionedDirectory(spark, parent_dir))
    ]
