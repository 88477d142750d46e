"""A copy-on-write Parquet table that applies upserts by rewriting the affected partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gatebook import scratch
from gatebook.operators.joins import lookup, prefilter_by_bitmap, union_by_name
from gatebook.operators.ranking import keep_first_per_key
from gatebook.operators.sieves import BitmapFilter
from gatebook.sources import schemas, storage
from gatebook.sources.editions import VersionedDirectory

# Takes a key's stored row and its update, both as structs, and returns the row to store.
ConflictResolver = Callable[[Column, Column], Column]

COMMITS_DIR = "commits"
ROWS = "rows"
PREVIOUS = "previous"


@dataclass(frozen=True)
class Partitioning:
    """A scheme that partitions keys into hash ``buckets`` or by their first ``prefix`` characters.

    Hashing works for any key, but a large batch touches every bucket. A prefix suits increasing
    IDs, where a batch touches only the latest ranges. The scheme is fixed for the life of a table.
    """

    buckets: int = 16
    prefix: int | None = None

    @property
    def column(self) -> str:
        """The name of the partition column."""
        return (
            f"prefix_of_{self.prefix}" if self.prefix else f"bucket_of_{self.buckets}"
        )

    def of(self, key: str) -> Column:
        """Return a key's partition value as a string that is safe to use in a directory name."""
        key_string = F.col(key).cast("string")
        if self.prefix:
            return F.concat(F.lit("x"), F.hex(F.left(key_string, F.lit(self.prefix))))
        return F.pmod(F.xxhash64(key_string), F.lit(self.buckets)).cast("string")


def take_update(stored: Column, update: Column) -> Column:
    """Resolve a conflict by replacing the stored row with the update."""
    return update


def get_current_partition_paths(
    spark: SparkSession, table_path: str, as_of: float = math.inf
) -> list[str]:
    """Return each partition's path from the latest complete commit to write it, up to ``as_of``."""
    commits = VersionedDirectory(spark, f"{table_path}/{COMMITS_DIR}").complete()
    commit_numbers = {
        f"commit={basename(path)}": number
        for number, path in commits.items()
        if number <= as_of
    }
    partition_versions = [
        (commit_numbers[commit], path)
        for path in storage.find(spark, f"{table_path}/{ROWS}", "commit=*/*=*")
        if (commit := basename(dirname(path))) in commit_numbers
    ]
    return list(
        {basename(path): path for _, path in sorted(partition_versions)}.values()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per non-null key, updated through numbered commits.

    The table is partitioned by its first key column. A commit writes new versions of the affected
    partitions alongside the old ones and publishes them atomically. It is always computed from
    earlier commits, so retrying a commit after a failure is idempotent.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    partitioning: Partitioning = Partitioning()

    def _rows(self, as_of: float, partitions: Iterable[str] | None = None) -> DataFrame:
        partition_col = self.partitioning.column
        paths = get_current_partition_paths(self.spark, self.folder, as_of)
        if unexpected_cols := {basename(path).partition("=")[0] for path in paths} - {
            partition_col
        }:
            raise ValueError(
                f"{self.folder} is partitioned by {unexpected_cols.pop()}, not by {partition_col}"
            )
        schema = StructType(
            [*self.schema, *schemas.columns(**{partition_col: schemas.TEXT})]
        )
        source = self.spark.read.schema(schema)
        source = (
            source.option("basePath", f"{self.folder}/{ROWS}") if paths else source
        ).parquet(*paths)
        if partitions is not None:
            source = source.filter(F.col(partition_col).isin(*partitions))
        return source.select(*self.schema.names)

    def _partitions_of(self, df: DataFrame) -> list[str]:
        partitions_df = df.select(self.partitioning.of(self.keys[0])).distinct()
        return [partition for (partition,) in partitions_df.collect()]

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as of a commit or filtered to the leading keys in ``among``."""
        as_of = math.inf if as_of is None else as_of
        if among is None:
            return self._rows(as_of)
        return lookup(
            self._rows(as_of, self._partitions_of(among)), among, among.columns, "semi"
        )

    def read_around(self, among: DataFrame, as_of: int) -> DataFrame:
        """Read rows whose first key is in ``among`` without a shuffle, allowing false positives."""
        return prefilter_by_bitmap(
            self._rows(as_of, self._partitions_of(among)), among, self.keys[0]
        )

    def _packed(self, df: DataFrame, struct_name: str) -> DataFrame:
        """Select the key columns and the full row as a struct."""
        return df.select(*self.keys, F.struct(*self.schema.names).alias(struct_name))

    def merge(
        self,
        updates_df: DataFrame,
        resolve_conflict: ConflictResolver = take_update,
        commit: int | None = None,
        first_by: Column | None = None,
    ) -> DataFrame:
        """Upsert rows, inserting new keys and applying ``resolve_conflict`` to existing ones.

        ``updates_df`` must have unique keys unless ``first_by`` is given to deduplicate it (lowest
        value wins, nulls last). Only rows with duplicate or existing keys are shuffled for the join.

        Returns the changed rows, each with its ``previous`` row as a struct (null for inserts).
        Streaming jobs pass their batch ID as ``commit``; it defaults to the next commit number.
        """
        commits = VersionedDirectory(self.spark, f"{self.folder}/{COMMITS_DIR}")
        commit = commits.next_number() if commit is None else commit
        update = F.col("update")
        previous = F.col(PREVIOUS)
        merged = F.when(previous.isNull(), update).otherwise(
            resolve_conflict(previous, update)
        )
        changes_schema = StructType([*self.schema, StructField(PREVIOUS, self.schema)])
        cast_cols = [
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in self.schema
        ]
        order_cols = [] if first_by is None else [first_by.alias("_order")]

        with scratch.scope(self.spark), commits.draft(commit) as path:
            batch_df = scratch.stage(
                updates_df.select(*cast_cols, *order_cols), storage.CODEC
            )
            stored_df = self._rows(commit - 1, self._partitions_of(batch_df))
            duplicate_filter = BitmapFilter.of_repeats(self.keys, batch_df, stored_df)
            conflict_candidates_df = duplicate_filter.caught(batch_df)
            if order_cols:
                conflict_candidates_df = keep_first_per_key(
                    conflict_candidates_df,
                    self.keys,
                    [F.asc_nulls_last("_order")],
                    for_join=True,
                )
            resolved_df = (
                self._packed(conflict_candidates_df, "update")
                .join(
                    self._packed(duplicate_filter.caught(stored_df), PREVIOUS),
                    [*self.keys],
                    "left",
                )
                .withColumn("merged", merged)
                .filter(~F.col("merged").eqNullSafe(previous))
                .select("merged.*", PREVIOUS)
            )
            inserts_df = duplicate_filter.passed(batch_df).select(*self.schema.names)
            union_by_name([resolved_df, inserts_df]).write.parquet(
                f"{path}/changes", compression=storage.CODEC
            )
            changes_df = self.spark.read.schema(changes_schema).parquet(
                f"{path}/changes"
            )
            self._rewrite(changes_df, duplicate_filter, commit, basename(path))
        return changes_df

    def _rewrite(
        self,
        changes_df: DataFrame,
        duplicate_filter: BitmapFilter,
        commit: int,
        commit_name: str,
    ) -> None:
        """Rewrite the partitions that contain changed rows into the commit's directory.

        Rows that cannot match an update are already partitioned and are copied without a shuffle.
        """
        partition_col = self.partitioning.column
        partition_expr = self.partitioning.of(self.keys[0])
        stored_df = self._rows(commit - 1, self._partitions_of(changes_df))
        (
            duplicate_filter.caught(stored_df)
            .join(changes_df.filter(F.isnotnull(PREVIOUS)), [*self.keys], "left_anti")
            .unionByName(changes_df.drop(PREVIOUS))
            .withColumn(partition_col, partition_expr)
            .hint("rebalance", partition_col)
            .unionByName(
                duplicate_filter.passed(stored_df).withColumn(
                    partition_col, partition_expr
                )
            )
            .write.partitionBy(partition_col)
            .parquet(
                f"{self.folder}/{ROWS}/commit={commit_name}", compression=storage.CODEC
            )
        )
