"""Exact row numbers, ranks and running totals without moving a whole table or group to one task.

A standard window function processes each window partition in a single task. These operators
instead range-partition on the sort order, compute within each partition, and add an offset for
the preceding partitions. Range boundaries are sampled and may change on recomputation, so the
partitioned data is checkpointed.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook import scratch

Order = Sequence[Column | str]


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    size: int


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, *, for_join: bool = False
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``.

    Spark applies this limit in each map task before the shuffle, so even a heavily duplicated key
    shuffles only one row per task. Sorting on a key hash is about a third cheaper than sorting on
    IDs with a long common prefix. ``for_join`` skips that optimization and leaves the output
    partitioned and sorted for a downstream join on ``keys``.
    """
    window = Window.partitionBy(*(keys if for_join else ["_key_hash", *keys])).orderBy(
        *order
    )
    return (
        rows.withColumn("_key_hash", F.xxhash64(*keys))
        .withColumn("_version", F.row_number().over(window))
        .filter(F.col("_version") == 1)
        .drop("_key_hash", "_version")
    )


def _place(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition, sort and checkpoint the rows.

    Adds the partition ID ``_range`` and a row ID ``_serial`` that is consecutive per partition.
    """
    return scratch.checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def _lookup_by_range(by_partition: Mapping[int, int]) -> Column:
    """Look up the value for each row's partition ID (``_range``)."""
    values = [
        by_partition.get(index, 0) for index in range(1 + max(by_partition, default=0))
    ]
    return F.from_json(F.lit(str(values)), "array<bigint>")[F.col("_range")]


def add_row_numbers(
    rows: DataFrame, order: Order, name: str = "position"
) -> NumberedRows:
    """Add consecutive row numbers starting at 1. End ``order`` with a key to break ties."""
    partitioned = _place(rows, order)
    stats = partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()

    offsets, total_rows = {}, 0
    for partition_id, first_id, count in sorted(stats):
        offsets[partition_id] = total_rows + 1 - first_id
        total_rows += count
    numbered = partitioned.withColumn(
        name, F.col("_serial") + _lookup_by_range(offsets)
    )
    return NumberedRows(numbered.drop("_range", "_serial"), total_rows)


def rank_descending(
    rows: DataFrame, value: Column, keys: Sequence[str], name: str
) -> DataFrame:
    """Rank rows by descending ``value``, nulls last, with gaps after ties as in SQL ``RANK``.

    ``keys`` spread a skewed value across partitions. Only a partition's minimum and maximum values
    can also occur in another, so only those are collected to the driver and no join is needed.
    """
    partitioned = _place(
        rows.withColumn("_value", value), [F.desc_nulls_last("_value"), *keys]
    )
    bounds = F.max("_value"), F.min(F.struct("_value", "_serial"))
    stats = (
        partitioned.groupBy("_range")
        .agg(F.min("_serial"), F.count("*"), *bounds)
        .collect()
    )

    first_ids = {}
    first_ranks = {}
    offsets = {}
    rank_by_value = {}
    total_rows = 0
    for partition_id, first_id, count, max_value, (min_value, min_value_id) in sorted(
        stats
    ):
        first_ids[partition_id], offsets[partition_id] = (
            first_id,
            total_rows + 1 - first_id,
        )
        first_ranks[partition_id] = rank_by_value.setdefault(
            _to_dict_key(max_value), total_rows + 1
        )
        rank_by_value.setdefault(
            _to_dict_key(min_value), min_value_id + offsets[partition_id]
        )
        total_rows += count

    tie_window = Window.partitionBy("_range", "_value")
    first_tie_id = F.col("_leader")
    rank = F.when(
        first_tie_id == _lookup_by_range(first_ids), _lookup_by_range(first_ranks)
    )
    return (
        partitioned.withColumn("_leader", F.min("_serial").over(tie_window))
        .withColumn(
            name, rank.otherwise(first_tie_id + _lookup_by_range(offsets)).cast("int")
        )
        .drop("_value", "_range", "_serial", "_leader")
    )


def _to_dict_key(value: Hashable) -> Hashable:
    """Normalize NaNs to one object: Spark treats them as equal, but dicts match NaN by identity."""
    return math.nan if isinstance(value, float) and math.isnan(value) else value


def running_total(
    rows: DataFrame, group: Sequence[str], order: Order, amount: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of a non-null ``amount`` per group, including the current row."""
    partitioned = scratch.checkpoint(
        rows.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    join_key = F.struct("_range", *group)

    offset_window = Window.partitionBy(*group).orderBy("_range")
    offsets = (
        partitioned.groupBy("_range", *group)
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            join_key.alias("_piece"),
            F.sum("_subtotal")
            .over(offset_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
        .dropna(subset="_carried")
    )

    window = Window.partitionBy("_range", *group).orderBy(*order)
    local_sum = F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Safe to broadcast: only a partition's first group can start in an earlier partition, so there
    # is at most one offset row per partition.
    return (
        partitioned.withColumn(name, local_sum)
        .join(F.broadcast(offsets), join_key == F.col("_piece"), "left")
        .withColumn(name, F.col(name) + F.zeroifnull("_carried"))
        .drop("_range", "_piece", "_carried")
    )
