"""Sharding with fixed virtual slots and a versioned slot-to-shard map.

Records are hashed to slots by text, so duplicates are co-located. Byte sizes are aggregated per
slot, and the map assigns whole slots to shards. Rebalancing updates the map and moves few slots.
Only slot-level aggregates are collected to the driver.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm.columns import text_or_empty, unique_column_name
from gatebook.operators.ranking import add_row_numbers
from gatebook.sources import storage
from gatebook.sources.editions import VersionedDirectory

RECORD_OVERHEAD_BYTES = 16
SLOT_MAP_FILE = "slot_map.json"


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards.

    ``oversized`` holds the hashes of texts with too many duplicates to fit in one shard. Only
    these are salted with ``doc_id``, which spreads them across all slots.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    oversized: list[int]


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus a fixed overhead."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version, by default the latest; return ``None`` if none has been saved."""
    versioned_dir = VersionedDirectory(spark, map_dir)
    path = (
        versioned_dir.latest() if version is None else versioned_dir.complete()[version]
    )
    return path and SlotMap(
        **json.loads(storage.read_text(spark, f"{path}/{SLOT_MAP_FILE}"))
    )


def rebalance_shards(
    docs: DataFrame,
    map_dir: str,
    num_shards: int,
    *,
    slots: int = 8192,
    tolerance: float = 0.01,
) -> SlotMap:
    """Save and return the next version of the slot map in ``map_dir``, balanced for ``docs``.

    ``slots`` applies to the first version and is fixed afterwards. Later versions reassign the
    slots of removed shards and, if any shard deviates from the mean size by more than
    ``tolerance``, the excess slots of overloaded shards. Ties go to the lower slot and shard.
    Empty input yields a map with evenly distributed slots.
    """
    spark = docs.sparkSession
    previous_map = load_slot_map(spark, map_dir) or SlotMap(
        0, 0, [num_shards] * slots, []
    )
    slots = len(previous_map.shard_of_slot)
    if not 0 < num_shards <= slots:
        raise ValueError(f"Expected between 1 and {slots} shards, got {num_shards}")

    sizes_df = docs.select(
        "doc_id", _text_hash().alias("text_hash"), record_size().alias("size")
    )
    with scratch.staged(sizes_df) as records_df:
        slot_sizes = _slot_sizes(records_df, slots, [])
        if oversized_hashes := _find_oversized_hashes(
            records_df, slot_sizes, num_shards
        ):
            slot_sizes = _slot_sizes(records_df, slots, oversized_hashes)

    versioned_dir = VersionedDirectory(spark, map_dir)
    assignment = balance_slots(
        slot_sizes, previous_map.shard_of_slot, num_shards, tolerance
    )
    slot_map = SlotMap(
        versioned_dir.next_number(), num_shards, assignment, oversized_hashes
    )
    with versioned_dir.draft(slot_map.version) as path:
        storage.write_text(
            spark, f"{path}/{SLOT_MAP_FILE}", json.dumps(asdict(slot_map))
        )
    return slot_map


def balance_slots(
    slot_sizes: list[int],
    current_assignment: list[int],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Return an updated slot-to-shard assignment that roughly equalizes bytes per shard."""
    target_size = sum(slot_sizes) / num_shards
    loads = [0] * num_shards
    slot_counts = [0] * num_shards
    for size, shard in zip(slot_sizes, current_assignment):
        if shard < num_shards:
            loads[shard] += size
            slot_counts[shard] += 1
    is_unbalanced = any(
        abs(load - target_size) > tolerance * target_size for load in loads
    )

    slots_to_move = []
    for slot in sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]):
        shard, size = current_assignment[slot], slot_sizes[slot]
        if shard >= num_shards:
            slots_to_move.append(slot)
        elif is_unbalanced and 0 < size <= loads[shard] - target_size:
            slots_to_move.append(slot)
            loads[shard] -= size
            slot_counts[shard] -= 1

    assignment = list(current_assignment)
    load_heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(load_heap)
    for slot in slots_to_move:
        if slot_sizes[slot]:
            load, shard = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_sizes[slot], shard))
        else:
            # Balance empty slots by count so that future records are distributed evenly.
            shard = slot_counts.index(min(slot_counts))
        assignment[slot] = shard
        slot_counts[shard] += 1
    return assignment


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle.

    Null text is treated as empty, and duplicate rows map to the same slot. Texts are never split,
    so one that exceeds the target shard size enlarges its shard accordingly. A null id is treated
    like any other id, and existing columns with either name are overwritten.
    """
    slot = _virtual_slot(_text_hash(), len(slot_map.shard_of_slot), slot_map.oversized)
    shard = F.from_json(F.lit(json.dumps(slot_map.shard_of_slot)), "array<int>")[slot]
    return docs.withColumns({"virtual_slot": slot, "shard": shard})


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> DataFrame:
    """Write the records to a new Parquet dataset partitioned by shard, and read it back.

    Rows are range-partitioned by slot and id, so one shard can span many tasks. Rows with the
    same slot and id are split by their source partition id.
    """
    sharded_df = assign_shards(docs, slot_map)
    sort_cols = ["shard", "virtual_slot", "doc_id"]
    source_col = unique_column_name(sharded_df, "source")
    partitioned_df = sharded_df.withColumn(
        source_col, F.spark_partition_id()
    ).repartitionByRange(*sort_cols, source_col)
    partitioned_df.drop(source_col).sortWithinPartitions(*sort_cols).write.partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def manifest(sharded_df: DataFrame) -> DataFrame:
    """Return each record's id, ``size``, ``text_crc32``, slot, shard and ``position`` in the shard.

    Positions are zero-based and consecutive, ordered by slot and id.
    """
    records_df = scratch.stage(
        sharded_df.select(
            "doc_id",
            record_size().alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
            "virtual_slot",
            "shard",
        )
    )
    sort_cols = ["shard", "virtual_slot", "doc_id", "text_crc32", "size", "source"]
    with_source_df = records_df.withColumn("source", F.spark_partition_id())
    numbered_df = add_row_numbers(with_source_df, sort_cols, "position").rows.drop(
        "source"
    )
    # Safe to broadcast: the number of shards is bounded by the number of slots.
    shard_offsets_df = F.broadcast(
        numbered_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    position_in_shard = F.col("position") - F.col("first")
    return (
        numbered_df.join(shard_offsets_df, "shard")
        .withColumn("position", position_in_shard)
        .drop("first")
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _virtual_slot(text_hash: Column, slots: int, oversized_hashes: list[int]) -> Column:
    salted_hash = F.xxhash64(F.col("doc_id").cast("long"), text_hash)
    slot_hash = F.when(text_hash.isin(oversized_hashes), salted_hash).otherwise(
        text_hash
    )
    return F.pmod(slot_hash, F.lit(slots)).cast("int")


def _slot_sizes(
    records_df: DataFrame, slots: int, oversized_hashes: list[int]
) -> list[int]:
    size_by_slot = dict(
        records_df.groupBy(_virtual_slot(F.col("text_hash"), slots, oversized_hashes))
        .sum("size")
        .collect()
    )
    return [size_by_slot.get(slot, 0) for slot in range(slots)]


def _find_oversized_hashes(
    records_df: DataFrame, slot_sizes: list[int], num_shards: int
) -> list[int]:
    """Return the hashes (fewer than ``num_shards``) whose duplicates exceed the mean shard size."""
    target_size = sum(slot_sizes) / num_shards
    oversized_slots = [
        slot for slot, size in enumerate(slot_sizes) if size > target_size
    ]
    groups_df = (
        records_df.filter(
            _virtual_slot(F.col("text_hash"), len(slot_sizes), []).isin(oversized_slots)
        )
        .groupBy("text_hash")
        .agg(((F.sum("size") > target_size) & (F.count("*") > 1)).alias("oversized"))
    )
    return sorted(row.text_hash for row in groups_df.filter("oversized").collect())
