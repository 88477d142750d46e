import random
import zlib
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from gatebook.llm import queries, sharding
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_sentence,
)


def compute_shard_loads(sizes, assignments):
    loads = Counter()
    for size, shard in zip(sizes, assignments):
        loads[shard] += size
    return loads


def assert_contiguous_positions(shard_positions):
    positions_by_shard = defaultdict(list)
    for shard, position in shard_positions:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalancing_evens_load_with_minimal_data_movement():
    rng = random.Random(0)
    sizes = [int(rng.expovariate(0.001)) for _ in range(4096)]
    initial_map = sharding.balance_slots(sizes, [10] * 4096, 10, 0.01)
    assert sharding.balance_slots(sizes, initial_map, 10, 0.01) == initial_map
    for num_shards in (8, 10, 11):
        updated_map = sharding.balance_slots(sizes, initial_map, num_shards, 0.01)
        assert sorted(compute_shard_loads(sizes, updated_map)) == list(
            range(num_shards)
        )
        assert (
            max(compute_shard_loads(sizes, updated_map).values())
            < 1.001 * sum(sizes) / num_shards
        )
        moved_bytes = sum(
            size
            for size, old, new in zip(sizes, initial_map, updated_map)
            if old != new
        )
        assert moved_bytes <= 1.01 * sum(sizes) * abs(num_shards - 10) / max(
            num_shards, 10
        )


def test_slot_map_versions_are_persisted_and_preserve_slot_count(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, random_sentence(20, n)) for n in range(500)]
    )
    map_dir = str(tmp_path)
    assert sharding.load_slot_map(spark, map_dir) is None
    first_map = sharding.rebalance_shards(docs_df, map_dir, 4, slots=2000)
    second_map = sharding.rebalance_shards(docs_df, map_dir, 5)
    assert (first_map.version, second_map.version, len(second_map.shard_of_slot)) == (
        1,
        2,
        2000,
    )
    assert sharding.load_slot_map(spark, map_dir, version=1) == first_map
    assert sharding.load_slot_map(spark, map_dir) == second_map
    with pytest.raises(ValueError, match="between 1 and 2000"):
        sharding.rebalance_shards(docs_df, map_dir, 0)


def test_duplicates_are_colocated_unless_group_is_oversized(spark, tmp_path):
    hot_text = random_sentence(20, "everywhere")
    docs_df = make_documents_df(
        spark,
        [
            (n, hot_text if n < 600 else random_sentence(20, n // 3))
            for n in range(1800)
        ],
    )
    assigned_rows = sharding.assign_shards(
        docs_df, sharding.rebalance_shards(docs_df, str(tmp_path), 10)
    ).collect()
    shards_by_text = defaultdict(set)
    for row in assigned_rows:
        shards_by_text[row.text].add(row.shard)
    assert len(shards_by_text.pop(hot_text)) == 10
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    loads = compute_shard_loads(
        [len(row.text) + 16 for row in assigned_rows],
        [row.shard for row in assigned_rows],
    )
    assert max(loads.values()) < 1.02 * min(loads.values())


def hash_slot(text, num_slots):
    return xxh64_intdigest((text or "").encode(), 42) % num_slots


def test_small_groups_sharing_slot_with_oversized_group_are_not_split(spark, tmp_path):
    hot_text = random_sentence(20, "everywhere")
    small_group_rows = [(n, random_sentence(20, n // 3)) for n in range(1200)]
    assert (
        sum(
            hash_slot(text, 64) == hash_slot(hot_text, 64)
            for _, text in small_group_rows
        )
        >= 6
    )
    docs_df = make_documents_df(
        spark, small_group_rows + [(n, hot_text) for n in range(1200, 1800)]
    )
    slot_map = sharding.rebalance_shards(docs_df, str(tmp_path), 10, slots=64)
    assigned_df = sharding.assign_shards(docs_df, slot_map).filter("doc_id < 1200")
    assert sort_rows(
        assigned_df.select("doc_id", "virtual_slot", "shard").collect()
    ) == sort_rows(
        (n, hash_slot(text, 64), slot_map.shard_of_slot[hash_slot(text, 64)])
        for n, text in small_group_rows
    )
    assert len(slot_map.oversized) == 1
    assert (
        sharding.rebalance_shards(
            make_documents_df(spark, small_group_rows), str(tmp_path), 10
        ).oversized
        == []
    )


def test_initial_map_assigns_largest_slots_first_to_least_loaded_shard(spark, tmp_path):
    rows = [(n, random_sentence(n % 40, n)) for n in range(400)] + [(400, None)]
    sizes = Counter()
    loads = [0] * 7
    expected_shards = {}
    for _, text in rows:
        sizes[hash_slot(text, 128)] += len((text or "").encode()) + 16
    for slot in sorted(sizes, key=lambda slot: (-sizes[slot], slot)):
        expected_shards[slot] = loads.index(min(loads))
        loads[expected_shards[slot]] += sizes[slot]
    docs_df = make_documents_df(spark, rows)
    assigned_df = sharding.assign_shards(
        docs_df, sharding.rebalance_shards(docs_df, str(tmp_path), 7, slots=128)
    )
    assert dict(assigned_df.select("doc_id", "shard").collect()) == {
        n: expected_shards[hash_slot(text, 128)] for n, text in rows
    }


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs_df = make_documents_df(spark, edge_case_rows())
    slot_map = sharding.rebalance_shards(docs_df, f"{tmp_path}/map", 3)
    stored_df = sharding.write_shards(docs_df, slot_map, f"{tmp_path}/shards")
    assert sort_rows(stored_df.select("doc_id", "text").collect()) == sort_rows(
        edge_case_rows()
    )

    manifest_rows = sharding.manifest(stored_df).collect()
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()
    ]
    assert sort_rows(
        (row.doc_id, row.size, row.text_crc32) for row in manifest_rows
    ) == sort_rows(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert_contiguous_positions((row.shard, row.position) for row in manifest_rows)


def test_slots_are_distributed_evenly_for_empty_table(spark, tmp_path):
    slot_map = sharding.rebalance_shards(make_documents_df(spark, []), str(tmp_path), 4)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 2048)


def test_sample_is_balanced_across_40_shards(spark, sample_dir):
    manifest_rows = queries.shard_manifest(spark, sample_dir).collect()
    loads = compute_shard_loads(
        [row.size for row in manifest_rows], [row.shard for row in manifest_rows]
    )
    assert len(manifest_rows) == queries.read_table(spark, sample_dir).count()
    assert sorted(loads) == list(range(40))
    assert max(loads.values()) < 1.01 * min(loads.values())
    assert_contiguous_positions((row.shard, row.slot) for row in manifest_rows)
