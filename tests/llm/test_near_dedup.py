import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gatebook.llm import near_dedup, pigeonhole, queries
from gatebook.llm.bit_slices import find_close_pairs
from gatebook.llm.components import connected_components
from gatebook.llm.near_dedup import SimHashConfig, drop_near_duplicates, find_groups
from tests.llm.corpus import (
    make_documents_df,
    find_connected_components,
    sort_rows,
    lower,
    edge_case_rows,
    random_sentence,
    split_on_whitespace,
    words,
)


def simhash(text):
    tokens = split_on_whitespace(lower(text))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(x).encode(), 42) for x in shingles], np.uint64
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def reference_near_dedup(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = find_connected_components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 4
    )
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in rows_with_id if other in groups[value]), default=None
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 4, 7, 8, 20])
def test_find_close_pairs_matches_brute_force(radius):
    rng = random.Random(radius)
    values = [0, 2**64 - 1]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2))
        )
        values.append(rng.choice(values) ^ flip_mask)
    starts, ends = zip(
        *(sorted(rng.choices(range(len(values) + 1), k=2)) for _ in values)
    )
    batches = find_close_pairs(
        np.array(values, np.uint64), np.array(starts), np.array(ends), radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, value in enumerate(values)
        for j in range(starts[i], ends[i])
        if (value ^ values[j]).bit_count() <= radius
    ]


def test_at_least_one_mask_excludes_all_bit_flips_within_radius():
    rng = random.Random(0)
    for radius, num_blocks in [(0, 1), (3, 5), (4, 6), (4, 8)]:
        for _ in range(200):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
            assert any(
                mask & flip_mask == 0 for mask in pigeonhole.masks(radius, num_blocks)
            )
    with pytest.raises(ValueError, match="radius < blocks"):
        pigeonhole.masks(4, 4)


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_expected_key_collisions_stay_bounded_as_corpus_grows(radius):
    sizes = [0, *(10**power for power in range(13))]
    block_counts = [
        pigeonhole.choose_num_blocks(size, radius, entry_cost=32) for size in sizes
    ]
    assert block_counts == sorted(block_counts)
    assert block_counts[0] == radius + 2
    for size, num_blocks in zip(sizes, block_counts):
        key_bits = [
            (mask % 2**64).bit_count() for mask in pigeonhole.masks(radius, num_blocks)
        ]
        assert np.mean([size / 2**bits for bits in key_bits]) < 64


def test_connected_components_handles_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, n) for n in range(1000, 1300)]
        + [(7, 7)]
    )
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert len(roots) == 201 + 301
    assert len({roots[n] for n in range(201)}) == 1
    assert {roots[n] for n in range(1000, 1300)} == {roots[-1]} != {roots[0]}


@pytest.mark.parametrize(
    "settings",
    [SimHashConfig(), SimHashConfig(blocks=5, tile=4), SimHashConfig(blocks=9)],
)
def test_groups_match_brute_force(spark, like_a_cluster, monkeypatch, settings):
    monkeypatch.setattr(near_dedup, "ENTRIES_AT_ONCE", 10)
    rng = random.Random(1)
    texts = [words(400, seed) for seed in range(3)]
    for new_word in words(150, "edits"):
        text = list(rng.choice(texts))
        text[rng.randrange(400)] = new_word
        texts.append(text)
    rows = [
        *edge_case_rows(),
        *enumerate(map(" ".join, texts)),
        (800, "a b"),
        (801, "a b c d e"),
    ]
    actual = find_groups(make_documents_df(spark, rows), settings).collect()
    expected = reference_near_dedup(rows)
    assert sort_rows(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == sort_rows(expected)
    assert 15 < len({group for *_, group in expected}) < 120


def test_keeps_exactly_one_row_per_group(spark):
    text = random_sentence(80, 1)
    rows = [
        (7, text),
        (3, text.upper()),
        (3, text.upper()),
        (None, text),
        (9, None),
        (8, ""),
    ]
    rows += [
        (None, random_sentence(80, 2)),
        (None, random_sentence(80, 3)),
        (7, random_sentence(80, 4)),
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[1], *rows[5:]]
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_near_dedup(rows)
    ]
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)
