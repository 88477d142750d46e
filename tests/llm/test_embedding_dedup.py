from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatebook.llm import cap_filters, embedding_dedup, queries
from gatebook.llm.embedding_dedup import SimilarityConfig, find_duplicate_groups
from tests.llm.corpus import find_connected_components, sort_rows
from tests.llm.embeddings import (
    make_embeddings_df,
    round_to_float32,
    invalid_vector_rows,
)


def build_adjacency_matrix(rows, min_cosine=0.93):
    vectors = np.array([vector for _, vector, _ in rows])
    labels = np.array([label for *_, label in rows])
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def reference_dedup(rows):
    adjacency = build_adjacency_matrix(rows)
    components = find_connected_components(
        range(len(rows)), lambda i, j: adjacency[i, j]
    )
    min_ids = [
        min(rows[member][0] for member in components[i]) for i in range(len(rows))
    ]
    return [
        (row[0], int(n_links), min_id, row[0] == min_id)
        for row, n_links, min_id in zip(rows, adjacency.sum(axis=1), min_ids)
    ]


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    rng = np.random.default_rng(1)
    codewords = rng.normal(0, 0.2, (2, 3, 5, 12)).astype(np.float32)
    unit_vectors = cap_filters.normalize_rows(rng.standard_normal((50, 12)))
    directions = [
        sum(combination) for code in codewords for combination in product(*code)
    ]
    expected = np.nonzero(unit_vectors @ np.transpose(directions) >= 0.5)
    assert len(expected[0]) > 100
    assert np.array_equal(
        cap_filters.CapFilters(codewords, 0.5).decode(unit_vectors), expected
    )


@pytest.mark.parametrize(
    ("dimension", "vectors"), [(2, 10**6), (64, 100), (64, 10**6), (300, 50)]
)
def test_filters_have_high_recall_at_threshold_and_few_random_collisions(
    dimension, vectors
):
    filters = cap_filters.build_cap_filters(dimension, vectors, 0.93, 0.995, seed=0)
    pairs = cap_filters.sample_unit_vector_pairs(
        np.random.default_rng(2), 1000, dimension, 0.93
    )
    left_hits, right_hits = (
        set(zip(*filters.decode(unit_vectors))) for unit_vectors in pairs
    )
    assert len({row for row, _ in left_hits & right_hits}) >= 980
    if dimension > 2:
        assert vectors * len(left_hits) / 1000 / filters.count < 0.25


@pytest.mark.parametrize("tile", [8192, 40])
def test_clusters_chains_and_exact_duplicates_match_brute_force(
    spark, like_a_cluster, monkeypatch, tile
):
    monkeypatch.setattr(embedding_dedup, "COSINES_AT_ONCE", 2000)
    monkeypatch.setattr(embedding_dedup, "ENTRIES_AT_ONCE", 100)
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(32)
    axes = np.linalg.qr(rng.standard_normal((32, 2))).Q.T
    cluster = [centre + rng.normal(0, 0.05, 32) for _ in range(120)]
    chain = [np.cos(0.2 * i) * axes[0] + np.sin(0.2 * i) * axes[1] for i in range(12)]
    vectors = [
        *cluster,
        *[cluster[0]] * 30,
        3 * chain[4],
        *chain,
        *rng.standard_normal((60, 32)),
    ]
    labelled = [(vector, 1) for vector in vectors] + [(cluster[0], 2), (cluster[1], 2)]
    ids = rng.permutation(len(labelled)).tolist()
    rows = [
        (vec_id, round_to_float32(vector), label)
        for vec_id, (vector, label) in zip(ids, labelled)
    ]
    result_df = find_duplicate_groups(
        make_embeddings_df(spark, rows), SimilarityConfig(tile=tile)
    )
    assert sort_rows(result_df.collect()) == sort_rows(reference_dedup(rows))


def test_links_nearly_all_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(4), []
    for cosine in (0.9301, 0.9299):
        for pair in zip(*cap_filters.sample_unit_vector_pairs(rng, 400, 64, cosine)):
            rows += [
                (len(rows) + i, round_to_float32(vector), 0)
                for i, vector in enumerate(pair)
            ]
    link_counts = [
        row.n_links
        for row in find_duplicate_groups(make_embeddings_df(spark, rows))
        .orderBy("vec_id")
        .collect()
    ]
    assert (link_counts <= build_adjacency_matrix(rows).sum(axis=1)).all()
    assert sum(link_counts[:800]) >= 0.98 * 800 and sum(link_counts[800:]) == 0


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "embeddings").collect()
    result_df = queries.near_duplicate_vectors(spark, sample_dir)
    assert sort_rows(result_df.collect()) == sort_rows(reference_dedup(rows))


def test_invalid_rows_stay_unlinked_and_conflicting_columns_are_ignored(spark):
    vector = [1.0, 2.0, 3.0]
    unlinked_rows = [
        *invalid_vector_rows(3),
        (-6, [0.0] * 3, 0),
        (-7, [], 0),
        (-8, vector, None),
    ]
    rows = [
        *unlinked_rows * 2,
        *[(1, vector, 0)] * 2,
        (None, [1e-30, 2e-30, 3e-30], 0),
        (None, vector, 5),
        (2, [*vector, 0.0], 0),
        (3, [2.0], 0),
        (4, [0.5], 0),
        (5, [-0.5], 0),
    ]
    conflicting_columns = [
        "digest",
        "node",
        "copies",
        "filter",
        "space",
        "n_links",
        "kept",
        "leader",
    ]
    result_df = find_duplicate_groups(
        make_embeddings_df(spark, rows).withColumns(
            dict.fromkeys(conflicting_columns, F.lit("x"))
        )
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        [
            *[(vec_id, 0, vec_id, True) for vec_id, *_ in unlinked_rows * 2],
            *[(1, 2, 1, True)] * 2,
            (None, 2, 1, False),
            (None, 0, None, True),
            (2, 0, 2, True),
            (3, 1, 3, True),
            (4, 1, 3, False),
            (5, 0, 5, True),
        ]
    )
    empty_df = find_duplicate_groups(make_embeddings_df(spark, []))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


def test_drop_near_duplicates_keeps_first_row_per_group_with_all_columns(spark):
    y_axis = [0.0, 1.0]
    near_y_axis = [0.125, 1.0]
    x_axis = [1.0, 0.0]
    retained_rows = [
        (1, near_y_axis, 0),
        (4, y_axis, 1),
        (5, None, 0),
        (None, x_axis, 0),
        (6, x_axis, None),
    ]
    duplicate_rows = [(2, y_axis, 0), (3, y_axis, 0), (None, y_axis, 0)]
    conflicting_columns = {
        name: F.lit(name) for name in ("kept", "digest", "original", "with.dot")
    }
    embeddings_df = make_embeddings_df(
        spark, duplicate_rows + retained_rows
    ).withColumns(conflicting_columns)
    deduped_df = embedding_dedup.drop_near_duplicates(embeddings_df)
    assert deduped_df.columns == embeddings_df.columns
    expected = [(*row, *conflicting_columns) for row in retained_rows]
    assert sorted(map(tuple, deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert embedding_dedup.drop_near_duplicates(embeddings_df.limit(0)).isEmpty()
