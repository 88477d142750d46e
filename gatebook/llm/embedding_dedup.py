"""Near-duplicate detection for embeddings, using spherical-cap filters as join keys.

Exact duplicates are collapsed into one *point* before any comparison. Each point is list-decoded
to all the filters that contain it (see :mod:`.cap_filters`), and only keys are shuffled to find
the filters shared by multiple points. Those points are compared in tiles. Each task returns link
counts and a spanning forest rather than pairs, and a link is counted only in the lowest filter
that contains both endpoints.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm.cap_filters import CapFilters, build_cap_filters, normalize_rows
from gatebook.llm.components import connected_components
from gatebook.llm.ragged import to_list_array, parent_indices
from gatebook.llm.tiles import replicate_to_tiles, union_components, rebatch_by_tile
from gatebook.llm.vectors import is_finite, to_matrix
from gatebook.operators.joins import lookup

INPUT_COLUMNS = ("vec_id", "label", "embedding")
# A space groups the points with the same label and dimension. Its id is their smallest node id.
BUCKET_KEYS = ("space", "filter")
ENTRIES_AT_ONCE = 1 << 14
COSINES_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """The cosine similarity threshold for linking vectors, and the target recall at that threshold.

    Recall is higher for more similar pairs. A filter with more than ``tile`` points is split
    across multiple tasks, which does not affect the results.
    """

    min_cosine: float = 0.93
    recall: float = 0.995
    seed: int = 0
    tile: int = 8192

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.recall < 1):
            raise ValueError(
                f"Expected 0 < min_cosine <= 1 and 0 < recall < 1, got {self}"
            )


def find_duplicate_groups(
    vectors: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if they have the same ``label``, share a filter, and their ``embedding``
    cosine similarity, in double precision, is at least ``min_cosine``. Identical vectors and
    duplicate rows are always linked. ``n_links`` counts the directly linked rows, ``component_id``
    is the smallest id in the connected component, and the rows with that id are kept. A null id
    counts as the smallest only if its component has no other id.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite element. Vectors of different dimensions are never linked. Other columns are
    dropped regardless of their names, and empty input produces empty output.
    """
    grouped_df = _with_duplicate_groups(vectors.select(*INPUT_COLUMNS), settings)
    return grouped_df.select("vec_id", "n_links", "component_id", "kept")


def drop_near_duplicates(
    vectors: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` marks as kept.

    All input columns are preserved regardless of their names. Rows without links are retained, as
    are all rows that share the smallest id in their group.
    """
    packed_df = vectors.select(*INPUT_COLUMNS, F.struct("*").alias("original"))
    return (
        _with_duplicate_groups(packed_df, settings).filter("kept").select("original.*")
    )


def _with_duplicate_groups(vectors: DataFrame, settings: SimilarityConfig) -> DataFrame:
    hashed_df = vectors.withColumn("digest", _vector_digest())
    points_df = scratch.stage(
        hashed_df.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumns(
            {"length": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
    )
    forest_df = scratch.stage(
        _link_similar_vectors(
            _explode_shared_filters(points_df, settings), settings.min_cosine
        )
    )

    link_counts_df = forest_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        forest_df.select("node", "root").toDF("a", "b")
    )
    ids_by_root = lookup(
        components_df, points_df.select("node", "first_id"), ["node"]
    ).groupBy("root")
    canonical_ids_df = lookup(
        components_df, ids_by_root.agg(F.min("first_id").alias("leader")), ["root"]
    )
    point_groups_df = lookup(
        points_df, link_counts_df.join(canonical_ids_df, "node"), ["node"]
    ).select(
        "digest",
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.coalesce("leader", "first_id").alias("leader"),
    )
    component_id = F.coalesce("leader", "vec_id")
    return lookup(
        hashed_df, point_groups_df.filter(F.col("n_links") > 0), ["digest"]
    ).select(
        *vectors.columns,
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row cannot be linked."""
    is_nonzero = (F.array_max("embedding") > 0) | (F.array_min("embedding") < 0)
    hashes = [
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    ]
    return F.when(
        F.isnotnull("label") & is_nonzero & is_finite("embedding"), F.struct(*hashes)
    )


def _explode_shared_filters(
    points_df: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Return one row per point and shared filter, with the filter's partition count in ``parts``.

    ``earlier`` lists the point's lower shared filters, where a pair may already have been compared.
    """
    spaces_df = scratch.stage(
        points_df.groupBy("label", "length")
        .agg(F.min("node").alias("space"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    filters_by_dim = {
        dim: build_cap_filters(
            dim, size, settings.min_cosine, settings.recall, settings.seed
        )
        for dim, size in spaces_df.groupBy("length").max("size").collect()
    }
    decoded_df = points_df.select(
        "node", "label", "length", _assign_filters(filters_by_dim).alias("filters")
    )
    assignments_df = scratch.stage(
        lookup(decoded_df, spaces_df, ["label", "length"], "inner").select(
            "node", "space", "filters"
        )
    )

    entries_df = assignments_df.select(
        "node", "space", F.explode("filters").alias("filter")
    )
    num_parts = F.ceil(F.col("count") / settings.tile).alias("parts")
    shared_df = (
        entries_df.groupBy(*BUCKET_KEYS)
        .count()
        .filter(F.col("count") > 1)
        .select(*BUCKET_KEYS, num_parts)
    )
    # Entries per point are bounded, so the collected lists are short and the join key is not skewed.
    filter_lists_df = (
        lookup(entries_df, scratch.stage(shared_df), BUCKET_KEYS, "inner")
        .groupBy("node")
        .agg(
            F.min("space").alias("space"),
            F.sort_array(F.collect_list(F.struct("filter", "parts"))).alias("shared"),
        )
        .join(points_df.select("node", "embedding", "copies"), "node")
    )
    earlier_filters = F.slice("shared.filter", 1, F.col("pos")).alias("earlier")
    return filter_lists_df.select("*", F.posexplode("shared")).select(
        "node", "space", "embedding", "copies", "col.*", earlier_filters
    )


def _assign_filters(filters_by_dim: Mapping[int, CapFilters]) -> Column:
    """Return the sorted ids of the filters containing each ``embedding``, based on its dimension."""

    def decode(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        matches = [np.zeros((2, 0), np.int64)]
        for dim in filters_by_dim.keys() & set(dims.tolist()):
            indices = np.flatnonzero(dims == dim)
            unit_vectors = normalize_rows(to_matrix(vectors.take(indices), np.float64))
            rows, filter_ids = filters_by_dim[dim].decode(unit_vectors)
            matches.append([indices[rows], filter_ids])
        rows, filter_ids = np.concatenate(matches, axis=1)
        order = rows.argsort(kind="stable")
        return to_list_array(pa.array(filter_ids[order]), rows[order], len(vectors))

    return F.arrow_udf(decode, "array<long>")("embedding")


def _link_similar_vectors(entries_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return each linked ``node`` with its task-local ``links`` count and spanning tree ``root``."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in rebatch_by_tile(batches, BUCKET_KEYS, ENTRIES_AT_ONCE):
            if len(table):
                yield _build_spanning_forest(table, offsets, min_cosine)

    return replicate_to_tiles(entries_df, BUCKET_KEYS, "node").mapInArrow(
        compare_tiles, "node long, links long, root long"
    )


def _build_spanning_forest(
    tiles: pa.Table, offsets: np.ndarray, min_cosine: float
) -> pa.RecordBatch:
    nodes, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    copy_counts = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows, columns, adjacency in _iter_link_blocks(tiles, offsets, min_cosine):
        left_nodes = node_indices[rows]
        right_nodes = node_indices[columns]
        link_counts[left_nodes] += adjacency @ copy_counts[columns]
        link_counts[right_nodes] += np.einsum("i,ij->j", copy_counts[rows], adjacency)
        left_idx, right_idx = np.nonzero(
            adjacency & (roots[left_nodes][:, None] != roots[right_nodes])
        )
        roots = union_components(roots, left_nodes[left_idx], right_nodes[right_idx])
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": nodes[roots[has_links]],
        }
    )


def _iter_link_blocks(
    tiles: pa.Table, offsets: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded-size blocks of row indices, column indices and the links to count in the tile."""
    embeddings = _ListColumnView(tiles["embedding"])
    earlier_filters = _ListColumnView(tiles["earlier"])
    is_right_side = tiles["across"].to_numpy()
    is_diagonal = tiles["row"].to_numpy() == tiles["column"].to_numpy()

    for start, end in pairwise(offsets.tolist()):
        size = end - start
        unit_vectors = normalize_rows(
            embeddings.values(start, end).astype(np.float64).reshape(size, -1)
        )
        # Diagonal tiles compare each entry with later ones; other tiles compare left with right.
        num_left = size - np.count_nonzero(is_right_side[start:end])
        membership = None
        block_size = max(1, COSINES_AT_ONCE // size)
        for block_start in range(0, num_left, block_size):
            rows = slice(block_start, min(block_start + block_size, num_left))
            columns = slice(block_start if is_diagonal[start] else num_left, size)
            adjacency = unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine
            if is_diagonal[start]:
                adjacency = np.triu(adjacency, 1)
            if adjacency.any():
                if membership is None:
                    membership = _build_membership_matrix(earlier_filters, start, end)
                adjacency &= membership[rows] @ membership[columns].T == 0
                yield start + np.r_[rows], start + np.r_[columns], adjacency


class _ListColumnView:
    """A view of a list column that supports zero-copy slicing by row range."""

    def __init__(self, column: pa.ChunkedArray):
        list_array = column.combine_chunks()
        self.bounds = list_array.offsets.to_numpy()
        self._values = list_array.values.to_numpy()

    def values(self, start: int, end: int) -> np.ndarray:
        """Return the flattened elements of the rows in ``[start, end)``."""
        return self._values[self.bounds[start] : self.bounds[end]]


def _build_membership_matrix(
    earlier_filters: _ListColumnView, start: int, end: int
) -> np.ndarray:
    """Build a binary matrix indicating which earlier filters contain each entry of a tile."""
    unique_filters, column_indices = np.unique(
        earlier_filters.values(start, end), return_inverse=True
    )
    matrix = np.zeros((end - start, len(unique_filters)), np.float32)
    matrix[parent_indices(earlier_filters.bounds[start : end + 1]), column_indices] = 1
    return matrix
