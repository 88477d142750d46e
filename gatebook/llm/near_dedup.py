"""Near-duplicate document detection using SimHash and bit-sliced comparison.

Fingerprints are deduplicated before any comparison. Distinct fingerprints are compared within
pigeonhole buckets, each task reduces its edges to a spanning forest, and the forests are merged
into connected components. Every pair within the Hamming radius is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gatebook import scratch
from gatebook.llm import pigeonhole, sieve
from gatebook.llm.bit_slices import find_close_pairs, from_bits
from gatebook.llm.columns import unique_column_name
from gatebook.llm.components import connected_components
from gatebook.llm.ragged import lengths_to_offsets, expand_ranges, segment_sums
from gatebook.llm.tiles import replicate_to_tiles, union_components, rebatch_by_tile
from gatebook.llm.words import (
    WHITESPACE,
    add_text_features,
    join_with_spaces,
    split_words,
)
from gatebook.operators.joins import lookup

SEED = 42
ENTRIES_AT_ONCE = 1 << 17
# Assumed cost of shuffling one bucket entry, measured in bit-sliced comparisons.
ENTRY_COST = 256


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: ``shingle`` size in words and maximum Hamming distance ``radius``.

    The other fields only affect performance. ``blocks`` (see :mod:`.pigeonhole`) is chosen from
    the number of fingerprints by default. Buckets larger than ``tile`` are split across tasks.
    """

    shingle: int = 4
    radius: int = 4
    blocks: int | None = None
    tile: int = 8192


def find_groups(docs: DataFrame, simhash: SimHashConfig = SimHashConfig()) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Texts are split on ASCII whitespace, with A to Z lower-cased. Shingles are the n-grams of
    ``shingle`` words, including repeats; a shorter text forms a single shingle. The fingerprint is
    a signed long in which each bit is set if it is set in the XXH64 of over half the shingles. Ties
    give 0, and a null or wordless text has fingerprint 0, which is matched like any other.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    ``is_first`` flags the component's representative document, including rows that duplicate its id
    and text. Texts are not truncated, other columns are dropped, and empty input gives no rows.
    """
    shingle_size = simhash.shingle
    hashed = add_text_features(
        docs,
        "fingerprint long",
        lambda texts: [compute_fingerprints(texts, shingle_size)],
    )
    doc_fingerprints = scratch.stage(hashed.select(*sieve.identity(), "fingerprint"))
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    distinct = scratch.stage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(
        _find_spanning_edges(distinct.select("fingerprint"), simhash)
    )
    linked = lookup(
        roots.withColumnRenamed("node", "fingerprint"), distinct, ["fingerprint"]
    )
    first_by_root = linked.groupBy("root").agg(F.min("first").alias("first"))
    # Linked fingerprints appear twice in the union; the minimum is the component's first document.
    first_by_node = lookup(roots, first_by_root, ["root"]).select("node", "first")
    representatives = (
        distinct.union(first_by_node)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    return lookup(doc_fingerprints, representatives, ["fingerprint"]).select(
        *doc_fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one flagged ``is_first``, with all its columns.

    Ties between rows with the same id and text are broken by the remaining column values.
    """
    copies = F.count_if("is_first").alias("copies")
    copy_counts = find_groups(docs, simhash).groupBy("doc_id", "text_hash").agg(copies)
    duplicate_keys = scratch.stage(copy_counts.filter(F.col("copies") != 1))
    temp_column = unique_column_name(docs, "copies")
    unique_docs = sieve.attach(docs, duplicate_keys, "copies", temp_column).filter(
        F.isnull(temp_column)
    )

    tied_docs = sieve.join_matching_docs(
        docs, duplicate_keys.filter(F.col("copies") > 1), "copies", temp_column
    )
    window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(
        F.struct("*").cast("string")
    )
    deduplicated = tied_docs.withColumn(
        temp_column, F.row_number().over(window)
    ).filter(F.col(temp_column) == 1)
    return unique_docs.unionByName(deduplicated).drop(temp_column)


def compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute the SimHash of each text in a batch, as a signed long."""
    words = split_words(texts, WHITESPACE)
    data, space_offsets = join_with_spaces(words.values)
    widths = np.minimum(words.counts, shingle_size)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices, shingle_starts = expand_ranges(
        words.bounds[:-1], words.bounds[:-1] + shingle_counts
    )

    spans = zip(
        memoryview(space_offsets[shingle_starts] + 1),
        memoryview(space_offsets[shingle_starts + widths[text_indices]]),
    )
    digests = (xxh64_intdigest(data[start:end], SEED) for start, end in spans)
    hashes = np.fromiter(digests, np.uint64, len(shingle_starts))

    offsets = lengths_to_offsets(shingle_counts)
    bit_counts = np.empty((len(texts), 64), np.int64)
    for bit in range(32):
        # Count two bit positions per sum, one in each 32-bit half of a long.
        packed_counts = segment_sums(hashes >> bit & (1 << 32 | 1), offsets, np.uint64)
        bit_counts[:, bit + 32], bit_counts[:, bit] = np.divmod(packed_counts, 1 << 32)
    return from_bits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)


def _find_spanning_edges(distinct: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same components as all pairs within the radius."""
    num_blocks = simhash.blocks or pigeonhole.choose_num_blocks(
        distinct.count(), simhash.radius, ENTRY_COST
    )
    bucket_keys = pigeonhole.buckets(F.col("fingerprint"), simhash.radius, num_blocks)
    entries = distinct.withColumn("bucket", F.explode(bucket_keys))
    part_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / simhash.tile).alias("parts")
    )
    oversized_buckets = scratch.stage(part_counts.filter(F.col("parts") > 1))

    entries_with_parts = lookup(entries, oversized_buckets, ["bucket"]).fillna(
        1, "parts"
    )
    radius = simhash.radius

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in rebatch_by_tile(batches, ["bucket"], ENTRIES_AT_ONCE):
            yield _build_spanning_forest(table, offsets, radius)

    return replicate_to_tiles(entries_with_parts, ["bucket"], "fingerprint").mapInArrow(
        find_partition_edges, "a long, b long"
    )


def _build_spanning_forest(
    tiles: pa.Table, offsets: np.ndarray, radius: int
) -> pa.RecordBatch:
    fingerprints = tiles["fingerprint"].to_numpy()
    in_second_part = tiles["across"].to_numpy()
    tile_sizes = np.diff(offsets)
    ends = np.repeat(offsets[1:], tile_sizes)
    # Diagonal tiles compare each entry with later ones; other tiles compare across their two parts.
    off_diagonal_starts = np.where(
        in_second_part,
        ends,
        ends - np.repeat(segment_sums(in_second_part, offsets, np.int64), tile_sizes),
    )
    is_diagonal = tiles["row"].to_numpy() == tiles["column"].to_numpy()
    starts = np.where(
        is_diagonal, np.arange(len(fingerprints)) + 1, off_diagonal_starts
    )

    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_close_pairs(
        fingerprints.view(np.uint64), starts, ends, radius
    ):
        roots = union_components(roots, node_indices[left], node_indices[right])
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})
