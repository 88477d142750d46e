"""Detect benchmark contamination in a corpus using word-level Wu-Manber search."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm import sieve
from gatebook.llm.columns import unique_column_name
from gatebook.llm.ragged import lengths_to_offsets, to_list_array, expand_ranges
from gatebook.llm.words import (
    NOT_ALPHANUMERIC,
    add_text_features,
    lookup_vocab_indices,
    split_words,
)
from gatebook.llm.wu_manber import WuManber
from gatebook.operators.joins import union_by_name

CONTAMINATION_SCHEMA = "n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_hit_percent: int = 5,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each document that match an n-gram from a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Each item
    (``item_id``, ``text``) contributes all its n-grams of ``window`` words. A shorter item is a
    single n-gram, and an item with null text or no words contributes none. Adds these columns:

    - ``n_words`` and ``n_hit``: the word count and the number of words covered by a match;
    - ``hit_spans``: sorted, half-open ranges of word positions covering the matched words;
    - ``item_ids``: the distinct IDs of matched items, sorted as strings. An item with a null ID
      still produces matches but is not listed;
    - ``contaminated``: whether at least one word and ``min_hit_percent`` of all words matched.

    A null text has no words. Texts are searched in full, and duplicate items count once. Duplicate
    rows and rows with null IDs each get a result, empty input produces empty output, and input
    columns with the same names as the added columns are overwritten.

    The benchmark is sent to the tasks in chunks of about ``part_bytes`` of text, and the corpus is
    scanned once per chunk. Texts are shuffled only to join them with hits from earlier chunks.
    """
    previous_hits = []
    chunks = _iter_benchmark_chunks(benchmark, part_bytes)
    chunk = next(chunks)
    for next_chunk in chunks:
        matches_df = add_text_features(
            docs.select("doc_id", "text"),
            CONTAMINATION_SCHEMA,
            _NgramIndex(chunk, window).find,
        )
        hits_df = matches_df.filter(F.size("hit_spans") > 0)
        previous_hits.append(
            scratch.stage(hits_df.select(*sieve.identity(), "hit_spans", "item_ids"))
        )
        chunk = next_chunk

    find_matches = _NgramIndex(chunk, window).find
    matches_df = (
        _accumulate_hits(docs, union_by_name(previous_hits), find_matches)
        if previous_hits
        else add_text_features(docs, CONTAMINATION_SCHEMA, find_matches)
    )
    meets_threshold = 100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    return (
        matches_df.withColumns(
            {name: F.sort_array(name) for name in ("hit_spans", "item_ids")}
        )
        .withColumn("n_hit", _count_covered_positions(F.col("hit_spans")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
    )


def _iter_benchmark_chunks(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield at least one chunk of items. A chunk may exceed ``part_bytes`` by less than one item."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    chunk, chunk_size = [], 0
    for item_id, text in (
        items_df.dropna(subset="text").hint("rebalance").toLocalIterator()
    ):
        if chunk_size >= part_bytes:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_size += len(text) + len(item_id or "") + 1
    yield chunk


def _accumulate_hits(
    docs: DataFrame, hits_df: DataFrame, find_matches: Callable
) -> DataFrame:
    array_columns = ("hit_spans", "item_ids")
    collected_hits = F.struct(
        *[F.flatten(F.collect_set(name)).alias(name) for name in array_columns]
    )
    doc_hits_df = hits_df.groupBy("doc_id", "text_hash").agg(
        collected_hits.alias("hits")
    )
    previous_column = unique_column_name(docs, "earlier")
    matches_df = add_text_features(
        sieve.attach(docs, doc_hits_df, "hits", previous_column),
        CONTAMINATION_SCHEMA,
        find_matches,
    )
    merged_columns = {
        name: F.coalesce(F.array_union(name, F.col(previous_column)[name]), name)
        for name in array_columns
    }
    return matches_df.withColumns(merged_columns).drop(previous_column)


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by sorted, possibly overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        total = acc.total + max_end - F.greatest(acc.reach, span.start)
        return F.struct(max_end.alias("reach"), total.alias("total"))

    initial_value = F.struct(
        *[F.lit(0).cast("long").alias(name) for name in ("reach", "total")]
    )
    return F.aggregate(spans, initial_value, merge_span, lambda acc: acc.total)


class _NgramIndex:
    """An index of the distinct n-grams in benchmark items, with one matcher per n-gram length."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int) -> None:
        encoded_ids = pa.array(
            [item_id for item_id, _ in items], pa.string()
        ).dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        item_indices = encoded_ids.indices.fill_null(-1).to_numpy()
        words = split_words(
            pa.array([text for _, text in items], pa.binary()), NOT_ALPHANUMERIC
        )
        self.vocabulary, word_ids = words.distinct()

        self.searches = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_rows = np.flatnonzero(lengths == length)
            parent_idx, starts = expand_ranges(
                words.bounds[item_rows], words.bounds[item_rows + 1] - length + 1
            )
            ngrams = sliding_window_view(word_ids, length)[starts]
            ngram_keys = ngrams.view(f"V{ngrams.itemsize * length}").ravel()
            _, first_indices, pattern_ids = np.unique(
                ngram_keys, return_index=True, return_inverse=True
            )
            postings = item_indices[item_rows[parent_idx]][
                np.argsort(pattern_ids, kind="stable")
            ]
            matcher = WuManber(word_ids, starts[first_indices], length)
            self.searches.append(
                (matcher, postings, lengths_to_offsets(np.bincount(pattern_ids)))
            )

    def find(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the ``CONTAMINATION_SCHEMA`` columns for a batch of texts."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        # Append an out-of-vocabulary sentinel to each text so matches and spans can't cross texts.
        word_ids = np.insert(
            lookup_vocab_indices(words.values, self.vocabulary), words.bounds[1:], -1
        )
        doc_offsets = words.bounds + np.arange(len(words.bounds))

        coverage_deltas = np.zeros(len(word_ids) + 1, np.int32)
        doc_item_keys = [np.empty(0, np.int64)]
        for matcher, postings, posting_offsets in self.searches:
            doc_pattern_keys = [np.empty(0, np.int64)]
            for positions, pattern_ids in matcher.search(word_ids):
                coverage_deltas[positions] += 1
                coverage_deltas[positions + matcher.length] -= 1
                doc_pattern_keys.append(
                    (doc_offsets.searchsorted(positions, "right") - 1) << 32
                    | pattern_ids
                )
            doc_indices, pattern_ids = np.divmod(
                np.unique(np.concatenate(doc_pattern_keys)), 1 << 32
            )
            parent_idx, posting_idx = expand_ranges(
                posting_offsets[pattern_ids], posting_offsets[pattern_ids + 1]
            )
            item_indices = postings[posting_idx]
            doc_item_keys.append(
                (doc_indices[parent_idx] << 32 | item_indices)[item_indices >= 0]
            )

        span_bounds = np.flatnonzero(
            np.diff(np.cumsum(coverage_deltas) > 0, prepend=False)
        )
        span_docs = doc_offsets.searchsorted(span_bounds[::2], "right") - 1
        spans = pa.StructArray.from_arrays(
            [
                span_bounds[::2] - doc_offsets[span_docs],
                span_bounds[1::2] - doc_offsets[span_docs],
            ],
            ["start", "end"],
        )
        doc_indices, item_indices = np.divmod(
            np.unique(np.concatenate(doc_item_keys)), 1 << 32
        )
        return (
            words.counts,
            to_list_array(spans, span_docs, len(texts)),
            to_list_array(self.item_ids.take(item_indices), doc_indices, len(texts)),
        )
