"""Document scoring with a GRU language model trained on the corpus itself.

Text is tokenized into words (split on ASCII whitespace, with A to Z lowercased) followed by one
end token. The network predicts token ids called *units*. Every word frequent enough to be learned
gets its own unit, so the network grows with the corpus. Rarer words are hashed by suffix into a
few shared units. A rare word's probability is its unit's probability times the word's smoothed
fraction of that unit's training tokens. The model therefore covers every word in the corpus as
well as unseen words.

Counting, training and scoring each process all their documents without sampling. Only the
frequent-word list and the weights are sent to tasks; other word counts are looked up with a join.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm import gru
from gatebook.llm.class_softmax import ClassHierarchy
from gatebook.llm.columns import text_or_empty
from gatebook.llm.ragged import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    segment_sums,
)
from gatebook.llm.skew import add_duplicate_index
from gatebook.llm.subwords import mix_hash, hash_to_bucket
from gatebook.llm.words import (
    BLOCK_BYTES,
    WHITESPACE,
    add_text_features,
    blocks,
    lookup_vocab_indices,
    join_with_spaces,
    split_words,
)
from gatebook.operators.joins import lookup

UNIT_DTYPE = np.dtype("<u4")
WEIGHT_DTYPE = np.dtype("<f4")
SHAPE_BITS = 8
# Words longer than this are keyed by their digest in the counts and vocabulary.
LONG_WORD_BYTES = 48
# Block size for averaging trained weights.
WEIGHTS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training hyperparameters."""

    smoothing: float = 0.1
    # Minimum count for a word to get its own unit; see :meth:`least_count` for the default.
    min_count: int | None = None
    hidden: int = 16
    # Number of units or child classes per class in the hierarchical softmax.
    class_size: int = 16
    # Backpropagation is truncated to this many tokens.
    window: int = 16
    learning_rate: float = 0.1
    # Each task trains on a shard of max(shard_tokens, number of weights) tokens, so averaging the
    # shards never costs more than reading them. It runs at least shard_steps steps.
    shard_tokens: int = 1 << 20
    shard_steps: int = 128
    # Factor by which the number of shards grows in each training round.
    wave_growth: int = 12
    # Tasks receive counts for this many words and for any with their own unit. Only affects cost.
    listed_words: int = 1 << 19
    seed: int = 0

    def least_count(self, tokens: int) -> int:
        """Return ``min_count``, defaulting to ``ceil(sqrt(tokens) / 256)`` with a minimum of 2.

        The default is 4 for a million training tokens and 124 for a billion. The number of units
        keeps growing with the corpus but never exceeds ``256 * sqrt(tokens)``.
        """
        return self.min_count or max(2, math.ceil(math.sqrt(tokens) / 256))


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words and the mapping from any word to its unit.

    ``unit_mass`` is the sum of the smoothed counts of each unit's words. The single smoothed count
    reserved for unseen words is split evenly across the shared units.
    """

    words: pa.Array
    counts: np.ndarray
    unit_of_word: np.ndarray
    unit_of_shape: np.ndarray
    unit_mass: np.ndarray
    documents: int
    tokens: int
    smoothing: float

    def encode(self, texts: pa.Array) -> list:
        """Return each text's units, token count, partial scores and out-of-vocabulary words."""
        words = split_words(texts, WHITESPACE)
        unique_words, word_ids = words.distinct()
        word_keys = _hash_long_words(unique_words)
        vocab_indices = lookup_vocab_indices(word_keys, self.words)
        units = self.unit_of_shape[_shapes(unique_words)]
        has_own_unit = (vocab_indices >= 0) & (vocab_indices < len(self.unit_of_word))
        units[has_own_unit] = self.unit_of_word[vocab_indices[has_own_unit]]

        units_with_end = np.insert(units[word_ids], words.bounds[1:], gru.END)
        log_counts = np.append(np.log10(self.counts + self.smoothing), 0)[vocab_indices]
        oov_positions = np.flatnonzero(vocab_indices[word_ids] < 0)
        log_end_mass = math.log10(self.unit_mass[gru.END])
        return [
            [
                sequence.tobytes()
                for sequence in np.split(
                    units_with_end, np.cumsum(words.counts + 1)[:-1]
                )
            ],
            words.counts + 1,
            segment_sums(log_counts[word_ids], words.bounds) + log_end_mass,
            segment_sums(np.log10(self.unit_mass)[units][word_ids], words.bounds)
            + log_end_mass,
            to_list_array(
                word_keys.take(word_ids[oov_positions]),
                parent_indices(words.bounds)[oov_positions],
                len(texts),
            ),
        ]


ENCODED_SCHEMA = "units binary, n_tokens long, log_counts double, log_masses double, rare array<binary>"


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out`` (null counts as held out) and score all rows.

    Returns ``doc_id``, ``held_out`` and:

    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    - ``base_score``: the log10 probability of the text under a smoothed unigram model;
    - ``score``: the log10 probability of the full text under the recurrent model.

    Null or empty text is a single end token. Every duplicate row is counted and scored, and scores
    do not depend on the input partitioning. Words with equal counts are ranked by byte order. With
    no training rows, every base score is 0. Other columns are dropped, null ids are preserved, and
    empty input produces empty output.
    """
    flagged_df = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
    )
    train_df = flagged_df.filter(~F.col("held_out"))
    counts = scratch.stage(count_words(train_df))
    scratch.cleanup_shuffle_files(docs.sparkSession)
    vocabulary = build_vocabulary(counts, train_df.count(), settings)
    encoded = scratch.stage(
        add_text_features(
            add_duplicate_index(flagged_df),
            ENCODED_SCHEMA,
            vocabulary.encode,
            2 * BLOCK_BYTES,
        )
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )

    classes = ClassHierarchy.by_mass(vocabulary.unit_mass, settings.class_size)
    network = gru.GruNetwork(settings.hidden, classes)
    weights = train(encoded.filter(~F.col("held_out")), network, vocabulary, settings)

    rare_words_df = lookup(
        encoded.select("row", F.explode("rare").alias("word")), counts, ["word"]
    )
    rare_stats_df = rare_words_df.groupBy("row").agg(
        F.sum(F.log10(F.zeroifnull("count") + settings.smoothing)).alias("log_rare"),
        F.count_if(F.isnull("count")).alias("unseen"),
    )
    scored_df = encoded.withColumn("log_units", _log_likelihood(network, weights))
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    # With no training documents, the end token is also unseen.
    num_unseen = F.zeroifnull("unseen") + int(not vocabulary.documents)
    total_mass = (
        vocabulary.unit_mass.sum() if vocabulary.documents else settings.smoothing
    )
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - num_unseen).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        (F.col("log_units") + log_counts - F.col("log_masses")).alias("score"),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its ``shape`` (suffix hash bucket) and ``count``.

    Counts are pre-aggregated per block before the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], 2 * BLOCK_BYTES):
                words, word_ids = split_words(block, WHITESPACE).distinct()
                columns = [
                    _hash_long_words(words).cast(pa.binary()),
                    _shapes(words),
                    np.bincount(word_ids),
                ]
                yield pa.record_batch(columns, ["word", "shape", "count"])

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "word binary, shape long, count long"
    )
    return partial_counts_df.groupBy("word", "shape").agg(F.sum("count").alias("count"))


def build_vocabulary(
    counts: DataFrame, documents: int, settings: LanguageModelConfig
) -> Vocabulary:
    """Collect the frequent words and assign unit ids by descending frequency, after the end token."""
    shape_mass = np.full(1 << SHAPE_BITS, settings.smoothing / (1 << SHAPE_BITS))
    tokens = documents
    for shape, total, num_words in (
        counts.groupBy("shape").agg(F.sum("count"), F.count("*")).collect()
    ):
        shape_mass[shape] += total + settings.smoothing * num_words
        tokens += total
    min_unit_count = settings.least_count(tokens)

    histogram_df = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
    )
    remaining_slots = settings.listed_words
    min_vocab_count = 0
    for count, num_words in histogram_df.take(settings.listed_words + 1):
        remaining_slots -= num_words
        if remaining_slots < 0:
            min_vocab_count = count + 1
            break
    vocab_table = counts.filter(
        F.col("count") >= min(min_vocab_count, min_unit_count)
    ).toArrow()
    vocab_table = vocab_table.sort_by([("count", "descending"), ("word", "ascending")])
    vocab_counts = vocab_table["count"].to_numpy()
    word_mass = vocab_counts[vocab_counts >= min_unit_count] + settings.smoothing
    np.subtract.at(
        shape_mass, vocab_table["shape"].to_numpy()[: len(word_mass)], word_mass
    )

    mass = np.concatenate([word_mass, shape_mass])
    order = np.argsort(-mass, kind="stable")
    units = (np.argsort(order) + 1).astype(UNIT_DTYPE)
    return Vocabulary(
        words=vocab_table["word"].combine_chunks().cast(pa.large_binary()),
        counts=vocab_counts,
        unit_of_word=units[: len(word_mass)],
        unit_of_shape=units[len(word_mass) :],
        unit_mass=np.concatenate([[documents + settings.smoothing], mass[order]]),
        documents=documents,
        tokens=tokens,
        smoothing=settings.smoothing,
    )


def train(
    encoded: DataFrame,
    network: gru.GruNetwork,
    vocabulary: Vocabulary,
    settings: LanguageModelConfig,
) -> np.ndarray:
    """Train for one epoch over all documents, in rounds of data-parallel gradient descent.

    Documents are hash-partitioned into shards. All shards in a round start from the same weights,
    and Spark averages the results weighted by token count. A failed task simply retrains its shard.
    """
    weights = network.initial(vocabulary.unit_mass, settings.seed)
    num_shards = math.ceil(vocabulary.tokens / max(settings.shard_tokens, len(weights)))
    row_hash = F.xxhash64("doc_id", "units", "copy").alias("draw")
    shard_id = F.pmod("draw", F.lit(num_shards)).cast("int")
    sharded_df = encoded.select("units", row_hash).withColumn("shard", shard_id)
    first_shard, round_size = 0, 1
    while first_shard < num_shards:
        round_df = sharded_df.filter(
            F.col("shard").between(first_shard, first_shard + round_size - 1)
        )
        # Hash partitioning on so few keys would give some tasks several shards and others none.
        partitioned_df = round_df.repartitionById(
            min(round_size, num_shards - first_shard), "shard"
        )
        weights = _train_round(partitioned_df, network, weights, settings)
        scratch.cleanup_shuffle_files(encoded.sparkSession)
        first_shard = first_shard + round_size
        round_size = round_size * settings.wave_growth
    return weights


def _train_round(
    round_df: DataFrame,
    network: gru.GruNetwork,
    start: np.ndarray,
    settings: LanguageModelConfig,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("draw", "ascending"), ("units", "ascending")])
        units = np.frombuffer(b"".join(sorted_shard["units"].to_pylist()), UNIT_DTYPE)
        weights = gru.train_epoch(
            network,
            start,
            units,
            window=settings.window,
            steps=settings.shard_steps,
            learning_rate=settings.learning_rate,
        )
        weight_blocks = np.split(
            weights, range(WEIGHTS_PER_BLOCK, len(weights), WEIGHTS_PER_BLOCK)
        )
        columns = [
            range(len(weight_blocks)),
            [len(units)] * len(weight_blocks),
            [block.tobytes() for block in weight_blocks],
        ]
        return pa.table(list(map(pa.array, columns)), ["block", "tokens", "weights"])

    schema = "block long, tokens long, weights binary"
    shard_weights_df = round_df.groupBy("shard").applyInArrow(train_shard, schema)
    mean_weights = (
        shard_weights_df.repartition("block")
        .mapInArrow(_average_weights, schema)
        .toArrow()
        .sort_by("block")
    )
    return (
        np.frombuffer(b"".join(mean_weights["weights"].to_pylist()), WEIGHT_DTYPE)
        if mean_weights
        else start
    )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each block of weights across shards, weighted by token count."""
    weighted_sums = defaultdict(float)
    token_counts = defaultdict(int)
    for batch in batches:
        for block_id, num_tokens, weights in zip(*batch.to_pydict().values()):
            weighted_sums[block_id] += (
                np.frombuffer(weights, WEIGHT_DTYPE).astype(np.float64) * num_tokens
            )
            token_counts[block_id] += num_tokens
    for block_id, num_tokens in token_counts.items():
        mean = (weighted_sums[block_id] / num_tokens).astype(WEIGHT_DTYPE).tobytes()
        yield pa.record_batch(
            {"block": [block_id], "tokens": [num_tokens], "weights": [mean]}
        )


def _log_likelihood(network: gru.GruNetwork, weights: np.ndarray) -> Column:
    def compute_log10_likelihoods(documents: pa.Array) -> pa.Array:
        units = np.frombuffer(b"".join(documents.to_pylist()), UNIT_DTYPE)
        offsets = lengths_to_offsets(
            pc.binary_length(documents).to_numpy() // UNIT_DTYPE.itemsize
        )
        return pa.array(network.log_likelihoods(weights, units, offsets) / math.log(10))

    return F.arrow_udf(compute_log10_likelihoods, "double")("units")


def _shapes(words: pa.Array) -> np.ndarray:
    """Bucket words by a hash of their last two bytes, a good signal of language and part of speech."""
    data, space_positions = join_with_spaces(words)
    byte_values = np.frombuffer(data, np.uint8)
    last, second_last = (
        byte_values[space_positions[1:] - offset].astype(np.uint64) for offset in (1, 2)
    )
    return hash_to_bucket(mix_hash(second_last << np.uint64(8) | last), SHAPE_BITS)


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace each long word with its SHA-256, prefixed by a space so it cannot match a real word."""
    is_long = pc.greater(pc.binary_length(words), LONG_WORD_BYTES)
    digests = [
        b" " + hashlib.sha256(word).digest()
        for word in words.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )
