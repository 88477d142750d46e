"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words and their character n-grams are hashed into a learned embedding table. A document is
represented by its mean embedding, which a softmax layer maps to class probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.llm.ragged import lengths_to_offsets, expand_ranges, segment_sums
from gatebook.llm.sampling import collect_training_sample
from gatebook.llm.subwords import WordCharacters, hash_to_bucket, sum_features_by_word
from gatebook.llm.words import WHITESPACE, add_text_features, blocks, split_words

ERROR_TOLERANCE = 1e-3
TRAINING_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class ClassifierConfig:
    """Model hyperparameters. ``max_rows`` and ``max_bytes`` limit the training sample."""

    bucket_bits: int = 18
    dimensions: int = 8
    shortest_gram: int = 2
    longest_gram: int = 4
    steps: int = 20_000
    embedding_rate: float = 2.0
    output_rate: float = 0.002
    max_rows: int = 5000
    max_bytes: int = 16 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """The learned embeddings and the output layer for classes 0 and 1."""

    settings: ClassifierConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _HashedFeatures:
    """Hashed features for a batch of texts, computed once per distinct word.

    Case and punctuation are preserved because they are strong quality signals. One extra feature,
    indexed after the hash buckets, counts words that repeat the preceding word.
    """

    def __init__(self, texts: pa.Array, settings: ClassifierConfig) -> None:
        words = split_words(texts, WHITESPACE, lower=False)
        vocabulary, self.codes = words.distinct()
        self.bounds = words.bounds
        self.distinct = len(vocabulary)

        word_chars = WordCharacters(vocabulary)
        ngrams = list(word_chars.grams(settings.shortest_gram, settings.longest_gram))
        self.words = np.concatenate(
            [np.arange(self.distinct), *(ngram.words for ngram in ngrams)]
        )
        hashes = np.concatenate(
            [word_chars.word_hashes(), *(ngram.hashes for ngram in ngrams)]
        )
        self.rows = hash_to_bucket(hashes, settings.bucket_bits)
        self.per_word = np.bincount(self.words, minlength=self.distinct)

        is_repeat = np.diff(self.codes, prepend=-1) == 0
        is_repeat[self.bounds[:-1][words.counts > 0]] = False
        self.echoes = segment_sums(is_repeat, self.bounds)
        self.echo_row = 1 << settings.bucket_bits

    def averages(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool each text's feature vectors from ``table``; a text with no words gets zeros."""
        word_sums = sum_features_by_word(table, self.words, self.rows, self.distinct)
        totals = segment_sums(word_sums.take(self.codes, axis=0), self.bounds)
        totals += np.outer(self.echoes, table[self.echo_row])
        counts = segment_sums(self.per_word[self.codes], self.bounds) + self.echoes
        return totals / np.maximum(counts, 1)[:, None]

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature ids and their mean-pooling weights."""
        feature_ids = self.rows[np.argsort(self.words, kind="stable")]
        word_offsets = lengths_to_offsets(self.per_word)
        for (start, end), num_repeats in zip(pairwise(self.bounds), self.echoes):
            codes = self.codes[start:end]
            _, indices = expand_ranges(word_offsets[codes], word_offsets[codes + 1])
            unique_ids, counts = np.unique(
                feature_ids[indices].astype(np.int32), return_counts=True
            )
            counts = np.append(counts, num_repeats).astype(np.float32)
            yield np.append(unique_ids, np.int32(self.echo_row)), counts / max(
                counts.sum(), 1
            )


def fit(
    docs: DataFrame, labels: DataFrame, settings: ClassifierConfig = ClassifierConfig()
) -> QualityModel:
    """Fit by stochastic gradient descent on a bounded sample of ``labels`` (doc_id, quality).

    Labels other than 0 and 1, including null, are ignored. With no valid labels, every score is
    0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    texts, targets = collect_training_sample(
        docs, valid_labels, settings.max_rows, settings.max_bytes
    )
    return train(texts, targets, settings)


def train(
    texts: pa.Array, targets: list[int], settings: ClassifierConfig
) -> QualityModel:
    """Run SGD over shuffled epochs, with a learning rate that decays linearly to zero."""
    feature_batches = (
        _HashedFeatures(batch, settings)
        for batch in blocks(texts, TRAINING_BLOCK_BYTES)
    )
    bags = [bag for features in feature_batches for bag in features.bags()]
    rng = np.random.default_rng(settings.seed)
    dim = settings.dimensions
    embeddings = np.zeros(((1 << settings.bucket_bits) + 1, dim), np.float32)
    output = np.linalg.qr(rng.normal(size=(dim, 2)))[0].astype(np.float32)
    bias = np.zeros(2, np.float32)

    sample_indices = chain.from_iterable(
        rng.permutation(len(bags)) for _ in range(settings.steps)
    )
    for step, sample_index in zip(range(settings.steps), sample_indices):
        lr_decay = 1 - step / settings.steps
        feature_ids, weights = bags[sample_index]
        vectors = embeddings.take(feature_ids, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ output + bias)
        error[targets[sample_index]] -= 1
        if abs(error[0]) < ERROR_TOLERANCE:
            continue
        # Divide by the squared weight norm so the mean's update is independent of text length.
        step_sizes = weights * (
            lr_decay * settings.embedding_rate / max(weights @ weights, 1e-9)
        )
        embeddings[feature_ids] = vectors - np.outer(step_sizes, output @ error)
        error *= lr_decay * settings.output_rate
        output -= np.outer(hidden, error) / (1 + hidden @ hidden)
        bias -= error
    return QualityModel(settings, embeddings, output, bias)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of class 1 given the full text, and ``predicted``.

    ``predicted`` is 1 when ``score >= 0.5``. Text that is null or has no words is scored from the
    output layer's bias alone. Identical texts get identical scores. Existing columns with these
    names are overwritten, and empty input yields empty output.
    """
    # The output layer is linear, so it can be applied to the embeddings before mean pooling.
    logits = model.embeddings @ model.output
    bias = model.bias
    settings = model.settings

    def predict_proba(texts: pa.Array) -> list[np.ndarray]:
        return [
            _softmax(_HashedFeatures(texts, settings).averages(logits) + bias)[:, 1]
        ]

    scored_df = add_text_features(docs, "score double", predict_proba)
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
