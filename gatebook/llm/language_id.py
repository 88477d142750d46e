"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and the set of languages whose
lexicon contains it. Learned transition scores penalize language switches without ruling them out.
Labels are only available per document, so code-switched training text is synthesized by
concatenating passages from the labeled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.llm.chain import forward_backward
from gatebook.llm.ragged import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    expand_ranges,
    segment_sums,
)
from gatebook.llm.sampling import collect_training_sample
from gatebook.llm.subwords import (
    WordCharacters,
    mix_hash,
    hash_to_bucket,
    sum_features_by_word,
)
from gatebook.llm.words import (
    BLOCK_BYTES,
    NOT_ALPHABETIC,
    add_text_features,
    lookup_vocab_indices,
    split_words,
    encode_utf8,
)

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, "
    "lang_spans array<struct<lang: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class LanguageIdConfig:
    """Model and training hyperparameters. ``max_rows`` and ``max_bytes`` cap the training sample."""

    bucket_bits: int = 17
    longest_affix: int = 3
    longest_gram: int = 3
    # Minimum occurrences in a language's sample for a word to be included in its lexicon.
    lexicon_count: int = 3
    longest_passage: int = 40
    chain_words: int = 64
    batch_words: int = 4096
    steps: int = 200
    learning_rate: float = 0.2
    max_rows: int = 4000
    max_bytes: int = 8 << 20
    seed: int = 0


@dataclass(frozen=True)
class LanguageCrf:
    """A fitted CRF. ``lexicon_hashes`` holds a hash of each lexicon word's set of languages."""

    settings: LanguageIdConfig
    languages: list[str]
    lexicon: pa.Array
    lexicon_hashes: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and their feature ids (rows of ``weights``)."""
        lexicon_indices = lookup_vocab_indices(vocabulary, self.lexicon)
        word_indices = [np.arange(len(vocabulary))]
        hashes = [np.append(self.lexicon_hashes, np.uint64(0))[lexicon_indices]]
        max_affix = self.settings.longest_affix + 1
        max_ngram = self.settings.longest_gram
        for length, ngrams in enumerate(
            WordCharacters(vocabulary).grams(2, max(max_affix, max_ngram)), start=2
        ):
            mask = np.where(ngrams.is_affix, length <= max_affix, length <= max_ngram)
            word_indices.append(ngrams.words[mask])
            hashes.append(ngrams.hashes[mask])
        return np.concatenate(word_indices), hash_to_bucket(
            np.concatenate(hashes), self.settings.bucket_bits
        )

    def label(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return the ``PREDICTION_SCHEMA`` columns for a block of texts."""
        vocabulary, word_ids, offsets = _tokenize_words(texts)
        scores = sum_features_by_word(
            self.weights, *self.features(vocabulary), len(vocabulary)
        )
        emissions = scores.astype(np.float32).take(word_ids, axis=0)
        marginals, _ = forward_backward(emissions, self.transitions, offsets)

        word_counts = np.diff(offsets)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        mean_probs = (
            segment_sums(marginals, offsets) / np.maximum(word_counts, 1)[:, None]
        )
        predictions = np.where(
            word_counts > 0, mean_probs.argmax(axis=1), len(self.languages)
        )

        labels = marginals.argmax(axis=1)
        text_indices = parent_indices(offsets)
        starts = np.flatnonzero(
            np.diff(text_indices * len(lang_names) + labels, prepend=-1)
        )
        ends = np.append(starts, len(labels))[1:]
        text_starts = offsets[text_indices[starts]]
        spans = pa.StructArray.from_arrays(
            [lang_names.take(labels[starts]), starts - text_starts, ends - text_starts],
            ["lang", "start", "end"],
        )
        confidence = np.minimum(mean_probs.max(axis=1), 1) * (
            self.languages != [UNDETERMINED]
        )
        return (
            lang_names.take(predictions),
            confidence,
            to_list_array(spans, text_indices[starts], len(texts)),
        )


def fit(
    docs: DataFrame, settings: LanguageIdConfig = LanguageIdConfig()
) -> LanguageCrf:
    """Fit on a bounded, language-balanced sample of the documents that have a ``lang`` and an id."""
    labels_df = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = collect_training_sample(
        docs, labels_df, settings.max_rows, settings.max_bytes, balanced=True
    )
    return train(*sample, settings)


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Predict each word's language with forward-backward over the full text, then aggregate per text.

    A word is a run of letters and non-ASCII characters containing at least one letter. Adds:

    - ``lang_pred``: the language with the largest expected fraction of words, with ties broken
      alphabetically, and ``score``, that fraction;
    - ``lang_spans``: half-open ranges of word positions with their most likely language.

    The result is ``und`` with score 0 for null text, text without letters, or any text if the
    model had no training data. Rows are labeled independently, regardless of id. Input columns
    with the same names as the added ones are overwritten, and empty input produces empty output.
    """
    # Per-block arrays have one column per language, so use smaller blocks for more languages.
    block_bytes = 4 * BLOCK_BYTES // max(len(model.languages), 4)
    return add_text_features(docs, PREDICTION_SCHEMA, model.label, block_bytes)


def train(texts: pa.Array, langs: list[str], settings: LanguageIdConfig) -> LanguageCrf:
    """Maximize the conditional likelihood of synthetic sequences with mini-batch AdaGrad."""
    languages = sorted(set(langs)) or [UNDETERMINED]
    vocabulary, word_ids, offsets = _tokenize_words(texts)
    word_labels = np.array([languages.index(lang) for lang in langs], np.int64)[
        parent_indices(offsets)
    ]
    model = LanguageCrf(
        settings,
        languages,
        *_build_lexicon(vocabulary, word_ids, word_labels, settings.lexicon_count),
        weights=np.zeros((1 << settings.bucket_bits, len(languages)), np.float32),
        transitions=np.zeros((len(languages), len(languages)), np.float32),
    )
    if not len(word_ids):
        return model

    word_indices, feature_ids = model.features(vocabulary)
    feature_ids = feature_ids[np.argsort(word_indices, kind="stable")]
    feature_offsets = lengths_to_offsets(np.bincount(word_indices))
    weight_accum, transition_accum = map(
        np.ones_like, (model.weights, model.transitions)
    )
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.steps):
        positions = _splice(rng, offsets, settings)
        chain_offsets = np.append(
            np.arange(0, len(positions), settings.chain_words), len(positions)
        )
        batch = word_ids[positions]
        labels = word_labels[positions]
        batch_indices, feature_positions = expand_ranges(
            feature_offsets[batch], feature_offsets[batch + 1]
        )
        emissions = sum_features_by_word(
            model.weights, batch_indices, feature_ids[feature_positions], len(batch)
        )

        # Both gradients are the model's expected counts minus the observed counts.
        grad_emissions, grad_transitions = forward_backward(
            emissions, model.transitions, chain_offsets
        )
        grad_emissions[np.arange(len(batch)), labels] -= 1
        successors = np.flatnonzero(np.arange(len(batch)) % settings.chain_words)
        np.subtract.at(
            grad_transitions, (labels[successors - 1], labels[successors]), 1
        )
        active_features, inverse = np.unique(
            feature_ids[feature_positions], return_inverse=True
        )
        grad_weights = sum_features_by_word(
            grad_emissions, inverse, batch_indices, len(active_features)
        )

        weight_accum[active_features] += grad_weights**2
        model.weights[active_features] -= (
            settings.learning_rate * grad_weights / weight_accum[active_features] ** 0.5
        )
        transition_accum += grad_transitions**2
        model.transitions[:] -= (
            settings.learning_rate * grad_transitions / transition_accum**0.5
        )
    return model


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a lowercased vocabulary, the id of each word containing a letter, and text offsets."""
    valid_texts = pa.array(
        [text.decode(errors="replace") for text in encode_utf8(texts)],
        pa.large_string(),
    )
    words = split_words(valid_texts, NOT_ALPHABETIC)
    unique_words, word_ids = words.distinct()
    unique_words = unique_words.view(pa.large_string())
    has_letter = pc.match_substring_regex(unique_words, r"\pL").to_numpy(
        zero_copy_only=False
    )[word_ids]
    lowercased = pc.utf8_lower(unique_words).view(pa.large_binary()).dictionary_encode()
    word_ids = lowercased.indices.to_numpy()[word_ids[has_letter]]
    return lowercased.dictionary, word_ids, lengths_to_offsets(has_letter)[words.bounds]


def _build_lexicon(
    vocabulary: pa.Array, word_ids: np.ndarray, word_labels: np.ndarray, min_count: int
) -> tuple[pa.Array, np.ndarray]:
    pairs, counts = np.unique(
        word_ids.astype(np.int64) << 32 | word_labels, return_counts=True
    )
    frequent_ids, lang_ids = np.divmod(pairs[counts >= min_count], 1 << 32)
    lexicon_ids, lang_counts = np.unique(frequent_ids, return_counts=True)
    hashes = segment_sums(
        mix_hash(lang_ids.view(np.uint64) + np.uint64(1)),
        lengths_to_offsets(lang_counts),
        np.uint64,
    )
    return vocabulary.take(lexicon_ids), hashes


def _splice(
    rng: np.random.Generator, offsets: np.ndarray, settings: LanguageIdConfig
) -> np.ndarray:
    """Sample random passages from random texts and return their concatenated word positions."""
    num_passages = max(2 * settings.batch_words // settings.longest_passage, 1)
    text_indices = rng.choice(np.flatnonzero(np.diff(offsets)), num_passages)
    starts = rng.integers(offsets[text_indices], offsets[text_indices + 1])
    ends = starts + rng.integers(1, settings.longest_passage + 1, num_passages)
    return expand_ranges(starts, np.minimum(ends, offsets[text_indices + 1]))[1]
