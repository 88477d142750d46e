import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatebook.llm import gru, language_model, queries
from gatebook.llm.class_softmax import NO_POSITION, ClassHierarchy, HierarchicalSoftmax
from gatebook.llm.columns import in_fold
from gatebook.llm.language_model import LanguageModelConfig, score_corpus
from gatebook.llm.ragged import lengths_to_offsets
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    lower,
    edge_case_rows,
    split_on_whitespace,
    words,
)

NETWORK = gru.GruNetwork(
    hidden=3, classes=ClassHierarchy.by_mass(np.arange(7.0, 0, -1) ** 3, 3)
)


@pytest.fixture
def flat():
    return np.random.default_rng(0).normal(0, 0.7, len(NETWORK.initial(np.ones(7), 0)))


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def reference_gru_score(flat_weights, units, network=NETWORK):
    weights = network.view(flat_weights)
    prev_unit = gru.END
    log_likelihood = 0.0
    for unit in units:
        if prev_unit == gru.END:
            state = np.zeros(3)
        input_proj = (
            weights.from_input @ weights.embeddings[prev_unit] + weights.gate_bias[:, 0]
        )
        hidden_proj = weights.from_state @ state
        update, reset = np.split(
            1 / (1 + np.exp(-2 * (input_proj[:6] + hidden_proj[:6]))), 2
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * hidden_proj[6:]
        )
        position = network.classes.seat_of_unit[unit]
        while position != NO_POSITION:
            class_index, offset = divmod(position, network.classes.size)
            log_likelihood += math.log(
                softmax(weights.output[class_index] @ [*state, 1])[offset]
            )
            position = network.classes.seat_of_class[class_index]
        prev_unit = unit
    return log_likelihood


def reference_base_scores(rows):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    tokenized_docs = [
        (doc_id, [*split_on_whitespace(lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    n_train_tokens = counts.total()
    smoothed_total = n_train_tokens + 0.1 * (len(counts) + 1)
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            t in counts for t in tokens
        ), n_train_tokens, score


def assert_base_scores(actual, rows):
    expected = sort_rows(reference_base_scores(rows))
    assert [row[:5] for row in sort_rows(actual)] == [row[:5] for row in expected]
    assert [row[5] for row in sort_rows(actual)] == pytest.approx(
        [row[5] for row in expected], 1e-9
    )


@pytest.mark.parametrize("units", [2, 16, 17, 31, 1000])
def test_hierarchical_softmax_probabilities_sum_to_one(units):
    rng = np.random.default_rng(units)
    mass = rng.integers(1, 9, units) ** 4.0
    classes = ClassHierarchy.by_mass(mass, 16)
    output_weights = rng.normal(0, 1, (len(classes.seat_of_class), 16, 4))
    output_weights[:, :, -1] = classes.log_shares(mass)

    def compute_probabilities(state):
        output_layer = HierarchicalSoftmax(
            classes, output_weights, np.tile(state, (units, 1)), np.arange(units)
        )
        return np.exp(output_layer.log_probabilities())

    assert compute_probabilities(np.zeros(3)) == pytest.approx(mass / mass.sum())
    assert compute_probabilities(rng.normal(0, 1, 3)).sum() == pytest.approx(1)


def test_expected_softmax_depth_is_below_entropy_plus_one():
    probs = 1 / np.arange(1, 100_001)
    probs /= probs.sum()
    depths = (
        ClassHierarchy.by_mass(probs, 16).paths(np.arange(len(probs))) != NO_POSITION
    ).sum(axis=0)
    assert probs @ depths < 1 - probs @ np.log(probs) / math.log(16)


def test_hidden_state_is_carried_across_windows(monkeypatch, flat):
    monkeypatch.setattr(gru, "TOKENS_AT_ONCE", 16)
    rng = np.random.default_rng(1)
    documents = [
        [*rng.integers(1, 7, length), gru.END] for length in (5, 0, 200, 5, 33)
    ]
    offsets = lengths_to_offsets(list(map(len, documents)))
    actual = NETWORK.log_likelihoods(
        flat, np.concatenate(documents).astype(int), offsets
    )
    assert actual == pytest.approx(
        [reference_gru_score(flat, units) for units in documents]
    )


def test_gradient_matches_finite_differences(flat):
    targets = np.array([[3, 1, 0, 6, 2], [4, 4, 5, 2, 0]]).T
    inputs = np.vstack([[gru.END, gru.END], targets[:-1]])
    gradient = np.zeros_like(flat)
    for matrix_name, rows, values in NETWORK.gradient(
        flat, inputs, targets, np.zeros((3, 2))
    )[0]:
        getattr(NETWORK.view(gradient), matrix_name)[rows] += values

    def loss(weights):
        return -sum(reference_gru_score(weights, sequence) for sequence in targets.T)

    numerical_gradient = [
        (loss(flat + delta) - loss(flat - delta)) / 2e-6
        for delta in np.eye(len(flat)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_counts_are_exact_for_any_listed_words_limit(spark):
    rng, vocabulary = random.Random(0), words(300, 0)
    rows = [(n, " ".join(rng.choices(vocabulary, range(300), k=n))) for n in range(100)]
    rows += edge_case_rows()
    low_limit_rows, high_limit_rows = (
        score_corpus(
            docs, in_fold(0, 10), LanguageModelConfig(min_count=20, listed_words=limit)
        ).collect()
        for docs, limit in [
            (make_documents_df(spark, rows), 60),
            (make_documents_df(spark, rows[::-1], 5), 100_000),
        ]
    )
    assert_base_scores(low_limit_rows, rows)
    assert_base_scores(high_limit_rows, rows)
    assert [row[6] for row in sort_rows(low_limit_rows)] == pytest.approx(
        [row[6] for row in sort_rows(high_limit_rows)]
    )
    assert all(-math.inf < row.score < 0 for row in low_limit_rows)


def test_learns_word_order_from_multiple_shards(spark):
    rng, cycle = random.Random(0), words(12, 0)
    rows = [(n, " ".join((cycle * 9)[n % 12 :][:96])) for n in range(400)]
    rows.append((-1, " ".join(rng.sample(cycle * 8, 96))))
    scored_df = score_corpus(
        make_documents_df(spark, rows),
        F.col("doc_id") <= 0,
        LanguageModelConfig(shard_tokens=10_000),
    )
    shuffled, ordered = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert ordered.score > ordered.base_score / 4
    assert shuffled.score < shuffled.base_score


def test_context_distinguishes_similar_words_outside_top_thousand(spark):
    rng = random.Random(0)
    common_words = [f"common{i}" for i in range(1100)]
    phrases = [*common_words, "red apple-x", "blue grape-x"]
    rows = [
        (doc_id, " ".join(rng.sample(phrases, len(phrases)))) for doc_id in range(300)
    ]
    rows += [(300, " ".join(common_words)), (-2, "red apple-x blue grape-x")]
    rows += [(-1, "red grape-x blue apple-x")]
    scored_df = score_corpus(make_documents_df(spark, rows), F.col("doc_id") < 0)
    original, swapped = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score > swapped.score + 0.3


def test_scores_match_reference_using_trained_weights(spark, monkeypatch):
    captured = []
    original_train = language_model.train

    def train_spy(encoded, network, vocabulary, settings):
        captured.extend(
            [
                network,
                vocabulary,
                original_train(encoded, network, vocabulary, settings),
            ]
        )
        return captured[-1]

    monkeypatch.setattr(language_model, "train", train_spy)
    rng, long_word = random.Random(0), "long" * 20
    rows = [(doc_id, " ".join(rng.choices(words(60, 0), k=9))) for doc_id in range(20)]
    rows += [(20, f"{long_word} {long_word} {long_word}"), (-1, f"unseen {rows[0][1]}")]
    scored_df = score_corpus(
        make_documents_df(spark, rows),
        F.col("doc_id") < 0,
        LanguageModelConfig(min_count=3, hidden=3),
    )
    scores, (network, vocabulary, flat_weights) = (
        dict(scored_df.select("doc_id", "score").collect()),
        captured,
    )
    counts = Counter(
        word for doc_id, text in rows if doc_id >= 0 for word in text.split()
    )

    def encode_word(word):
        return np.frombuffer(
            vocabulary.encode(pa.array([word]))[0][0], language_model.UNIT_DTYPE
        )[0]

    def prob_within_unit(word):
        if counts[word] >= 3:
            return 1
        same_unit_counts = [
            counts[other] + 0.1
            for other in counts
            if encode_word(other) == encode_word(word)
        ]
        return (counts[word] + 0.1) / (sum(same_unit_counts) + 0.1 / 256)

    frequent_words = [word for word in counts if counts[word] >= 3]
    assert long_word in frequent_words and set(map(encode_word, frequent_words)) == set(
        vocabulary.unit_of_word
    )
    for doc_id, text in rows:
        network_score = reference_gru_score(
            flat_weights, [*map(encode_word, text.split()), gru.END], network
        )
        within_unit_score = sum(
            math.log(prob_within_unit(word)) for word in text.split()
        )
        assert scores[doc_id] == pytest.approx(
            (network_score + within_unit_score) / math.log(10), 1e-5
        )


def test_scores_with_many_duplicate_rows_are_independent_of_partitioning(spark):
    rows = [(1, "again and again")] * 4000 + [
        (doc_id, " ".join(words(9, doc_id % 7))) for doc_id in range(90)
    ]
    single_partition_df, multi_partition_df = (
        score_corpus(docs, F.lit(False), LanguageModelConfig(shard_tokens=1)).select(
            "doc_id", "score"
        )
        for docs in (
            make_documents_df(spark, rows, 1),
            make_documents_df(spark, rows[::-1], 7),
        )
    )
    assert dict(single_partition_df.collect()) == pytest.approx(
        dict(multi_partition_df.collect())
    )


def test_empty_training_set_produces_finite_scores(spark):
    for row in score_corpus(
        make_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(True)
    ).collect():
        assert (row.n_known, row.train_tokens) == (0, 0)
        assert row.base_score == pytest.approx(0)
        assert -math.inf < row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    docs = queries.read_table(spark, sample_dir)
    assert_base_scores(scored_rows, docs.select("doc_id", "text").collect())
    held_out_rows = [row for row in scored_rows if row.held_out]
    gain_per_token = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain_per_token > 0.2
