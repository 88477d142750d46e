import zlib
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from gatebook.llm import quality_classifier, queries
from gatebook.llm.sampling import collect_training_sample
from gatebook.llm.subwords import WordCharacters
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_sentence,
    split_on_whitespace,
    words,
)
from tests.llm.features import gram_hash, grams, word_hash


def make_labels_df(spark, rows, label_col="quality"):
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


def test_char_ngram_hashes_are_consistent_and_unique():
    vocabulary = ["a", "ab", "abab", "東京é", "bé", "ba"]
    word_chars = WordCharacters(
        pa.array([word.encode() for word in vocabulary], pa.large_binary())
    )
    assert len(set(word_chars.word_hashes())) == len(vocabulary)
    for length, ngrams in enumerate(word_chars.grams(2, 5), start=2):
        expected = [
            (index, f" {word} "[start : start + length])
            for index, word in enumerate(vocabulary)
            for start in range(len(word) + 3 - length)
        ]
        ngram_texts = [gram for _, gram in expected]
        assert list(zip(ngrams.words, ngrams.is_affix)) == [
            (i, " " in gram) for i, gram in expected
        ]
        assert (
            len(set(zip(ngram_texts, ngrams.hashes)))
            == len(set(ngram_texts))
            == len(set(ngrams.hashes))
        )


def test_training_sample_is_bounded_untruncated_and_deterministic(spark):
    rows = [(n, random_sentence(20, n)) for n in range(100)] + [
        (100, "x" * 10_000),
        (None, "no id"),
    ]
    labels_df = make_labels_df(
        spark, [(n, n % 2 or None) for n in range(200)] * 2 + [(100, 1)], "label"
    )
    texts, classes = collect_training_sample(
        make_documents_df(spark, rows), labels_df, 40, 2000
    )
    assert 1800 < sum(map(len, texts.to_pylist())) <= 2000
    assert set(texts.to_pylist()) <= {text for _, text in rows[1:100:2]}
    assert collect_training_sample(
        make_documents_df(spark, rows[::-1] * 2, 5), labels_df, 40, 2000
    ) == (texts, classes)
    assert (
        len(
            collect_training_sample(
                make_documents_df(spark, rows), labels_df, 40, 10**6
            )[0]
        )
        == 40
    )


def test_balanced_sample_includes_minority_class(spark):
    docs_df = make_documents_df(spark, [(n, str(n)) for n in range(2000)])
    labels_df = make_labels_df(spark, [(n, int(n < 3)) for n in range(2000)], "label")
    assert (
        sorted(collect_training_sample(docs_df, labels_df, 20, 1000, balanced=True)[1])
        == [0] * 17 + [1] * 3
    )


def test_subword_features_generalize_to_unseen_words(spark):
    # Synthetic spam: no word repeats, so only character n-grams can identify it.
    rows = [
        (n, random_sentence(30, n) if n % 2 else "$$$ ".join(words(30, n)))
        for n in range(120)
    ]
    docs_df = make_documents_df(spark, [*rows, *edge_case_rows()])
    labels = [(n, n % 2) for n in range(80)] + [
        (900, 1),
        (901, None),
        (903, 7),
        (None, 0),
    ]
    model = quality_classifier.fit(docs_df, make_labels_df(spark, labels))
    predictions = quality_classifier.score(docs_df, model).collect()
    assert [row.predicted for row in predictions[80:120]] == [0, 1] * 20
    assert len(predictions) == 120 + len(edge_case_rows())
    assert all(0 <= row.score <= 1 for row in predictions)
    bias_only_score = np.exp(model.bias[1]) / np.exp(model.bias).sum()
    assert [row.score for row in predictions[120:123]] == pytest.approx(
        [bias_only_score] * 3
    )


def test_scores_are_neutral_without_labels(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    scored_df = quality_classifier.score(
        docs_df, quality_classifier.fit(docs_df, make_labels_df(spark, []))
    )
    assert set(map(tuple, scored_df.select("score", "predicted").collect())) == {
        (0.5, 1)
    }


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1)
        for n, row in predictions.items()
    )
    labels = queries.read_table(spark, sample_dir, "labels").collect()
    is_correct = [
        predictions[x.doc_id].predicted == x.quality
        for x in labels
        if predictions[x.doc_id].held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

    flipped_labels = [
        (x.doc_id, x.quality ^ predictions[x.doc_id].held_out) for x in labels
    ]
    make_labels_df(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, sample_dir).write.parquet(f"{tmp_path}/documents.parquet")
    rescored_rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert {row.doc_id: row for row in rescored_rows} == predictions


SMALL_SETTINGS = quality_classifier.ClassifierConfig(bucket_bits=6, dimensions=3)


def get_feature_indices(text):
    tokens = split_on_whitespace(text)
    hashes = [
        digest
        for word in tokens
        for digest in [word_hash(word), *map(gram_hash, grams(word, 4))]
    ]
    num_adjacent_repeats = sum(
        word == next_word for word, next_word in pairwise(tokens)
    )
    return [digest >> 58 for digest in hashes] + [64] * num_adjacent_repeats


def reference_score(model, text):
    indices = get_feature_indices(text)
    mean_embedding = model.embeddings[indices].astype(float).sum(axis=0) / max(
        len(indices), 1
    )
    exp_logits = np.exp(mean_embedding @ model.output + model.bias)
    return exp_logits[1] / exp_logits.sum()


def test_scores_match_reference(spark):
    rng = np.random.default_rng(0)
    model = quality_classifier.QualityModel(
        SMALL_SETTINGS, *map(rng.standard_normal, [(65, 3), (3, 2), 2])
    )
    rows = [row for row in edge_case_rows() if row[0] != 905]
    for row in quality_classifier.score(
        make_documents_df(spark, rows), model
    ).collect():
        assert row.score == pytest.approx(reference_score(model, row.text))


def test_training_step_matches_finite_difference_gradient():
    text = "so so good, naïvely"
    initial_model, updated_model = (
        quality_classifier.train(
            pa.array([text]), [1], replace(SMALL_SETTINGS, steps=steps)
        )
        for steps in (0, 1)
    )

    def estimate_gradient(param_name):
        weights = getattr(initial_model, param_name).astype(float)
        perturbations = np.eye(weights.size).reshape(-1, *weights.shape) * 1e-6
        scores = [
            reference_score(
                replace(initial_model, **{param_name: weights + delta}), text
            )
            for delta in perturbations
        ]
        return (
            np.log(
                np.reshape(scores, weights.shape) / reference_score(initial_model, text)
            )
            / 1e-6
        )

    feature_freqs = np.bincount(get_feature_indices(text)) / len(
        get_feature_indices(text)
    )
    learning_rate = SMALL_SETTINGS.embedding_rate / (feature_freqs @ feature_freqs)
    assert updated_model.embeddings == pytest.approx(
        learning_rate * estimate_gradient("embeddings"), abs=1e-4
    )
    assert updated_model.bias == pytest.approx(
        SMALL_SETTINGS.output_rate * estimate_gradient("bias"), abs=1e-7
    )
