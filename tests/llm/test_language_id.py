from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatebook.llm import language_id, queries
from gatebook.llm.chain import forward_backward
from gatebook.llm.columns import in_fold
from gatebook.llm.ragged import lengths_to_offsets
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_sentence,
)
from tests.llm.features import gram_hash, grams

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiklmn", "bb": "aourstv", "cc": "eäöüßzk"}


@pytest.fixture(scope="module")
def model(spark):
    langs = list(ALPHABETS) * 20
    rows = [
        (n, random_sentence(40, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    return language_id.fit(
        make_documents_df(spark, [*rows, (100, None, "aa"), (101, "no label", None)])
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([3, 0, 1, 5, 3])
    emissions = rng.normal(0, 2, (12, 3))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions = list(range(start, end))
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        path_weights = np.exp([emissions[positions, path].sum() for path in paths])
        path_weights *= np.exp(
            [transitions[path[:-1], path[1:]].sum() for path in paths]
        )
        for path, prob in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += prob
            for prev_label, next_label in pairwise(path):
                transition_counts[prev_label, next_label] += prob
    actual_marginals, actual_transition_counts = forward_backward(
        emissions, transitions, offsets
    )
    assert actual_marginals == pytest.approx(marginals, abs=1e-5)
    assert actual_transition_counts == pytest.approx(transition_counts, abs=1e-5)


def test_detects_language_switches_within_text(spark, model):
    passages = [("aa", 20), ("cc", 10), ("bb", 30)]
    text = " 42 ".join(
        random_sentence(count, "new", ALPHABETS[lang]) for lang, count in passages
    )
    row = language_id.identify_languages(
        make_documents_df(spark, [(1, text.title())]), model
    ).first()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.5, abs=0.02))
    assert list(map(tuple, row.lang_spans)) == [
        ("aa", 0, 20),
        ("cc", 20, 30),
        ("bb", 30, 60),
    ]
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *edge_case_rows(),
        (1, "123 — … 😀"),
        (2, "東"),
        (3, random_sentence(60_000, 3, ALPHABETS["bb"])),
    ]
    predictions = language_id.identify_languages(
        make_documents_df(spark, rows, len(rows)), model
    ).collect()
    assert len(predictions) == len(rows)
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred not in ALPHABETS
    } == {900: 0, 901: 0, 902: 0, 1: 0}
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (predictions[0].lang_pred, predictions[-1].lang_pred) == ("und", "bb")


def test_all_texts_are_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, edge_case_rows())
    predictions_df = language_id.identify_languages(docs, language_id.fit(docs)).select(
        "lang_pred", "score"
    )
    assert set(map(tuple, predictions_df.collect())) == {("und", 0)}


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_table(spark, sample_dir)
    true_labels = dict(docs.select("doc_id", "lang").collect())
    predictions = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)

    masked_df = docs.withColumn(
        "lang", F.when(in_fold(1, 3), "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sort_rows(
        queries.document_languages(spark, str(tmp_path)).collect()
    ) == sort_rows(predictions)


def enumerate_labeling_probabilities(model, text):
    """Return the probability of every possible label sequence for the words in a short text."""
    lexicon = dict(zip(model.lexicon.to_pylist(), model.lexicon_hashes.tolist()))
    emissions = []
    for word in text.split():
        ngrams = [gram for gram in grams(word, 4) if len(gram) <= 3 or " " in gram]
        hashes = [lexicon.get(word.encode(), 0), *map(gram_hash, ngrams)]
        buckets = [digest >> 64 - model.settings.bucket_bits for digest in hashes]
        emissions.append(model.weights[buckets].astype(float).sum(axis=0))
    path_weights = {
        path: np.exp(
            sum(scores[label] for scores, label in zip(emissions, path))
            + sum(float(model.transitions[transition]) for transition in pairwise(path))
        )
        for path in product(range(len(model.languages)), repeat=len(emissions))
    }
    return {
        path: weight / sum(path_weights.values())
        for path, weight in path_weights.items()
    }


def test_predictions_match_brute_force(spark, model):
    texts = ["a", "ake eak", "kea aes ek zak", "tao kek ea"]
    for row in language_id.identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        path_probs = enumerate_labeling_probabilities(model, row.text).items()
        lang_fractions = [
            sum(prob * path.count(label) / len(path) for path, prob in path_probs)
            for label in range(3)
        ]
        assert row.lang_pred == model.languages[np.argmax(lang_fractions)]
        assert row.score == pytest.approx(max(lang_fractions), abs=1e-5)


def test_training_step_matches_finite_difference_gradient(monkeypatch):
    monkeypatch.setattr(language_id, "_splice", lambda *_: np.arange(4))
    config = language_id.LanguageIdConfig(bucket_bits=4, lexicon_count=2)
    true_labels = (0, 0, 1, 1)
    initial_model, updated_model = (
        language_id.train(
            pa.array(["ab ab", "cd abe"]), ["x", "y"], replace(config, steps=steps)
        )
        for steps in (0, 1)
    )

    def log_likelihood(**overrides):
        return np.log(
            enumerate_labeling_probabilities(
                replace(initial_model, **overrides), "ab ab cd abe"
            )[true_labels]
        )

    for name in ("weights", "transitions"):
        initial_params = getattr(initial_model, name).astype(float)
        deltas = np.eye(initial_params.size).reshape(-1, *initial_params.shape) * 1e-6
        perturbed_scores = np.array(
            [log_likelihood(**{name: initial_params + delta}) for delta in deltas]
        )
        gradient = (perturbed_scores - log_likelihood()) / 1e-6
        expected_update = config.learning_rate * gradient / np.sqrt(1 + gradient**2)
        assert getattr(updated_model, name).ravel() == pytest.approx(
            expected_update, abs=1e-4
        )


def test_ties_are_broken_by_language_name(spark):
    untrained_model = language_id.train(
        pa.array(["b", "a"]), ["zz", "mm"], language_id.LanguageIdConfig(steps=0)
    )
    row = language_id.identify_languages(
        make_documents_df(spark, [(1, "any words")]), untrained_model
    ).first()
    assert (row.lang_pred, row.score) == ("mm", 0.5)
