import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatebook.llm import line_screen


def collect_shared_runs(spark, lines, width):
    rows = [(node, len(line), " ".join(line)) for node, line in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "node long, length int, wording string")
    return dict(line_screen.count_shared_ngrams(lines_df, width).collect())


def reference_shared_runs(lines, width):
    ngrams = [
        [tuple((line * 2)[i : i + width]) for i in range(len(line))] for line in lines
    ]
    line_counts = Counter(ngram for line in ngrams for ngram in set(line))
    return Counter(
        node
        for node, line in enumerate(ngrams)
        for ngram in line
        if line_counts[ngram] > 1
    )


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 3000), (2, 60), (4, 8)])
def test_shared_ngram_counts_match_reference(spark, like_a_cluster, width, vocabulary):
    rng = random.Random(width)
    tokens = [f"{'é' * (i % 3)}{i * 7}" for i in range(vocabulary)]
    lines = [rng.choices(tokens, k=rng.randint(width, 30)) for _ in range(200)]
    lines.append(["said", "twice", "only", "here"] * 2)
    assert collect_shared_runs(spark, lines, width) == reference_shared_runs(
        lines, width
    )


def test_counts_common_passage_without_key_skew(spark, monkeypatch):
    original_spread = line_screen._spread
    max_key_counts = []

    def spread_spy(ngrams_df, hot_keys):
        keyed_df = original_spread(ngrams_df, hot_keys)
        max_key_counts.append(
            keyed_df.groupBy("run").count().agg(F.max("count")).first()[0]
        )
        return keyed_df

    monkeypatch.setattr(line_screen, "_spread", spread_spy)
    lines = [
        [*(f"p{i}" for i in range(200)), f"own{line_number}"]
        for line_number in range(3000)
    ]
    assert collect_shared_runs(spark, lines, 4) == reference_shared_runs(lines, 4)
    assert max(max_key_counts) <= 200
