import duckdb
import numpy as np
import pytest

from gatebook.llm import queries
from gatebook.llm.decontamination import find_contamination
from gatebook.llm.wu_manber import WuManber
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    tokenize_words,
    words,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_decontaminate(rows, items):
    ngram_index = {}
    for item_id, text in items:
        tokens = tokenize_words(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        tokens = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, matched_ids)
        ), is_contaminated


@pytest.mark.parametrize("length", [1, 2, 3, 5, 13])
def test_wu_manber_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    codes, text = rng.integers(0, 2, 300), rng.integers(0, 2, 5000)
    text[rng.integers(0, 5000, 100)] = -1
    starts = rng.choice(300 - length, 40, replace=False)
    batches = WuManber(codes, starts, length).search(text)
    patterns, text = [
        codes[start : start + length].tolist() for start in starts
    ], text.tolist()
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text[start : start + length] == pattern
    ]


def test_most_shift_table_entries_have_max_shift():
    matcher = WuManber(np.arange(1000), np.arange(0, 980, 20), 13)
    assert np.mean(matcher.shift == 11) > 0.9


@pytest.mark.parametrize("part_bytes", [8 << 20, 300])
def test_contamination_matches_reference(spark, part_bytes):
    item_words = words(40, 1)
    other_words = words(20, 2)
    filler = words(300, 3)
    items = [
        (10, " ".join(item_words)),
        (10, " ".join(item_words)),
        (9, " ".join(item_words[20:] + other_words)),
        (2, "Three short words"),
        (3, "so so"),
        (4, "école"),
        (5, None),
        (6, "?!"),
        (None, "an item without id"),
    ]
    rows = [
        *edge_case_rows(),
        (1, ",\n".join(item_words).upper()),
        (2, " ".join(item_words[:12])),
        (3, " ".join(item_words[12:25])),
        (4, " ".join(filler[:247] + item_words[:13])),
        (5, " ".join(filler[:248] + item_words[:13])),
        (
            6,
            " ".join(item_words[:15] + ["x"] + item_words[15:] + other_words[:3])
            + " three-short-words",
        ),
        (7, "here is an item without id; three short"),
        (8, "words"),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        part_bytes=part_bytes,
    )
    expected = list(reference_decontaminate(rows, items))
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == sort_rows(expected)
    assert [row[-1] for row in expected[-8:-3]] == [True, False, True, True, False]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        make_documents_df(spark, edge_case_rows()), make_benchmark_df(spark, [])
    )
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == sort_rows(
        reference_decontaminate(edge_case_rows(), [])
    )


def test_sample_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(queries.CONTAMINATION_REPORT_SQL).fetchall()
    assert sort_rows(
        queries.contamination_report(spark, sample_dir).collect()
    ) == sort_rows(expected)
    assert any(row[-1] for row in expected)
