import hashlib
import random
import time
from dataclasses import replace
from fractions import Fraction
from pathlib import Path

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gatebook import scratch
from gatebook.llm import line_dedup, line_signatures
from gatebook.llm.line_dedup import (
    EXHAUSTIVE_SEARCH,
    SimilarityConfig,
    SearchConfig,
    dedup_lines,
)
from gatebook.llm.queries import read_table
from tests.llm.corpus import (
    make_documents_df,
    find_connected_components,
    sort_rows,
    edge_case_rows,
    random_sentence,
    words,
)


def normalised(line):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def fingerprint(tokens):
    hashes = [xxh64_intdigest(word.encode(), 42) for word in set(tokens)]
    votes = [sum(digest >> bit & 1 for digest in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def anchors(tokens):
    hashes = [xxh64_intdigest(word.encode(), 42) for word in tokens] * 2
    keys = []
    for start in range(len(tokens) if len(tokens) > 3 else 0):
        key = 42
        for digest in hashes[start : start + 3]:
            key = xxh64_intdigest(digest.to_bytes(8, "little"), key)
        keys.append(key >> 16)
    return list(dict.fromkeys(keys))


def has_matching_block(left, right):
    diff_bits = fingerprint(left) ^ fingerprint(right)
    blocks = [range(64 * i // 10, 64 * (i + 1) // 10) for i in range(10)]
    return any(not any(diff_bits >> bit & 1 for bit in block) for block in blocks)


def reference_dedup_lines(rows, config):
    distinct_lines = {normalised(line) for _, text in rows for line in text.split("\n")}
    min_similarity = Fraction(str(config.min_similarity))

    def is_similar(left, right):
        max_len = max(len(left), len(right))
        threshold = min_similarity * max_len
        return (
            min(len(left), len(right)) >= threshold
            and max_len - edit_distance(left, right) >= threshold
        )

    groups = find_connected_components(filter(None, distinct_lines), is_similar)
    seen = set()
    result = []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if (tokens := normalised(line)) not in seen:
                retained_lines.append(line)
            seen |= groups.get(tokens, set())
        result.append((doc_id, "\n".join(retained_lines)))
    return result


def make_mutated_lines(count, seed):
    """Generate lines by replacing, deleting or inserting a word in an earlier line, sometimes shuffling it."""
    rng = random.Random(seed)
    lines = [words(length, length) for length in (6, 25, 40, 60)]
    for new_word in words(count, seed):
        line = list(rng.choice(lines))
        i = rng.randrange(len(line))
        line[i : i + 1] = rng.choice(
            [[new_word], [], [line[i], new_word], [line[i].upper() + ","]]
        )
        lines.append(
            rng.sample(line, len(line)) if rng.random() < 0.1 else line or [new_word]
        )
    return [" ".join(line) for line in rng.sample(lines, len(lines))]


@pytest.mark.parametrize(
    ("likeness", "seed", "crowd"),
    [
        (SimilarityConfig(), 3, 16),
        (SimilarityConfig(), 3, 1),
        (SimilarityConfig(0.9), 7, 2),
    ],
)
def test_exhaustive_search_matches_brute_force(
    spark, like_a_cluster, likeness, seed, crowd
):
    lines = make_mutated_lines(300, seed)
    rows = [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    expected = reference_dedup_lines(rows, likeness)
    deduped_df = dedup_lines(
        make_documents_df(spark, rows),
        likeness,
        replace(EXHAUSTIVE_SEARCH, crowd=crowd),
    )
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    retained_count = sum(len(text.split("\n")) for _, text in expected if text)
    assert 20 < retained_count < 0.9 * len(set(map(normalised, lines)))


def test_removes_lines_at_max_edit_distance_but_not_beyond(spark):
    rows, expected = [], []
    for length in (4, 5, 8, 9, 10, 14, 23, 50, 120):
        for edit_type in ("change", "drop", "add"):
            for extra_edits in (0, 1):
                line = [f"w{len(rows)}n{i}" for i in range(length)]
                variant = list(line)
                num_edits = length // (4 if edit_type == "add" else 5) + extra_edits
                for i in reversed(range(1, 2 * num_edits, 2)):
                    replacements = {
                        "change": [f"other{i}"],
                        "drop": [],
                        "add": [f"other{i}", line[i]],
                    }
                    variant[i : i + 1] = replacements[edit_type]
                expected.append((len(rows), [] if extra_edits else [1]))
                rows.append((len(rows), f"{' '.join(line)}\n{' '.join(variant)}"))
    deduped_df = dedup_lines(
        make_documents_df(spark, rows), search=EXHAUSTIVE_SEARCH
    ).select("doc_id", "removed_lines")
    assert sort_rows(deduped_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    ("least", "vocabulary"), [(0.8, "ab"), (0.4, "abcdefghijklmnop")]
)
def test_small_vocabulary_dedup_matches_brute_force(spark, least, vocabulary):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 16)))) for i in range(120)
    ]
    deduped_df = dedup_lines(
        make_documents_df(spark, rows),
        SimilarityConfig(min_similarity=least),
        EXHAUSTIVE_SEARCH,
    )
    expected = reference_dedup_lines(rows, SimilarityConfig(min_similarity=least))
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_default_search_matches_all_similar_lines_in_same_bucket(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "STRETCH", 8)
    lines = make_mutated_lines(300, 5)
    rows = [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    actual = (
        dedup_lines(make_documents_df(spark, rows)).select("doc_id", "text").collect()
    )
    assert sort_rows(actual) == sort_rows(
        reference_dedup_lines(rows, SimilarityConfig())
    )


def test_removes_near_duplicates_when_longest_words_or_all_blocks_differ(spark):
    pairs = []
    for doc_id, replacement in enumerate(["x", "averylongreplacement"] * 60):
        line = [f"w{doc_id}n{i}" for i in range(40)]
        pairs.append((line, [*(f"{replacement}{i}" for i in range(8)), *line[8:]]))
    assert 0 < sum(has_matching_block(*pair) for pair in pairs) < len(pairs)
    texts = ["\n".join(map(" ".join, pair)) for pair in pairs]
    actual = dedup_lines(make_documents_df(spark, enumerate(texts))).collect()
    assert [row.removed_lines for row in actual] == [[1]] * len(pairs)


def test_anchor_join_stays_small_when_lines_repeat_words_from_shared_passage(
    spark, monkeypatch
):
    original_join = line_dedup._LineMatcher._meetings
    join_counts = []

    def join_spy(matcher, left_df, right_df):
        join_counts.append(
            left_df.select("anchor").join(right_df.select("anchor"), "anchor").count()
        )
        return original_join(matcher, left_df, right_df)

    monkeypatch.setattr(line_dedup._LineMatcher, "_meetings", join_spy)
    passage = [f"p{i}" for i in range(200)]
    lines = [
        " ".join([*(f"w{doc_id}n{i}" for i in range(50)), passage[doc_id], *passage])
        for doc_id in range(200)
    ]
    assert dedup_lines(make_documents_df(spark, enumerate(lines))).filter(
        "text != ''"
    ).count() == len(lines)
    assert sum(join_counts) < len(lines)


def test_default_search_reaches_90_percent_recall_on_sample(spark, sample_dir):
    docs_df = read_table(spark, sample_dir)

    def collect_removed_lines(search):
        deduped_df = dedup_lines(docs_df, search=search)
        return set(deduped_df.select("doc_id", F.explode("removed_lines")).collect())

    first_occurrences = {}
    for doc_id, text in sorted(docs_df.select("doc_id", "text").collect()):
        for line_number, line in enumerate(text.split("\n")):
            first_occurrences.setdefault(normalised(line), (doc_id, line_number))
    actual = collect_removed_lines(SearchConfig())
    expected = collect_removed_lines(EXHAUSTIVE_SEARCH)
    near_duplicates = expected & set(first_occurrences.values())
    assert expected - near_duplicates <= actual <= expected
    assert len(actual & near_duplicates) >= 0.9 * len(near_duplicates) > 100


def test_templated_lines_and_dense_clusters_scale_linearly(spark, monkeypatch):
    original_verify = line_dedup._LineMatcher._verified
    original_join = line_dedup._LineMatcher._meetings
    pair_counts, join_counts = [], []

    def verify_spy(matcher, pairs_df, encoded_df):
        pair_counts.append(pairs_df.count())
        return original_verify(matcher, pairs_df, encoded_df)

    def join_spy(matcher, left_df, right_df):
        join_counts.append(
            left_df.select("anchor").join(right_df.select("anchor"), "anchor").count()
        )
        return original_join(matcher, left_df, right_df)

    monkeypatch.setattr(line_dedup._LineMatcher, "_verified", verify_spy)
    monkeypatch.setattr(line_dedup._LineMatcher, "_meetings", join_spy)
    prefix = " ".join(words(13, "template"))
    template_lines = [f"{prefix} a{i} b{i} c{i} d{i}" for i in range(1000)]
    cluster_lines = [" ".join([*words(30, "cluster"), f"own{i}"]) for i in range(1000)]
    deduped_df = dedup_lines(
        make_documents_df(spark, enumerate(template_lines + cluster_lines))
    )
    assert {row.doc_id for row in deduped_df.filter("text != ''").collect()} == set(
        range(1001)
    )
    assert sum(pair_counts) < 3000 and sum(join_counts) < 20_000


def test_searches_only_near_duplicates_and_cleans_up_shuffle_files(spark, monkeypatch):
    original_groups = line_dedup._LineMatcher.groups
    candidate_counts = []

    def groups_spy(matcher):
        candidate_counts.append(matcher.suspects.count())
        return original_groups(matcher)

    def list_shuffle_files():
        block_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            file
            for local_dir in block_manager.localDirsString()
            for file in Path(local_dir).rglob("*.data")
        }

    monkeypatch.setattr(line_dedup._LineMatcher, "groups", groups_spy)
    lines = [" ".join(f"w{doc_id}n{i}" for i in range(20)) for doc_id in range(50)]
    existing_files = list_shuffle_files()
    original_setting = spark.conf.get(scratch.CLEANUP_SETTING)
    deduped_df = dedup_lines(
        make_documents_df(spark, enumerate([*lines, *lines, f"{lines[0]} more"]))
    )
    deadline = time.monotonic() + 20
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert (candidate_counts, spark.conf.get(scratch.CLEANUP_SETTING)) == (
        [2],
        original_setting,
    )
    assert {row.doc_id for row in deduped_df.filter("text != ''").collect()} == set(
        range(50)
    )


def test_skips_shared_phrases_and_indexes_half_overlapping_lines_once(
    spark, monkeypatch
):
    original_rarest_runs = line_dedup._LineMatcher._rarest_runs
    search_counts = []

    def rarest_runs_spy(matcher, groups):
        entries_df = original_rarest_runs(matcher, groups)
        search_counts.append((matcher.suspects.count(), entries_df.count()))
        return entries_df

    monkeypatch.setattr(line_dedup._LineMatcher, "_rarest_runs", rarest_runs_spy)
    lines = [" ".join(f"a{i} b{i} c{i} {suffix}" for i in range(9)) for suffix in "xy"]
    lines += [" ".join(f"b{i} c{i} x v{i}" for i in range(9))]
    lines += [
        " ".join(f"{part}{i}" for part in ("half", suffix) for i in range(50))
        for suffix in "pq"
    ]
    assert dedup_lines(make_documents_df(spark, enumerate(lines))).filter(
        "text != ''"
    ).count() == len(lines)
    assert search_counts == [(2, 2)]


def test_normalize_line_collapses_separators_in_mixed_scripts(spark):
    # The garbled lines are synthetic test data.
    rng = random.Random(2)
    alphabet = "aZ7ß東٣\u0301\U0001d400\U0001f600    ,.-_\t\r\u00a0\x00"
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    normalized_col = line_signatures.normalize_line(F.col("text"))
    actual = (
        make_documents_df(spark, enumerate(lines))
        .orderBy("doc_id")
        .select(normalized_col)
        .collect()
    )
    assert [row[0] for row in actual] == [" ".join(normalised(line)) for line in lines]


def test_long_near_duplicates_are_compared_in_chunks(spark, monkeypatch):
    line = words(40_000, "long")
    variant = ["added", *line[:20_000], "changed", *line[20_001:-1]]
    pair_df = spark.createDataFrame(
        [(line, variant)], "one array<string>, other array<string>"
    )
    encoded_cols = [
        line_signatures.encode_words_as_chars(F.col(name), 0)
        for name in pair_df.columns
    ]
    monkeypatch.setattr(
        F, "call_function", lambda *_: F.raise_error("compared whole").cast("int")
    )
    assert pair_df.select(
        line_signatures.within_edit_distance(*encoded_cols, F.lit(8000))
    ).first()[0]


def test_signatures_match_reference(spark):
    lines = [
        "One",
        "two TWO, two three",
        "Größe, naïve 東京 42",
        random_sentence(70_000, 1),
    ]
    lines += [random_sentence(count, count) for count in (2, 5, 15, 16, 255, 256)]
    signatures_df = line_dedup.compute_line_signatures(
        make_documents_df(spark, [(1, "\n".join(lines))])
    ).orderBy("line")
    assert [
        (row.form, row.fingerprint % 2**64, row.anchors)
        for row in signatures_df.collect()
    ] == [
        (
            hashlib.md5(" ".join(tokens).encode()).digest(),
            fingerprint(tokens),
            anchors(tokens),
        )
        for tokens in map(normalised, lines)
    ]


def test_handles_edge_cases_and_keeps_first_occurrence(spark):
    long_line = words(40_000, "long")
    rows = [
        (1, "Hello, world!\n\n---\nhello world\nsecond\n---"),
        (2, "HELLO WORLD"),
        (3, "world hello\nclaimed"),
        (None, "claimed"),
        (4, " ".join(long_line)),
        (5, " ".join([*long_line[:-1], "changed"])),
    ]
    deduped_df = dedup_lines(make_documents_df(spark, [*edge_case_rows(), *rows]))
    assert sort_rows(
        deduped_df.select("doc_id", "text", "removed_lines").collect()
    ) == sort_rows(
        [
            *((doc_id, text, []) for doc_id, text in edge_case_rows()),
            (1, "Hello, world!\n\n---\nsecond\n---", [3]),
            (2, "", [0]),
            (3, "world hello", [1]),
            (None, "claimed", []),
            (4, rows[4][1], []),
            (5, "", [0]),
        ]
    )
