from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from gatebook.llm import queries
from gatebook.llm.quality_rules import (
    QualityThresholds,
    apply_rules,
    first_violated_rule,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_sentence,
    split_on_whitespace,
    words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_counts(text):
    tokens = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    num_repeated_words = len({i + offset for i in repeat_starts for offset in range(3)})
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(tokens) < 50 or 100 * num_repeated_words > 50 * len(tokens),
    )


def test_base_counts_match_reference_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        (1, "a b c d a b c e A b c"),
        (2, "a\n\n\na\n a\na\n \n \n#*$%&|<>@"),
        (3, "a a a"),
        (4, "a a a a"),
        (5, "ab c d a bc d"),
        (6, "again " * 30_000),
        # Enough trigrams to cause 32-bit hash collisions.
        (7, " ".join(words(200_000, "collisions"))),
    ]
    actual = (
        apply_rules(make_documents_df(spark, rows))
        .select("doc_id", *BASE_COLUMNS)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_base_counts(text)) for doc_id, text in rows
    )


def test_reports_first_violated_rule_per_line(spark):
    # Synthetic web boilerplate and spam.
    expected = {
        "Home | News | Contact us": "navigation",
        "Shop > Shoes > Running": "navigation",
        "  Read more...": "navigation",
        "This site uses cookies.": "boilerplate",
        "© 2020 Example. All Rights Reserved.": "boilerplate",
        "Posted by admin": "punctuation",
        "win### big$$$ now***.": "punctuation",
        "BUY!! IT!! NOW!!": "punctuation",
        "They went home.": None,
        'She said, "read more."\r': None,
        "Really?! That took a very long time to happen.": None,
        "これは文です。": None,
        " ": None,
        random_sentence(30, 1)[:-1]: None,
        f"{random_sentence(50, 2)} The privacy policy changed.": None,
    }
    lines_df = make_documents_df(spark, list(enumerate(expected)))
    assert (
        dict(
            lines_df.select(
                "text", first_violated_rule(F.col("text"), QualityThresholds())
            ).collect()
        )
        == expected
    )


def test_removes_failing_lines_and_rejects_documents_with_excessive_loss(spark):
    valid_line = random_sentence(60, 1)
    nav_line = "Home | News | Sport | Weather"
    rows = [
        (1, f"{nav_line}\n{valid_line}\n\nSign in"),
        (2, "\n".join([valid_line, " | ".join(words(40, 2))])),
    ]
    accepted, rejected = (
        apply_rules(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert (accepted.clean_text, accepted.kept) == (f"{valid_line}\n", True)
    assert [tuple(line) for line in accepted.removed_lines] == [
        (0, "navigation"),
        (3, "navigation"),
    ]
    assert accepted.lost_share == pytest.approx(
        1 - (len(valid_line) + 1) / len(rows[0][1])
    )
    assert (rejected.clean_text, rejected.base_failed, rejected.kept) == (
        valid_line,
        False,
        False,
    )


def test_thresholds_are_inclusive(spark):
    repeated_words = words(15, 3)
    rows = [
        (1, random_sentence(50, 1)),
        (2, random_sentence(49, 2)),
        (3, " ".join([*repeated_words, *repeated_words, random_sentence(30, 4)])),
        (4, " ".join([*repeated_words, *repeated_words, random_sentence(29, 4)])),
        (5, None),
    ]
    actual = dict(
        apply_rules(make_documents_df(spark, rows)).select("doc_id", "kept").collect()
    )
    assert actual == {1: True, 2: False, 3: True, 4: False, 5: False}


def test_sample_results_match_reference_counts_and_labels(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc in queries.read_table(spark, sample_dir).collect():
        assert tuple(
            results_by_id[doc.doc_id][name] for name in BASE_COLUMNS
        ) == reference_base_counts(doc.text)
    labels = queries.read_table(spark, sample_dir, "labels").collect()
    eligible_labels = [
        label for label in labels if results_by_id[label.doc_id].n_words >= 50
    ]
    num_correct = sum(
        results_by_id[label.doc_id].kept == label.quality for label in eligible_labels
    )
    assert num_correct >= 0.98 * len(eligible_labels)


def line_fails(line):
    num_words = len(split_on_whitespace(line))
    thresholds = QualityThresholds()
    num_separators = len(regex.findall(r"[|•·›→]|[ \t-\r][/>][ \t-\r]", line))
    normalized = regex.sub(r"^[ \t-\r\p{P}]+|[ \t-\r\p{P}]+$", "", line).lower()
    last_char = regex.sub(r"[\p{Pe}\p{Pf}\p{Pi}\"']*[ \t-\r]*$", "", line[-40:])[-1:]
    has_boilerplate = any(
        regex.search(rf"\b{phrase}\b", normalized)
        for phrase in thresholds.boilerplate_phrases
    )
    return num_words > 0 and (
        (num_separators >= 2 and num_words - num_separators <= 4 * (num_separators + 1))
        or (
            num_words < 12
            and (
                normalized in thresholds.navigation_labels
                or last_char not in [*".!?:;…。！？।؟"]
            )
        )
        or (num_words <= 40 and has_boilerplate)
        or sum(map(line.count, "#*$%&|<>")) > 0.1 * len(line)
        or len(regex.findall("[!?]{2,}", line)) > 0.3 * num_words
    )


def test_sample_filtering_matches_reference(spark, sample_dir):
    results = apply_rules(queries.read_table(spark, sample_dir)).collect()
    for row in results:
        expected_text = "\n".join(
            line for line in row.text.split("\n") if not line_fails(line)
        )
        within_loss_limit = (len(row.text) - len(expected_text)) / len(row.text) <= 0.3
        assert row.clean_text == expected_text
        assert row.kept == (
            within_loss_limit and not reference_base_counts(row.text)[-1]
        )
    assert {row.kept for row in results if not row.base_failed} == {True, False}
