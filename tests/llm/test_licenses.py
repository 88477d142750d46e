import random
import re
from re import _parser

import pytest

from gatebook.llm import queries
from gatebook.llm.licenses import (
    CONFIDENCE_BY_KIND,
    Detection,
    Rule,
    resolve_overlaps,
    scan,
    load_default_rules,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    tokenize_words,
    random_sentence,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def expand_pattern(parsed):
    """Expand a parsed regex into strings for every branch, with and without optional parts."""
    phrases = [""]
    for opcode, value in parsed:
        match opcode.name:
            case "LITERAL":
                suffixes = [chr(value)]
            case "IN":
                kind, first = value[0]
                suffixes = [chr(first[0] if kind.name == "RANGE" else first)]
            case "BRANCH":
                suffixes = [
                    phrase for branch in value[1] for phrase in expand_pattern(branch)
                ]
            case "MAX_REPEAT" | "MIN_REPEAT":
                suffixes = expand_pattern(value[2]) + [""] * (value[0] == 0)
            case _:
                suffixes = [""]
        phrases = [phrase + suffix for phrase in phrases for suffix in suffixes]
    return phrases


def test_every_rule_variant_passes_keyword_prefilter(spark):
    rules = load_default_rules()
    rows = [
        (index, phrase)
        for index, rule in enumerate(rules)
        for phrase in expand_pattern(
            _parser.parse(rule.pattern.replace(r"\S+", "word"))
        )
    ]
    assert len(rules) > 250
    for row in scan(make_documents_df(spark, rows)).collect():
        assert re.fullmatch(rules[row.doc_id].pattern, row.text)
        assert row.doc_id in [detection.rule for detection in row.detections], row.text


def test_assigns_most_specific_label_to_notices(spark):
    # Synthetic file headers and footers.
    expected = {
        "// SPDX-License-Identifier: GPL-3.0-or-later": (["gpl-3"], 1.0),
        "Licensed under the GNU General Public License, version 3.": (["gpl-3"], 0.9),
        "See the GNU General\n * Public License for details.": (["gpl"], 0.7),
        "GNU Lesser General Public License v2.1": (["lgpl-2.1"], 0.9),
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": (["cc-by-nc-sa"], 0.95),
        "Photo: CC BY-NC-SA 4.0": (["cc-by-nc", "cc-by-nc-sa"], 0.9),
        "Released under the MIT License. All rights reserved.": (
            ["mit", "proprietary"],
            0.9,
        ),
        "Tous droits réservés.": (["proprietary"], 0.9),
        "Er kam mit dem Zug; permit license holders only.": ([], 0.0),
        f"{random_sentence(100_000, 1)} BSD 3-Clause License": (["bsd-3-clause"], 0.9),
    }
    actual = scan(make_documents_df(spark, list(enumerate(expected)))).collect()
    assert {row.text: (row.labels, row.score) for row in actual} == expected


def test_resolves_overlaps_by_containment_then_priority():
    def get_unsuppressed_rules(*spans):
        detections = [
            Detection(*span[:2], "", span[2], rule) for rule, span in enumerate(spans)
        ]
        return sorted(
            detection.rule
            for detection in resolve_overlaps(detections)
            if not detection.suppressed
        )

    assert get_unsuppressed_rules((2, 4, "name"), (0, 6, "name")) == [1]
    assert get_unsuppressed_rules((2, 4, "tag"), (0, 6, "name")) == [0]
    assert get_unsuppressed_rules((0, 4, "name"), (3, 5, "notice")) == [1]
    assert get_unsuppressed_rules((0, 4, "name"), (0, 4, "name")) == [0]
    assert get_unsuppressed_rules((0, 4, "name"), (4, 6, "name")) == [0, 1]


def test_rejects_unknown_rule_kind(spark):
    with pytest.raises(ValueError, match="rumour"):
        scan(
            make_documents_df(spark, []),
            [Rule("own", "rumour", ("own",), "own licence")],
        )


def test_report_counts_every_base_phrase(spark, sample_dir, tmp_path):
    rows = [
        *edge_case_rows(),
        *queries.read_table(spark, sample_dir).select("doc_id", "text").collect(),
        (-1, "CC-BY-NC cc by nc; UNDER THE MIT LICENSE, Apache License (version 2.0)"),
        (-2, "acc by nc, cc by ncé, apache license version 20"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        tokens = tokenize_words(text)
        labels_by_position = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(tokens))
            if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        return (
            doc_id,
            len(tokens),
            len(labels_by_position),
            *position_bounds,
            ",".join(sorted(set(labels_by_position.values()))),
        )

    report = queries.license_report(spark, str(tmp_path)).collect()
    assert sort_rows(row[:6] for row in report) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)


def reference_license_labels(text, rules):
    normalised = f" {' '.join(tokenize_words(text))} "
    matches = []
    for index, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised):
            start, end = (normalised.count(" ", 0, offset) for offset in match.span())
            priority = CONFIDENCE_BY_KIND[rule.kind], end - start, -index, -start
            matches.append((priority, set(range(start, end))))
    outermost = [
        (priority, span)
        for priority, span in matches
        if not any(
            span <= other_span and priority < other_priority
            for other_priority, other_span in matches
        )
    ]
    unsuppressed = []
    for priority, span in sorted(outermost, reverse=True):
        unsuppressed += (
            []
            if any(span & selected_span for _, selected_span in unsuppressed)
            else [(priority, span)]
        )
    selected_rules = [
        rules[-priority[2]]
        for priority, span in matches
        if (priority, span) in unsuppressed
    ]
    selected_rules += [
        rules[-priority[2]]
        for priority, _ in matches
        if rules[-priority[2]].kind == "base"
    ]
    return sorted({rule.label for rule in selected_rules})


def test_labels_match_brute_force(spark):
    rules = load_default_rules()
    rng = random.Random(0)
    phrases = [
        rng.choice(expand_pattern(_parser.parse(rule.pattern))) for rule in rules
    ]
    rows = [
        (doc_id, " ".join([phrase, *rng.sample(phrases, 3)]))
        for doc_id, phrase in enumerate(phrases)
    ]
    assert dict(
        scan(make_documents_df(spark, rows)).select("doc_id", "labels").collect()
    ) == {doc_id: reference_license_labels(text, rules) for doc_id, text in rows}
