"""Licence notice detection using ordered signature rules.

Each text is normalised to its words (digits, letters and non-ASCII characters, with A to Z
lower-cased) joined by single spaces, so punctuation, comment markers and line breaks do not affect
matching. A rule's pattern is only evaluated on texts that contain its keywords.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from importlib import resources
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.llm.words import (
    NOT_ALPHANUMERIC,
    add_text_features,
    lookup_vocab_indices,
    join_with_spaces,
    split_words,
)

DETECTIONS_SCHEMA = (
    "n_words long, detections array<struct<"
    "start: long, end: long, label: string, kind: string, rule: int, suppressed: boolean>>"
)

# Confidence score for each kind of evidence. Higher confidence takes priority.
CONFIDENCE_BY_KIND = {
    "hint": 0.4,
    "name": 0.7,
    "base": 0.8,
    "notice": 0.9,
    "address": 0.95,
    "text": 0.99,
    "tag": 1.0,
}


@dataclass(frozen=True)
class Rule:
    """A regex over whole normalised words. Every match must contain all the ``keywords``."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str


class Detection(NamedTuple):
    """A match spanning the words ``start:end``; ``rule`` is the index of the matching rule."""

    start: int
    end: int
    label: str
    kind: str
    rule: int
    suppressed: bool = False


def load_default_rules() -> list[Rule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    source = (
        resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )
    lines = (
        line.split(maxsplit=3)
        for line in source.splitlines()
        if line[:1] not in ("", "#")
    )
    return [
        Rule(label, kind, tuple(keywords.split("+")), pattern)
        for label, kind, keywords, pattern in lines
    ]


def scan(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scan each full text for licences, using the default rules if none are given. Adds:

    - ``n_words``;
    - ``detections``: all matches sorted by position, each with a half-open range of word positions
      and a flag for whether :func:`resolve_overlaps` suppressed it;
    - ``labels``: the sorted, distinct labels of the retained matches, meaning those that are
      unsuppressed or of kind ``base``;
    - ``score``: the highest confidence among the retained matches, or 0 if there are none.

    A null text is treated as empty and has no labels. Rows are scanned independently, regardless
    of ids or duplicates. Existing columns with these names are overwritten, and empty input
    produces empty output.
    """
    scanner = _LicenseScanner(load_default_rules() if rules is None else rules)
    retained = F.filter(
        "detections", lambda found: ~found.suppressed | (found.kind == "base")
    )
    confidence = F.create_map(
        *[F.lit(value) for entry in CONFIDENCE_BY_KIND.items() for value in entry]
    )
    max_confidence = F.array_max(
        F.transform(retained, lambda found: confidence[found.kind])
    )
    return add_text_features(docs, DETECTIONS_SCHEMA, scanner.scan).withColumns(
        {
            "labels": F.sort_array(F.array_distinct(retained.label)),
            "score": F.zeroifnull(max_confidence),
        }
    )


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Sort detections by position and mark the superseded ones as suppressed.

    A detection is suppressed if it is contained in a longer one of equal or higher priority.
    Remaining overlaps are resolved by highest confidence, then longest span, then earliest rule.
    """
    ordered = sorted(
        detections,
        key=lambda found: (found.start, -found.end, *_detection_sort_key(found)),
    )
    max_end_by_priority = defaultdict(int)
    outermost = []
    for detection in ordered:
        priority = CONFIDENCE_BY_KIND[detection.kind]
        if not any(
            end >= detection.end
            for level, end in max_end_by_priority.items()
            if level >= priority
        ):
            outermost.append(detection)
        max_end_by_priority[priority] = max(
            max_end_by_priority[priority], detection.end
        )

    covered_positions, retained = set(), set()
    for detection in sorted(outermost, key=_detection_sort_key):
        if covered_positions.isdisjoint(range(detection.start, detection.end)):
            covered_positions.update(range(detection.start, detection.end))
            retained.add(detection)
    return [
        detection._replace(suppressed=detection not in retained)
        for detection in ordered
    ]


def _detection_sort_key(found: Detection) -> tuple[float, int, int]:
    return -CONFIDENCE_BY_KIND[found.kind], found.start - found.end, found.rule


class _LicenseScanner:
    """Matches texts against compiled rules, which are indexed by their first keyword."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        if unknown_kinds := {rule.kind for rule in rules} - CONFIDENCE_BY_KIND.keys():
            raise ValueError(f"Unknown kinds of rule: {sorted(unknown_kinds)}")
        keywords = sorted({word for rule in rules for word in rule.keywords})
        self.keywords = pa.array(
            [word.encode() for word in keywords], pa.large_binary()
        )
        self.gated = defaultdict(list)
        for index, rule in enumerate(rules):
            required_ids = [keywords.index(word) for word in rule.keywords]
            pattern = re.compile(f" (?:{rule.pattern})(?= )".encode())
            self.gated[required_ids[0]].append(
                (index, rule, set(required_ids), pattern)
            )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Detection]]]:
        """Compute the ``DETECTIONS_SCHEMA`` columns for a batch of texts."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        keyword_ids = lookup_vocab_indices(words.values, self.keywords)
        hit_positions = np.flatnonzero(keyword_ids >= 0)
        text_indices = words.bounds.searchsorted(hit_positions, "right") - 1
        hits = zip(text_indices.tolist(), keyword_ids[hit_positions].tolist())

        detections = [[] for _ in range(len(texts))]
        for text_index, text_hits in groupby(hits, key=lambda hit: hit[0]):
            text_words = words.values[
                words.bounds[text_index] : words.bounds[text_index + 1]
            ]
            detections[text_index] = resolve_overlaps(
                self._matches(text_words, {keyword_id for _, keyword_id in text_hits})
            )
        return words.counts, detections

    def _matches(self, words: pa.Array, present_ids: set[int]) -> Iterable[Detection]:
        normalised, space_offsets = join_with_spaces(words)
        for keyword_id in present_ids:
            for index, rule, required_ids, pattern in self.gated[keyword_id]:
                if required_ids <= present_ids:
                    for match in pattern.finditer(normalised):
                        start, end = space_offsets.searchsorted(match.span()).tolist()
                        yield Detection(start, end, rule.label, rule.kind, index)
