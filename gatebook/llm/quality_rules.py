"""Rule-based quality filtering: remove failing lines, then reject documents that lose too much.

All rules are row-level built-in expressions, so they need no shuffle or Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.llm.columns import let, text_or_empty, with_struct_fields

# In Java regexes, \s matches a space or the five control characters from tab to carriage return.
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"[.!?:;…。！？।؟][\p{Pe}\p{Pf}\p{Pi}\"']*\s*\z"
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"[|•·›→]|\s[/>]\s"

# A line consisting only of one of these labels is treated as a link or button.
NAVIGATION_LABELS = (
    "about us",
    "add to cart",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "login",
    "main menu",
    "menu",
    "next page",
    "previous page",
    "print this page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "sitemap",
    "skip to content",
    "skip to main content",
    "view all",
)
# A short line containing one of these phrases is treated as site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "javascript is disabled",
    "lorem ipsum",
    "powered by wordpress",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level rules."""

    # Lines with fewer words than this must end in terminal punctuation.
    fragment_words: int = 12
    max_symbol_share: float = 0.1
    max_loud_marks_per_word: float = 0.3
    # A menu has at least this many separators, with short entries between them.
    menu_separators: int = 2
    menu_entry_words: int = 4
    # Longer lines are treated as prose, even if they contain a boilerplate phrase.
    boilerplate_words: int = 40
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def apply_rules(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Clean each text line by line and flag whether the document is kept.

    Words are split on ASCII whitespace and lines on line feeds. Adds these document-level columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once;
    - ``base_failed``: the text has too few words or too many repeated words.

    And these columns from the line rules:

    - ``removed_lines``: the zero-based index and first violated rule of each failing line;
    - ``clean_text``: the remaining lines, including blank ones;
    - ``lost_share``: the fraction of characters removed;
    - ``kept``: not ``base_failed``, and ``lost_share`` is at most ``max_lost_share``.

    Null text is treated as empty: all counts are 0, ``clean_text`` is empty and the document is
    not kept. Texts are never truncated, rows are evaluated independently, and a value exactly at
    a threshold passes. Existing columns with these names are overwritten, and empty input yields
    empty output.
    """
    text = text_or_empty()
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")
    counts_df = with_struct_fields(
        docs, let(words, lambda tokens: _word_counts(text, tokens))
    )
    cleaned_df = with_struct_fields(
        counts_df, let(F.split(text, "\n"), lambda lines: _clean_lines(lines, rules))
    )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    removed_chars = F.length(text) - F.length("clean_text")
    return cleaned_df.withColumns(
        {
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "lost_share": F.zeroifnull(F.try_divide(removed_chars, F.length(text))),
        }
    ).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share)
    )


def first_violated_rule(line: Column, rules: QualityThresholds) -> Column:
    """Return the first violated rule: ``navigation``, ``boilerplate``, ``punctuation`` or null."""

    def classify_line(n_words: Column) -> Column:
        n_separators = _count_matches(line, MENU_SEPARATOR_PATTERN)
        is_menu = (n_separators >= rules.menu_separators) & (
            n_words - n_separators <= (n_separators + 1) * rules.menu_entry_words
        )
        is_nav_label = line.rlike(
            rf"(?i)\A[\s\p{{P}}]*+{_build_alternation_regex(rules.navigation_labels)}[\s\p{{P}}]*+\z"
        )
        has_boilerplate = line.rlike(
            rf"(?i)\b{_build_alternation_regex(rules.boilerplate_phrases)}\b"
        )
        is_short = n_words < rules.fragment_words
        is_fragment = is_short & ~F.right(F.rtrim(line), F.lit(16)).rlike(
            SENTENCE_END_PATTERN
        )
        has_excess_symbols = _count_matches(
            line, SYMBOL_PATTERN
        ) > rules.max_symbol_share * F.length(line)
        has_excess_punctuation = (
            _count_matches(line, REPEATED_PUNCTUATION_PATTERN)
            > rules.max_loud_marks_per_word * n_words
        )
        return (
            F.when(is_menu | (is_short & is_nav_label), "navigation")
            .when((n_words <= rules.boilerplate_words) & has_boilerplate, "boilerplate")
            .when(
                (n_words > 0)
                & (is_fragment | has_excess_symbols | has_excess_punctuation),
                "punctuation",
            )
        )

    return let(_count_matches(line, r"\S+"), classify_line)


def _build_alternation_regex(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _clean_lines(lines: Column, rules: QualityThresholds) -> Column:
    def build_result(violations: Column) -> Column:
        line_results = F.transform(
            violations, lambda rule, i: F.struct(i.alias("line"), rule.alias("rule"))
        )
        valid_lines = F.filter(lines, lambda _, i: violations[i].isNull())
        non_blank_lines = F.filter(lines, lambda line: line.rlike(r"\S"))
        n_duplicates = let(
            non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        )
        return F.struct(
            n_duplicates.cast("long").alias("n_dup_lines"),
            F.filter(line_results, lambda result: result.rule.isNotNull()).alias(
                "removed_lines"
            ),
            F.array_join(valid_lines, "\n").alias("clean_text"),
        )

    return let(
        F.transform(lines, lambda line: first_violated_rule(line, rules)), build_result
    )


def _word_counts(text: Column, words: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_matches(text, SYMBOL_PATTERN),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_words(words)
        ).otherwise(0),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, in O(n log n).

    Each trigram is encoded as a long, with its hash in the high bits and its position in the low
    bits. Sorting these finds the few candidate duplicates. Only the candidates are then sorted and
    compared by their text, so the count is exact despite hash collisions.
    """

    def encode_trigram(pos: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(words[pos], words[pos + 1], words[pos + 2]).cast("long"), 32
            )
            + pos
        )

    def decode_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.alias("window"), pos.alias("at"))

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    candidates = _filter_duplicates_by_key(keys, lambda key: F.shiftright(key, 32))
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, decode_trigram), lambda x: x["window"]
    )
    covered_positions = F.transform(
        duplicates["at"], lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is not unique. ``key`` must be their leading sort key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
