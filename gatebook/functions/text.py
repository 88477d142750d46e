"""Column expressions for normalizing manually entered labels."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatebook.functions.arithmetic import as_column

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_OR_SEPARATOR_PATTERN = r"\p{L}[\p{L}\p{M}]*|\P{L}+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def map_label(label: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up a label in a small literal map, returning null if it is not found."""
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(
        *[F.lit(part) for entry in mapping.items() for part in entry]
    )
    return F.try_element_at(map_col, label)


def standardize_case(
    text: Column | str, minor_words: Sequence[str] = ("of",)
) -> Column:
    """Strip whitespace and convert to title case, keeping ``minor_words`` lowercase.

    Unlike ``initcap``, this treats any non-letter, such as a hyphen or an apostrophe, as a word
    boundary.
    """

    def capitalize(word: Column) -> Column:
        lowered = F.lower(word)
        initial = F.substring(word, 1, 1)
        # Lowercase the whole word to preserve position-dependent forms, such as a final sigma.
        rest = F.substr(lowered, F.length(F.lower(initial)) + 1)
        capitalized = F.concat(F.initcap(initial), rest)
        return F.when(lowered.isin(*minor_words), lowered).otherwise(capitalized)

    tokens = F.regexp_extract_all(strip(text), F.lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    # Fast path: most names are already title case, and one match is far cheaper than tokenizing.
    minor_pattern = (
        "|".join(re.escape(word.capitalize()) for word in minor_words) or "(?!)"
    )
    word_pattern = rf"(?!(?:{minor_pattern})\b)[A-Z][a-z]*+"
    is_title_case = as_column(text).rlike(rf"\A{word_pattern}(?: {word_pattern})*+\z")
    title_cased = F.array_join(F.transform(tokens, capitalize), "")
    return F.when(is_title_case, as_column(text)).otherwise(title_cased)


def canonicalize_labels(text: Column | str, aliases: Mapping[str, str]) -> Column:
    """Normalize whitespace and map known aliases to their canonical labels, ignoring case."""
    whitespace = r"\p{IsWhite_Space}"
    label = F.trim(F.regexp_replace(text, f"{whitespace}+", " "))
    for alias, canonical in aliases.items():
        alias_pattern = f"{whitespace}++".join(map(re.escape, alias.split()))
        matches_alias = as_column(text).rlike(
            rf"(?iu)\A{whitespace}*+{alias_pattern}{whitespace}*+\z"
        )
        label = F.when(matches_alias, canonical).otherwise(label)
    return label
