"""Built-in expressions that reduce a line to what is needed to find and verify its copies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatebook.llm.columns import let

NON_WORD_PATTERN = r"[\P{L}&&[^\p{M}\p{N}]]"
# Whatever stands between two words, unless it is a single space already.
IRREGULAR_SEPARATOR_PATTERN = f"{NON_WORD_PATTERN}(?:{NON_WORD_PATTERN}+|(?<! ))"
ANCHOR_BITS = 48
# Lines longer than this many words are first compared piece by piece.
WORDS_PER_CHUNK = 256

_SIGN_BIT = -(1 << 63)
# The widths in bits that a vote counter may have. Narrower ones fit more counters in a long.
_COUNTER_BITS = (4, 8, 32)


def normalize_line(line: Column) -> Column:
    """A line's lower-cased runs of letters and digits, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(line), IRREGULAR_SEPARATOR_PATTERN, " "))


def word_count(wording: Column) -> Column:
    """The number of words in a wording that has any."""
    return F.octet_length(wording) - F.octet_length(F.replace(wording, F.lit(" "))) + 1


def hash_words(wording: Column) -> Column:
    """The XXH64 of each word."""
    return F.transform(F.split(wording, " "), lambda word: F.xxhash64(word))


def simhash(words: Column) -> Column:
    """A long whose bits are those that are set in over half the distinct :func:`hashed` words.

    A long holds a row of counters, so one pass over the words counts every 4th, 8th or 32nd bit.
    Each counter starts so high that its top bit comes on with the vote that makes a majority.
    """

    def vote(hashes: Column, width: int) -> Column:
        ones = F.lit(sum(1 << bit for bit in range(0, 64, width)))
        start = (
            F.lit(2 ** (width - 1) - 1) - F.shiftright(F.size(hashes), 1)
        ) * ones + _SIGN_BIT

        def majority(offset: int) -> Column:
            counters = F.aggregate(
                hashes,
                start,
                lambda sums, one: sums + F.shiftright(one, offset).bitwiseAND(ones),
            )
            tops = F.shiftright(counters.bitwiseXOR(_SIGN_BIT), width - 1).bitwiseAND(
                ones
            )
            return F.shiftleft(tops, offset)

        return sum(map(majority, range(width)))

    def fingerprint(hashes: Column) -> Column:
        *narrow, widest = _COUNTER_BITS
        fitting = [
            F.when(F.size(hashes) < 2**width, vote(hashes, width)) for width in narrow
        ]
        return F.coalesce(*fitting, vote(hashes, widest))

    return let(F.array_distinct(words), fingerprint)


def circular_ngrams(words: Column, width: int) -> Column:
    """The ``width`` adjacent words from each word on, where the first word follows the last."""
    twice = F.concat(words, words)
    return F.arrays_zip(
        *[F.slice(twice, start + 1, F.size(words)) for start in range(width)]
    )


def ngram_at(words: Column, start: Column, width: int) -> Column:
    """One of a line's :func:`runs`, without building the others."""
    return F.struct(*[words[(start + step) % F.size(words)] for step in range(width)])


def anchor(run: Column) -> Column:
    """The key of one of a line's :func:`runs`."""
    return F.shiftrightunsigned(F.xxhash64(run), 64 - ANCHOR_BITS)


def encode_words_as_chars(words: Column, seed: int) -> Column:
    """One of 2^20 characters for each word, so that string functions count words."""

    def character(word: Column) -> Column:
        return F.lpad(
            F.hex(F.xxhash64(F.lit(seed), word).bitwiseAND(0xFFFFF) + 0x10000), 8, "0"
        )

    return F.decode(F.unhex(F.array_join(F.transform(words, character), "")), "UTF-32")


def within_edit_distance(one: Column, other: Column, allowed: Column) -> Column:
    """Whether so many edits turn one spelling into the other.

    The edits of corresponding pieces add up to at least those of the whole. That settles long near
    copies in linear time, and leaves the quadratic comparison to the doubtful ones.
    """

    def edits(piece: Column, other_piece: Column) -> Column:
        return F.levenshtein(
            F.coalesce(piece, F.lit("")), F.coalesce(other_piece, F.lit(""))
        )

    cut = [
        F.regexp_extract_all(side, F.lit(f".{{1,{WORDS_PER_CHUNK}}}"), 0)
        for side in (one, other)
    ]
    piecewise = F.aggregate(F.zip_with(*cut, edits), F.lit(0), lambda a, b: a + b)
    surely = (F.length(one) > WORDS_PER_CHUNK) & (piecewise <= allowed)
    return F.when(surely, True).otherwise(
        F.call_function("levenshtein", one, other, allowed) >= 0
    )
