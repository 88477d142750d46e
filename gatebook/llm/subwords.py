"""Vectorized hashing of words and their character n-grams over a whole vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gatebook.llm.words import join_with_spaces

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NGrams(NamedTuple):
    """N-grams of one length: each one's word index, hash, and whether it is a prefix or suffix."""

    words: np.ndarray
    hashes: np.ndarray
    is_affix: np.ndarray


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers."""
    product = values * HASH_MULTIPLIER
    return (product ^ product >> np.uint64(32)) * HASH_MULTIPLIER


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a bucket index in a table of ``2 ** bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


class WordCharacters:
    """The code points of an array of words.

    The boundary markers before and after a word each count as one character.
    """

    def __init__(self, words: pa.LargeBinaryArray) -> None:
        text = join_with_spaces(words)[0].decode(errors="replace")
        self.points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        self.is_mark = self.points == ord(" ")
        self.word_at = np.cumsum(self.is_mark) - 1

    def word_hashes(self) -> np.ndarray:
        """Return one hash per word."""
        boundaries = np.flatnonzero(self.is_mark)
        char_offsets = (np.arange(len(self.points)) - boundaries[self.word_at]).view(
            np.uint64
        )
        return mix_hash(
            np.add.reduceat(
                mix_hash(char_offsets << np.uint64(21) | self.points), boundaries
            )[:-1]
        )

    def grams(self, min_n: int, max_n: int) -> Iterator[NGrams]:
        """Yield the n-grams of each length from ``min_n`` (at least 2) to ``max_n`` inclusive."""
        hashes = self.points * HASH_MULTIPLIER
        within_word = np.ones(len(self.points), bool)
        for length in range(2, max_n + 1):
            hashes = (hashes[:-1] + self.points[length - 1 :]) * HASH_MULTIPLIER
            within_word = (
                within_word[:-1] & ~self.is_mark[length - 2 : -1]
                if length > 2
                else within_word[:-1]
            )
            if length >= min_n:
                starts = np.flatnonzero(within_word)
                is_affix = self.is_mark[starts] | self.is_mark[starts + length - 1]
                yield NGrams(self.word_at[starts], hashes[starts], is_affix)


def sum_features_by_word(
    table: np.ndarray, words: np.ndarray, features: np.ndarray, num_words: int
) -> np.ndarray:
    """For each of ``num_words`` words, sum the rows of ``table`` indexed by its features."""
    columns = [np.bincount(words, column[features], num_words) for column in table.T]
    return np.stack(columns, axis=1)
