"""Reference feature hashing for the two classifiers, computed per word with Python integers."""

from __future__ import annotations

from gatebook.llm.subwords import HASH_MULTIPLIER


def _multiply_uint64(value):
    return value * int(HASH_MULTIPLIER) % 2**64


def _mix_hash(value):
    return _multiply_uint64(_multiply_uint64(value) ^ _multiply_uint64(value) >> 32)


def word_hash(word):
    """Return the hash of a whole word."""
    return _mix_hash(
        sum(_mix_hash(i << 21 | ord(char)) for i, char in enumerate(f" {word}"))
    )


def gram_hash(gram):
    """Return the hash of a character n-gram."""
    digest = 0
    for char in gram:
        digest = _multiply_uint64(digest + ord(char))
    return digest


def grams(word, max_length):
    """Return the character n-grams of length 2 to ``max_length`` of the space-padded word."""
    padded = f" {word} "
    lengths = range(2, max_length + 1)
    return [
        padded[i : i + size] for size in lengths for i in range(len(padded) - size + 1)
    ]
