"""Wu-Manber multi-pattern search for equal-length patterns in a sequence of word codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gatebook.llm.ragged import expand_ranges

BLOCK_SIZE = 3
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The scan is vectorized over many cursors, each covering a segment of this many positions.
STRETCH = 256


def _hash(codes: np.ndarray, starts: np.ndarray, length: int, bits: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + codes[starts + offset].astype(np.uint64)) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class WuManber:
    """Search tables for the patterns ``codes[start:start + length]``, one for each of ``starts``.

    ``shift`` maps the hash of the block ending at a position to the minimum distance to the next
    possible pattern end. When the shift is 0, this suffix hash selects a bucket of candidate
    patterns, which is then filtered by the hash of their prefix block.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.codes = codes
        self.starts = starts
        self.length = length
        self.block = min(BLOCK_SIZE, (length + 1) // 2)
        self.bits = int(np.clip(np.log2(16 * length * len(starts)), 8, 24))

        max_offset = length - self.block
        self.shift = np.full(1 << self.bits, min(max_offset + 1, 255), np.uint8)
        for offset in range(max_offset + 1):
            block_hashes = _hash(codes, starts + offset, self.block, self.bits)
            self.shift[block_hashes] = min(max_offset - offset, 255)

        keys = self._keys(codes, starts, block_hashes)
        self.by_bucket = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.by_bucket]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, in batches of start positions and pattern indices."""
        cursors = np.arange(0, len(text) - self.length + 1, STRETCH)
        limits = np.minimum(cursors + STRETCH, len(text) - self.length + 1)
        while len(cursors):
            suffix_hashes = _hash(
                text, cursors + self.length - self.block, self.block, self.bits
            )
            shifts = self.shift[suffix_hashes]
            if (is_candidate := shifts == 0).any():
                yield self._confirm(
                    text, cursors[is_candidate], suffix_hashes[is_candidate]
                )
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]

    def _keys(
        self, codes: np.ndarray, starts: np.ndarray, suffix_hashes: np.ndarray
    ) -> np.ndarray:
        return suffix_hashes << 32 | _hash(codes, starts, self.block, 32)

    def _confirm(
        self, text: np.ndarray, positions: np.ndarray, suffix_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = self._keys(text, positions, suffix_hashes)
        bucket_starts, bucket_ends = (
            self.keys.searchsorted(keys, side) for side in ("left", "right")
        )
        position_indices, key_indices = expand_ranges(bucket_starts, bucket_ends)
        positions = positions[position_indices]
        pattern_ids = self.by_bucket[key_indices]
        for offset in range(self.length):
            is_match = (
                text[positions + offset]
                == self.codes[self.starts[pattern_ids] + offset]
            )
            positions = positions[is_match]
            pattern_ids = pattern_ids[is_match]
        return positions, pattern_ids
