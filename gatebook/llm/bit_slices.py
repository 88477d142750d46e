"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gatebook.llm.ragged import lengths_to_offsets, expand_ranges

LANES = 64
ALL_LANES = ~np.uint64(0)
PLANES_BETWEEN_CHECKS = 8
COMPARISON_BATCH_SIZE = 1 << 14


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each uint64 into 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits along the last axis into uint64 values; the inverse of :func:`to_bits`."""
    packed = np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little")
    return packed.view("<u8")[..., 0]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64 fingerprints: lane ``i`` of ``[bit, block]`` is that bit of the block's ``i``-th fingerprint."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return from_bits(to_bits(padded).reshape(-1, LANES, 64).transpose(2, 0, 1))


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each fingerprint ``i`` with those in ``starts[i]:ends[i]``.

    Yields the indices of the pairs within Hamming distance ``radius``, in batches of bounded size.
    """
    planes = to_bit_planes(fingerprints)
    active_queries = np.flatnonzero(starts < ends)
    first_blocks = starts[active_queries] // LANES
    end_blocks = (ends[active_queries] - 1) // LANES + 1
    batch_ids = (
        lengths_to_offsets(end_blocks - first_blocks)[:-1] // COMPARISON_BATCH_SIZE
    )
    for batch in np.split(
        np.arange(len(active_queries)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        source_idx, blocks = expand_ranges(first_blocks[batch], end_blocks[batch])
        query_idx = active_queries[batch][source_idx]
        lanes_before = np.maximum(starts[query_idx] - blocks * LANES, 0).astype(
            np.uint64
        )
        lanes_after = np.maximum((blocks + 1) * LANES - ends[query_idx], 0).astype(
            np.uint64
        )
        lane_masks = (ALL_LANES << lanes_before) & (ALL_LANES >> lanes_after)

        matched_idx, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[query_idx], blocks, lane_masks, radius
        )
        source_idx, lane_idx = np.nonzero(to_bits(lane_masks))
        yield query_idx[matched_idx][source_idx], blocks[matched_idx][
            source_idx
        ] * LANES + lane_idx


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (query, block) pairs with a lane within the radius.

    Each lane has a bit-sliced counter, stored as one word per counter bit. It is initialized to
    overflow at ``radius + 1`` differing bits, which clears the lane from the mask. Pairs with no
    lanes left are pruned early.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(lane_masks), ALL_LANES * (initial_count >> i & 1))
        for i in range(counter_bits)
    ]
    pair_idx = np.arange(len(lane_masks))

    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ ALL_LANES * (queries >> plane & 1)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes at once; its carry ripples through the higher bits.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counter[0] & partial_sum
        counter[0] ^= partial_sum
        for counter_word in counter[1:]:
            counter_word ^= carry
            carry &= ~counter_word
        lane_masks = lane_masks & ~carry

        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active_idx = np.flatnonzero(lane_masks)
            pair_idx, queries, blocks, lane_masks, *counter = (
                values[active_idx]
                for values in (pair_idx, queries, blocks, lane_masks, *counter)
            )
            if not len(active_idx):
                break
    return pair_idx, lane_masks
