"""Bucket keys that guarantee a collision for 64-bit fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations, pairwise
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F


def masks(radius: int, num_blocks: int) -> list[int]:
    """Return a bitmask, as a signed long, for each combination of ``num_blocks - radius`` blocks.

    Up to ``radius`` differing bits affect at most that many blocks, so by the pigeonhole principle
    at least one combination matches exactly.
    """
    if not 0 <= radius < num_blocks <= 64:
        raise ValueError(
            f"Expected 0 <= radius < blocks <= 64, got {radius} and {num_blocks}"
        )
    boundaries = [64 * index // num_blocks for index in range(num_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    unsigned_masks = map(sum, combinations(block_masks, num_blocks - radius))
    return [mask - (mask >> 63 << 64) for mask in unsigned_masks]


def choose_num_blocks(num_fingerprints: int, radius: int, entry_cost: int) -> int:
    """Return the block count that minimizes the estimated search cost.

    With a fixed count, random collisions would grow quadratically with corpus size. ``entry_cost``
    is the cost of shuffling one bucket entry, measured in comparisons. A key spans at least two
    blocks because fingerprints of real text are more clustered than random ones.
    """

    def estimate_cost(num_blocks: int) -> float:
        num_keys = 2 ** (64 * (num_blocks - radius) / num_blocks)
        return comb(num_blocks, radius) * (entry_cost + num_fingerprints / num_keys)

    return min(range(radius + 2, 65), key=estimate_cost, default=64)


def buckets(fingerprint: Column, radius: int, num_blocks: int) -> Column:
    """Return an array of the fingerprint's bucket keys, one per mask.

    ``num_blocks`` only affects cost: more blocks give longer keys, and so fewer random collisions
    in a large corpus, but more buckets per fingerprint.
    """
    keys = [
        F.xxhash64(F.lit(mask_index), fingerprint.bitwiseAND(F.lit(mask).cast("long")))
        for mask_index, mask in enumerate(masks(radius, num_blocks))
    ]
    return F.array(*keys)
