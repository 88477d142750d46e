"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches unit vectors whose inner product with it meets a threshold.
A product code applies a random rotation, splits the space into blocks and samples a few codewords
per block. Each combination of one codeword per block is a direction, so a few hundred codewords
define billions of filters, and a vector's matches can be enumerated without scanning the rest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from gatebook.llm.ragged import expand_ranges

# Directions within a code are correlated, so using many codes needs far fewer filters per vector.
NUM_CODES = 64
CODEWORD_BITS = 8
# Each code has at most 2 ** MAX_CODE_BITS filters, so that every filter ID fits in a long.
MAX_CODE_BITS = 48
# Number of random pairs used to calibrate the threshold.
NUM_CALIBRATION_PAIRS = 2048


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes. ``words`` is indexed by code, block, codeword and component."""

    words: np.ndarray
    threshold: float

    @property
    def count(self) -> int:
        """The total number of filters."""
        num_codes, num_blocks, num_words, _ = self.words.shape
        return num_codes * num_words**num_blocks

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter IDs of all matches, sorted by row and then filter.

        A filter ID encodes the code index followed by the codeword indices as its digits.
        """
        matches = [
            _list_decode(
                _score_codewords(unit_vectors, codewords), self.threshold, code_index
            )
            for code_index, codewords in enumerate(self.words)
        ]
        rows, filter_ids = map(np.concatenate, zip(*matches))
        order = np.lexsort((filter_ids, rows))
        return rows[order], filter_ids[order]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows of doubles, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=-1, keepdims=True))


def build_cap_filters(
    dimension: int, num_vectors: int, cosine: float, recall: float, seed: int
) -> CapFilters:
    """Build filters in which pairs with similarity ``cosine`` collide with probability ``recall``.

    The codes are randomly rotated, so a pair's collision probability depends only on its angle and
    can be estimated from random pairs. The filter count grows slightly faster than ``num_vectors``,
    so at any scale an unrelated vector has no collision in about 90% of its filters. The count is
    capped in low-dimensional spaces, which fit only a limited number of caps at the given angle.
    """
    rng = np.random.default_rng([seed, dimension])
    capacity_bits = (
        -(dimension - 1) * math.log2(1 - cosine**2) / 2 if cosine < 1 else MAX_CODE_BITS
    )
    bits = min(1 + 1.1 * math.log2(num_vectors), capacity_bits, MAX_CODE_BITS)
    codewords = np.stack(
        [_generate_product_code(rng, dimension, bits) for _ in range(NUM_CODES)]
    )
    left, right = sample_unit_vector_pairs(
        rng, NUM_CALIBRATION_PAIRS, dimension, cosine
    )
    thresholds = np.max(
        [_compute_collision_thresholds(left, right, code) for code in codewords], axis=0
    )
    return CapFilters(codewords, float(np.quantile(thresholds, 1 - recall)))


def sample_unit_vector_pairs(
    rng: np.random.Generator, num_pairs: int, dimension: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample two matrices of unit vectors whose paired rows have the given cosine similarity.

    In one dimension, the two matrices are identical.
    """
    base, orthogonal = normalize_rows(rng.standard_normal((2, num_pairs, dimension)))
    if dimension == 1:
        return base, base
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def _generate_product_code(
    rng: np.random.Generator, dimension: int, bits: float
) -> np.ndarray:
    """Generate the codewords of a product code with about 2 ** ``bits`` unit-length directions."""
    num_blocks = min(max(2, math.ceil(bits / CODEWORD_BITS)), dimension)
    num_words = round(2 ** min(bits / num_blocks, CODEWORD_BITS))
    axes = np.linalg.qr(
        rng.standard_normal((dimension, min(dimension, num_blocks * num_words)))
    ).Q.T
    block_bases = np.array_split(axes, num_blocks)
    codewords = [
        normalize_rows(rng.standard_normal((num_words, len(basis)))) @ basis
        for basis in block_bases
    ]
    return (np.stack(codewords) / math.sqrt(num_blocks)).astype(np.float32)


def _score_codewords(unit_vectors: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return inner products with one code's codewords, indexed by vector, block and codeword."""
    products = (
        unit_vectors.astype(codewords.dtype)
        @ codewords.reshape(-1, unit_vectors.shape[1]).T
    )
    return products.reshape(len(unit_vectors), *codewords.shape[:2])


def _compute_collision_thresholds(
    left: np.ndarray, right: np.ndarray, codewords: np.ndarray
) -> np.ndarray:
    """Return the threshold at which each pair collides in the filter nearest to its midpoint."""
    pair_scores = np.stack(
        [_score_codewords(left, codewords), _score_codewords(right, codewords)]
    )
    nearest = pair_scores.sum(axis=0, keepdims=True).argmax(axis=3, keepdims=True)
    return np.take_along_axis(pair_scores, nearest, axis=3).sum(axis=(2, 3)).min(axis=0)


def _list_decode(
    scores: np.ndarray, threshold: float, code_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and filter IDs in one code whose total codeword score meets the threshold.

    A codeword prefix's ``slack`` is its margin over the threshold when completed with the best
    codewords. A prefix is only extended by codewords whose score loss fits within that slack, so
    every retained prefix leads to a matching filter.
    """
    _, num_blocks, num_words = scores.shape
    best_scores = scores.max(axis=2)
    margins = best_scores.sum(axis=1) - threshold
    matched_rows = np.flatnonzero(margins >= 0)
    losses = best_scores[matched_rows, :, None] - scores[matched_rows]
    margins = margins[matched_rows]

    rows = np.arange(len(matched_rows))
    slack = margins
    filter_ids = np.full(len(matched_rows), code_index)
    for block in range(num_blocks):
        row_idx, word_idx = np.nonzero(losses[:, block] <= margins[:, None])
        offsets = np.searchsorted(row_idx, np.arange(len(matched_rows) + 1))
        prefixes, candidates = expand_ranges(offsets[rows], offsets[rows + 1])
        remaining = slack[prefixes] - losses[row_idx, block, word_idx][candidates]
        prefixes = prefixes[remaining >= 0]
        candidates = candidates[remaining >= 0]
        slack = remaining[remaining >= 0]
        rows = rows[prefixes]
        filter_ids = filter_ids[prefixes] * num_words + word_idx[candidates]
    return matched_rows[rows], filter_ids
