"""Nearest-centroid assignment using norm-of-sum bounds (Newling and Fleuret, 2016).

Each subvector keeps an upper bound on the distance to its assigned centroid and a lower bound on
the distance to all other centroids. Bounds are not loosened on every iteration. Instead, each keeps
its exact value and the iteration in which it was computed (its *stamp*), and is adjusted by the
centroids' net drift since then. Net drift never exceeds the sum of the per-iteration moves, and is
much smaller when a centroid moves back toward an earlier position.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_DISTANCE = np.iinfo(np.int64).max
# Bounds must hold by this factor to allow for square root rounding, so ties are always rescanned.
ROUNDING_SAFETY_FACTOR = 1 + 1e-12


class DistanceBounds(NamedTuple):
    """Assignments and distance bounds, as integer matrices indexed by vector and subspace.

    ``upper`` is the squared distance to the assigned centroid, ``entry``, and ``lower`` is the
    squared distance to the nearest other centroid.
    """

    entry: np.ndarray
    upper: np.ndarray
    upper_stamp: np.ndarray
    lower: np.ndarray
    lower_stamp: np.ndarray

    @classmethod
    def unknown(cls, num_vectors: int, num_subspaces: int) -> DistanceBounds:
        """Return all-zero bounds, which force a full scan of every subvector."""
        return cls(*np.zeros((len(cls._fields), num_vectors, num_subspaces), np.int64))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the exact squared L2 norms of integer vectors along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def compute_centroid_drift(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each centroid's drift since each iteration, and the maximum drift of the others.

    ``history`` is indexed by iteration, subspace, centroid and component. The results are indexed
    by the first three.
    """
    drift = np.sqrt(squared_norms(history - history[-1]))
    sorted_drift = np.sort(np.pad(drift, [(0, 0), (0, 0), (1, 0)]))
    largest = sorted_drift[..., -1:]
    second_largest = sorted_drift[..., -2:-1]
    return drift, np.where(drift == largest, second_largest, largest)


def update_assignments(
    subvectors: np.ndarray, bounds: DistanceBounds, history: np.ndarray
) -> int:
    """Update ``bounds`` in place for the latest codebooks and return the number of rescans.

    ``subvectors`` is indexed by vector, subspace and component. On return, every ``entry`` is the
    exact nearest centroid in ``history[-1]``, with ties broken by lowest index.
    """
    iteration, num_rescans = len(history) - 1, 0
    drift, max_other_drift = compute_centroid_drift(history)
    for subspace, codebook in enumerate(history[-1]):
        points = subvectors[:, subspace]
        sub_bounds = DistanceBounds(*(matrix[:, subspace] for matrix in bounds))
        drifts = drift[:, subspace], max_other_drift[:, subspace]

        to_tighten = _find_points_to_rescan(sub_bounds, *drifts)
        sub_bounds.upper[to_tighten] = squared_norms(
            points[to_tighten] - codebook[sub_bounds.entry[to_tighten]]
        )
        sub_bounds.upper_stamp[to_tighten] = iteration

        to_rescan = _find_points_to_rescan(sub_bounds, *drifts)
        (
            sub_bounds.entry[to_rescan],
            sub_bounds.upper[to_rescan],
            sub_bounds.lower[to_rescan],
        ) = _find_nearest_centroids(points[to_rescan], codebook)
        sub_bounds.lower_stamp[to_rescan] = iteration
        num_rescans += len(to_rescan)
    return num_rescans


def _find_points_to_rescan(
    bounds: DistanceBounds, drift: np.ndarray, max_other_drift: np.ndarray
) -> np.ndarray:
    """Return indices of points in a subspace where another centroid may now be at least as near."""
    adjusted_upper = (
        np.sqrt(bounds.upper)
        + drift[bounds.upper_stamp, bounds.entry]
        + max_other_drift[bounds.lower_stamp, bounds.entry]
    )
    return np.flatnonzero(
        adjusted_upper * ROUNDING_SAFETY_FACTOR >= np.sqrt(bounds.lower)
    )


def _find_nearest_centroids(
    points: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and its squared distances to the two nearest."""
    distances = (
        squared_norms(points)[:, None]
        - 2 * points @ codebook.T
        + squared_norms(codebook)
    )
    rows = np.arange(len(points))
    nearest = distances.argmin(axis=1)
    min_distances = distances[rows, nearest]
    distances[rows, nearest] = MAX_DISTANCE
    return nearest, min_distances, distances.min(axis=1)
