"""Batched forward-backward algorithm for variable-length linear chains."""

from __future__ import annotations

import numpy as np

from gatebook.llm.ragged import lengths_to_offsets, parent_indices


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal label probabilities and the expected transition counts.

    ``emissions`` has a row of label scores for each position, and ``offsets`` marks the chain
    boundaries. ``transitions[i, j]`` is the score of label ``j`` following label ``i``.
    """
    lengths = np.diff(offsets)
    # Pack positions in time-major order, longest chain first, so each step is a contiguous slice.
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    chain_ids = parent_indices(offsets)
    packed_indices = (
        step_offsets[np.arange(len(chain_ids)) - offsets[chain_ids]] + rank[chain_ids]
    )
    steps = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for prev_start, start, count in zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist()
        )
    ]

    # Normalize messages to sum to 1 at every step to prevent underflow on long chains.
    ones = np.ones((len(transitions), len(transitions)), np.float32)
    weights = np.exp(transitions - transitions.max()).astype(np.float32)
    evidence = np.empty(emissions.shape, np.float32)
    evidence[packed_indices] = np.exp(
        emissions - np.maximum.reduce(list(emissions.T))[:, None]
    )

    forward = evidence.copy()
    for prev_step, step in steps:
        message = forward[prev_step].dot(weights) * evidence[step]
        np.divide(message, message.dot(ones), out=forward[step])

    backward = np.ones_like(evidence)
    next_messages = np.zeros_like(evidence)
    for prev_step, step in reversed(steps):
        message = np.multiply(
            evidence[step], backward[step], out=next_messages[prev_step]
        ).dot(weights.T)
        np.divide(message, message.dot(ones), out=backward[prev_step])

    totals = (forward.dot(weights) * next_messages).dot(ones)
    expected_counts = weights * forward.T.dot(
        np.divide(next_messages, totals, out=next_messages, where=totals > 0)
    )
    forward *= backward
    forward /= forward.dot(ones)
    return forward.take(packed_indices, axis=0), expected_counts
