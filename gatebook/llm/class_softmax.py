"""Hierarchical softmax: a class-factored softmax (Goodman, 2001) with recursively nested classes.

A vocabulary unit's probability is its class probability times its probability within that class.
Every class has the same number of child *positions*, each holding a unit or a subclass, and the
lowest-weight nodes are merged first, as in Huffman coding. Each token therefore needs only a few
small softmaxes, even for a large vocabulary, and a whole window can be batched into a few matrix
multiplications.

The output weights are indexed by class, child position and state component, with the bias last.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from gatebook.llm.ragged import lengths_to_offsets

# Logits are clipped to this magnitude before exponentiation; training stays well below it.
MAX_LOGIT = 60
NO_POSITION = -1


@dataclass(frozen=True)
class ClassHierarchy:
    """The tree position of each unit (``seat_of_unit``) and each class (``seat_of_class``).

    Class ``c`` has ``size`` child positions, starting at ``c * size``. The last class is the root
    and has no position of its own.
    """

    size: int
    seat_of_unit: np.ndarray
    seat_of_class: np.ndarray

    @classmethod
    def by_mass(cls, unit_weights: np.ndarray, size: int) -> ClassHierarchy:
        """Build a Huffman tree over two or more units. Unused positions are in the first class."""
        num_units = len(unit_weights)
        num_classes = -(-(num_units - 1) // (size - 1))
        heap = sorted(zip(unit_weights.tolist(), range(num_units)))
        positions = np.full(num_units + num_classes, NO_POSITION, np.int32)
        class_weight = 0.0
        for position in range(
            num_classes * size - (num_units + num_classes - 1), num_classes * size
        ):
            node_weight, node = heapq.heappop(heap)
            positions[node], class_weight = position, class_weight + node_weight
            if position % size == size - 1:
                heapq.heappush(heap, (class_weight, num_units + position // size))
                class_weight = 0.0
        return cls(size, positions[:num_units], positions[num_units:])

    def paths(self, units: np.ndarray) -> np.ndarray:
        """Return leaf-to-root positions, indexed by level and unit, padded with ``NO_POSITION``."""
        levels, positions = [], self.seat_of_unit[units]
        while positions.max() != NO_POSITION:
            levels.append(positions)
            positions = self.seat_of_class[positions // self.size]
        return np.stack(levels)

    def log_shares(self, unit_weights: np.ndarray) -> np.ndarray:
        """Return biases, by class and position, that predict units in proportion to weight."""
        paths = self.paths(np.arange(len(unit_weights)))
        path_mask = paths != NO_POSITION
        weights = np.bincount(
            paths[path_mask], np.broadcast_to(unit_weights, paths.shape)[path_mask]
        )
        weights = weights.reshape(-1, self.size)
        return np.log(
            np.maximum(weights / weights.sum(axis=1, keepdims=True), np.exp(-MAX_LOGIT))
        )


class HierarchicalSoftmax:
    """Hierarchical softmax for a batch of tokens, given their hidden states and target units.

    A token has a *slot* in each class on its target's path. A class's slots are contiguous and
    padded to a power of two, so classes of equal width share one batched matrix multiplication.
    """

    def __init__(
        self,
        classes: ClassHierarchy,
        output: np.ndarray,
        states: np.ndarray,
        targets: np.ndarray,
    ):
        paths = classes.paths(targets)
        self._seated = paths != NO_POSITION
        self._tokens = self._seated.nonzero()[1]
        class_ids, child_indices = np.divmod(paths[self._seated], classes.size)
        self.used, self._widths, self._slots = _assign_slots(class_ids)
        self._answers = self._slots * classes.size + child_indices
        self._matrices = output.take(self.used, axis=0)

        # Append a column of ones for the bias, and a row of zeros for the padding slots.
        inputs = np.ones((len(states) + 1, output.shape[2]), output.dtype)
        inputs[:-1, :-1], inputs[-1] = states, 0
        slot_to_token = np.full(self._widths.sum(), len(states))
        slot_to_token[self._slots] = self._tokens
        self._rows = inputs.take(slot_to_token, axis=0)

        logits = np.empty((len(self._rows), classes.size), output.dtype)
        for group, group_inputs, group_logits in self._by_width(self._rows, logits):
            np.matmul(group_inputs, self._matrices[group].mT, out=group_logits)
        self._odds = np.exp(
            np.clip(logits, -MAX_LOGIT, MAX_LOGIT, out=logits), out=logits
        )
        self._totals = row_sums(self._odds)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each target's probability."""
        probs = self._odds.take(self._answers) / self._totals[self._slots].astype(
            np.float64
        )
        return np.bincount(self._tokens, np.log(probs))

    def backward(self) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients for ``used`` class weights and token states."""
        logit_grads = self._odds / self._totals[:, None]
        logit_grads.ravel()[self._answers] -= 1
        weight_grads = np.empty_like(self._matrices)
        input_grads = np.zeros(
            (len(logit_grads) + 1, self._rows.shape[1]), logit_grads.dtype
        )
        for group, group_logit_grads, group_inputs, group_input_grads in self._by_width(
            logit_grads, self._rows, input_grads
        ):
            np.matmul(group_logit_grads.mT, group_inputs, out=weight_grads[group])
            np.matmul(group_logit_grads, self._matrices[group], out=group_input_grads)

        slots = np.full(self._seated.shape, len(logit_grads))
        slots[self._seated] = self._slots
        return weight_grads, input_grads.take(slots, axis=0).sum(axis=0)[:, :-1]

    def _by_width(self, *slot_arrays: np.ndarray) -> Iterator[tuple]:
        """Yield each width's slice of ``used`` and its array views, indexed by class and slot."""
        slot_offsets = lengths_to_offsets(self._widths)
        group_offsets = np.flatnonzero(np.diff(self._widths, prepend=0, append=0))
        for start, end in pairwise(group_offsets.tolist()):
            slots = slice(slot_offsets[start], slot_offsets[end])
            views = [
                array[slots].reshape(end - start, -1, array.shape[1])
                for array in slot_arrays
            ]
            yield slice(start, end), *views


def row_sums(values: np.ndarray) -> np.ndarray:
    """Sum the last axis by multiplying with ones, which is much faster than ``sum`` on short rows."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        values.shape[:-1]
    )


def _assign_slots(class_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct classes by ascending width, their widths, and a slot for each input."""
    keys = np.sort(class_ids.astype(np.int64) << 32 | np.arange(len(class_ids)))
    sorted_ids, order = keys >> 32, keys & 0xFFFFFFFF
    run_starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    counts = np.diff(run_starts, append=len(class_ids))
    # NumPy's batched matmul is slow on single-row matrices, so the minimum width is 2.
    exponents = np.maximum(np.frexp(counts - 1)[1], 1).astype(np.uint8)
    width_order = np.argsort(exponents, kind="stable")
    widths = 1 << exponents[width_order].astype(np.int64)
    slot_starts = np.empty_like(run_starts)
    slot_starts[width_order] = lengths_to_offsets(widths)[:-1]
    slots = np.empty_like(order)
    slots[order] = np.repeat(slot_starts - run_starts, counts) + np.arange(
        len(class_ids)
    )
    return sorted_ids[run_starts[width_order]], widths, slots
