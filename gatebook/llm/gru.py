"""A NumPy GRU over integer token ids (*units*), with a class-factored softmax.

Unit 0 is the end-of-document token. It is also each document's first input, where it resets the
hidden state.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gatebook.llm.class_softmax import ClassHierarchy, HierarchicalSoftmax, row_sums

END = 0
TOKENS_AT_ONCE = 8192
# Weight of the latest gradient in each row's moving average of squared gradients (RMSProp).
DECAY_RATE = 0.1
# Damps the updates of rows whose gradient comes from only a few tokens.
DAMPING = 0.05


class Weights(NamedTuple):
    """Views into a flat parameter vector. See :mod:`.class_softmax` for the axes of ``output``."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray


class SparseGradient(NamedTuple):
    """Gradient ``values`` for a set of distinct ``rows`` of one weight matrix."""

    matrix: str
    rows: slice | np.ndarray
    values: np.ndarray


class ForwardCache(NamedTuple):
    """Per-step activations from the forward pass over a window, cached for the backward pass."""

    inputs: np.ndarray
    vectors: np.ndarray
    earlier: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class GruNetwork:
    """The network architecture: hidden size and output class hierarchy."""

    hidden: int
    classes: ClassHierarchy

    def view(self, params: np.ndarray) -> Weights:
        """Return matrix views into a flat vector of weights or gradients."""
        shapes = self._shapes()
        parts = np.split(params, np.cumsum(list(map(math.prod, shapes)))[:-1])
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def initial(self, unit_mass: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights to predict each unit in proportion to its mass, ignoring context."""
        params = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        weights = self.view(params)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embeddings, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, 0.5 * self.hidden**-0.5, matrix.shape)
        weights.output[:, :, -1] = self.classes.log_shares(unit_mass)
        return params

    def forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> ForwardCache:
        """Run the forward pass on ``inputs`` (steps, batch), starting at ``state`` (hidden, batch)."""
        size = self.hidden
        embedded = weights.embeddings.take(inputs, axis=0)
        gates = weights.from_input @ embedded.transpose(0, 2, 1)
        gates += weights.gate_bias
        recurrent = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), gates.dtype)
        for step, carry_mask in enumerate((inputs != END).astype(gates.dtype)):
            prev_state = np.multiply(state, carry_mask, out=prev_states[step])
            state_proj = np.dot(weights.from_state, prev_state, out=recurrent[step])
            update_reset = gates[step, : 2 * size]
            candidate = gates[step, 2 * size :]
            # The update and reset gates are sigmoids, computed via tanh because it is cheaper.
            update_reset += state_proj[: 2 * size]
            np.tanh(update_reset, out=update_reset)
            update_reset += 1
            update_reset *= 0.5
            candidate += update_reset[size:] * state_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=states[step])
            state *= update_reset[:size]
            state += candidate
        return ForwardCache(inputs, embedded, prev_states, recurrent, gates, states)

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[list[SparseGradient], np.ndarray]:
        """Return the gradient of a window's negative log-likelihood and the final hidden state.

        The embedding and output gradients are sparse, covering only the input units and the
        targets' classes respectively.
        """
        weights = self.view(params)
        cache = self.forward(weights, inputs, state)
        softmax = self._softmaxes(weights, cache.states, targets)
        grad_output, grad_token_states = softmax.backward()
        grad_states = grad_token_states.reshape(*inputs.shape, self.hidden).transpose(
            0, 2, 1
        )
        grads = self._recurrent_backward(weights, cache, grad_states)
        return [
            SparseGradient("output", softmax.used, grad_output),
            *grads,
        ], cache.states[-1]

    def log_likelihoods(
        self, params: np.ndarray, units: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood (natural log) of each full document.

        Documents are batched longest first and processed in windows, carrying each document's
        hidden state across windows.
        """
        weights = self.view(params)
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        inputs = np.roll(units, 1)
        totals = np.zeros(len(order))
        state = np.zeros((self.hidden, len(order)), params.dtype)
        window_start = 0
        while num_active := np.count_nonzero(lengths > window_start):
            window_end = min(
                window_start + max(TOKENS_AT_ONCE // num_active, 1), lengths[0]
            )
            steps = np.arange(window_start, window_end)[:, None]
            indices = np.minimum(starts[:num_active] + steps, len(units) - 1)
            states = self.forward(
                weights, inputs[indices], state[:, :num_active]
            ).states
            log_probs = (
                self._softmaxes(weights, states, units[indices])
                .log_probabilities()
                .reshape(indices.shape)
            )
            totals[order[:num_active]] += log_probs.sum(
                axis=0, where=steps < lengths[:num_active]
            )
            state, window_start = states[-1], window_end
        return totals

    def _shapes(self) -> list[tuple[int, ...]]:
        size, classes = self.hidden, self.classes
        gate_shapes = [(3 * size, size), (3 * size, size), (3 * size, 1)]
        output_shape = (len(classes.seat_of_class), classes.size, size + 1)
        return [(len(classes.seat_of_unit), size), *gate_shapes, output_shape]

    def _softmaxes(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> HierarchicalSoftmax:
        token_states = states.transpose(0, 2, 1).reshape(-1, self.hidden)
        return HierarchicalSoftmax(
            self.classes, weights.output, token_states, targets.ravel()
        )

    def _recurrent_backward(
        self, weights: Weights, cache: ForwardCache, grad_states: np.ndarray
    ) -> list[SparseGradient]:
        size = self.hidden
        grad_from_state = np.zeros_like(weights.from_state)
        grad_gates = np.empty_like(cache.gates)
        grad_hidden = np.zeros_like(cache.states[0])
        for step in reversed(range(len(grad_states))):
            gates = cache.gates[step]
            grad_gate = grad_gates[step]
            prev_state = cache.earlier[step]
            update = gates[:size]
            reset = gates[size : 2 * size]
            candidate = gates[2 * size :]
            grad_hidden += grad_states[step]
            grad_carry = grad_hidden * update
            grad_candidate = (grad_hidden - grad_carry) * (1 - candidate * candidate)
            np.multiply(grad_hidden, prev_state - candidate, out=grad_gate[:size])
            candidate_proj = cache.recurrent[step, 2 * size :]
            np.multiply(grad_candidate, candidate_proj, out=grad_gate[size : 2 * size])
            grad_gate[: 2 * size] *= gates[: 2 * size] * (2 - 2 * gates[: 2 * size])

            # The reset gate scales the candidate's recurrent term but not its input term.
            np.multiply(grad_candidate, reset, out=grad_gate[2 * size :])
            grad_from_state += grad_gate @ prev_state.T
            grad_hidden = (grad_carry + weights.from_state.T @ grad_gate) * (
                cache.inputs[step] != END
            )
            grad_gate[2 * size :] = grad_candidate

        unique_units, inverse = np.unique(cache.inputs.ravel(), return_inverse=True)
        grad_inputs = (
            (weights.from_input.T @ grad_gates).transpose(1, 0, 2).reshape(size, -1)
        )
        grad_embeddings = np.stack(
            [np.bincount(inverse, values) for values in grad_inputs], axis=1
        )
        return [
            SparseGradient(
                "embeddings", unique_units, grad_embeddings.astype(grad_gates.dtype)
            ),
            SparseGradient(
                "from_input", slice(None), (grad_gates @ cache.vectors).sum(axis=0)
            ),
            SparseGradient("from_state", slice(None), grad_from_state),
            SparseGradient(
                "gate_bias",
                slice(None),
                grad_gates.sum(axis=0).sum(axis=1, keepdims=True),
            ),
        ]


def train_epoch(
    network: GruNetwork,
    params: np.ndarray,
    units: np.ndarray,
    *,
    window: int,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Train for one epoch on ``units`` with truncated backpropagation and return the new weights.

    The units are split into parallel streams of about ``steps`` windows each, and the last stream
    wraps around to the start. The hidden state carries across windows, but gradients do not.
    Each step applies a row-wise RMSProp update to only the rows in its sparse gradient.
    """
    num_streams = min(-(-len(units) // (window * steps)), TOKENS_AT_ONCE // window)
    shape = (num_streams, -(-len(units) // num_streams))
    inputs, targets = (
        np.resize(sequence, shape).T for sequence in (np.roll(units, 1), units)
    )

    params = params.copy()
    matrices = network.view(params)._asdict()
    mean_squares = {
        name: np.zeros(matrix.shape[:-1], params.dtype)
        for name, matrix in matrices.items()
    }
    state = np.zeros((network.hidden, num_streams), params.dtype)
    for start in range(0, len(inputs), window):
        batch = slice(start, start + window)
        lr = learning_rate * (1 - start / len(inputs))
        grads, state = network.gradient(params, inputs[batch], targets[batch], state)
        for name, rows, values in grads:
            mean_square = row_sums(values * values) * (DECAY_RATE / values.shape[-1])
            mean_square += (1 - DECAY_RATE) * mean_squares[name][rows]
            mean_squares[name][rows] = mean_square
            values *= (lr / (np.sqrt(mean_square) + DAMPING))[..., None]
            matrices[name][rows] -= values
    return params
