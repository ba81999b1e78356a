"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Text windows are processed in batches of shape (time, window). Both directions are computed in the same
vectorised operations. The gates use the softsign activation to avoid computing exponentials.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_SYMBOLS = 257
_DIRECTIONS = 2
_RESET, _UPDATE, _CANDIDATE = range(3)
_MOMENTUM, _SMOOTHING = 0.9, 0.99


class _StepState(NamedTuple):
    """Activations for one time step, each of shape (direction, window, unit); ``gates`` stacks reset and update."""

    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights: ``inputs`` (gate, direction * symbol, unit), ``recurrent`` (gate, direction, unit, unit),
    ``output`` (direction, label, unit) and ``bias`` (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialise random weights, biasing the update gates towards retaining the previous hidden state."""
        shapes = [
            (3, _DIRECTIONS * _SYMBOLS, hidden_size),
            (3, _DIRECTIONS, hidden_size, hidden_size),
            (_DIRECTIONS, num_labels, hidden_size),
            (num_labels, 1),
        ]
        network = cls(
            *[
                rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)
                for shape in shapes
            ]
        )
        network.inputs[_UPDATE] -= 1
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each label at each position, with shape (label, time, window)."""
        states = [step.state for step in self._steps(_bidirectional_indices(windows))]
        return self._softmax(_states_by_position(states)).reshape(-1, *windows.shape)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Return the gradient of the mean cross-entropy over non-padding positions, given one label per window."""
        symbols = _bidirectional_indices(windows)
        steps = list(self._steps(symbols))
        states = _states_by_position([step.state for step in steps])
        is_text = windows.ravel() != PADDING
        grad_logits = self._softmax(states)
        grad_logits[np.tile(labels, len(windows)), np.arange(windows.size)] -= 1
        grad_logits *= is_text / is_text.sum()

        grad_forward, grad_backward = (grad_logits.T @ self.output).reshape(
            _DIRECTIONS, *windows.shape, -1
        )
        grad_inputs, grad_recurrent = self._through_time(
            steps, np.stack([grad_forward, grad_backward[::-1]], axis=1)
        )
        hidden_size = self.inputs.shape[-1]
        flat_indices = (
            symbols[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        summed_grads = [
            np.bincount(flat_indices, grad_gate.ravel(), self.inputs[0].size)
            for grad_gate in grad_inputs
        ]
        grad_embeddings = np.reshape(summed_grads, self.inputs.shape)
        return ByteGru(
            grad_embeddings,
            grad_recurrent,
            grad_logits @ states,
            grad_logits.sum(axis=1, keepdims=True),
        )

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepState]:
        state = np.zeros((*symbols.shape[1:], self.inputs.shape[-1]), self.inputs.dtype)
        for step_symbols in symbols:
            preactivations = self.inputs.take(step_symbols, axis=1)
            hidden_proj = state @ self.recurrent
            preactivations[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
            gates = _softsign(preactivations[:_CANDIDATE])
            gates += 1
            gates *= 0.5
            preactivations[_CANDIDATE] += gates[_RESET] * hidden_proj[_CANDIDATE]
            candidate = _softsign(preactivations[_CANDIDATE])
            state = state + gates[_UPDATE] * (candidate - state)
            yield _StepState(gates, hidden_proj[_CANDIDATE], candidate, state)

    def _through_time(
        self, steps: list[_StepState], grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return gradients for each step's gate inputs and the recurrent weights."""
        grad_inputs = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_carry = np.zeros_like(grad_states[0])
        prev_states = [np.zeros_like(grad_carry), *[step.state for step in steps]]
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        for t in reversed(range(len(steps))):
            (gates, hidden_proj, candidate, _), prev_state = steps[t], prev_states[t]
            grad_state = grad_carry + grad_states[t]
            grad_candidate = grad_state * gates[_UPDATE] * (1 - np.abs(candidate)) ** 2
            grad_gates = np.stack(
                [
                    grad_candidate * hidden_proj,
                    grad_state * (candidate - prev_state),
                    grad_candidate,
                ]
            )
            grad_gates[:_CANDIDATE] *= 2 * np.minimum(gates, 1 - gates) ** 2
            grad_inputs[:, t] = grad_gates
            grad_gates[_CANDIDATE] *= gates[_RESET]
            grad_recurrent += prev_state.swapaxes(1, 2) @ grad_gates
            grad_carry = grad_state * (1 - gates[_UPDATE]) + (
                grad_gates @ recurrent_transposed
            ).sum(axis=0)
        return grad_inputs, grad_recurrent

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        logits = (self.output @ states.swapaxes(1, 2)).sum(axis=0) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def train(
    network: ByteGru,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Train the network in place on batches of windows and labels, using Adam with linear learning rate decay."""
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - _SMOOTHING**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network, network.gradient(*sample_batch()), exp_avgs, exp_avg_sqs
        ):
            exp_avg += (1 - _MOMENTUM) * (grad - exp_avg)
            exp_avg_sq += (1 - _SMOOTHING) * (grad**2 - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs``, with shape (time, direction, window)."""
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _states_by_position(states: list[np.ndarray]) -> np.ndarray:
    """Arrange per-step hidden states in text order, with shape (direction, position, unit)."""
    ordered_states = [state[0] for state in states] + [
        state[1] for state in reversed(states)
    ]
    return np.concatenate(ordered_states).reshape(_DIRECTIONS, -1, states[0].shape[-1])


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply the softsign activation ``x / (1 + |x|)`` in place."""
    denominator = np.abs(values)
    denominator += 1
    values /= denominator
    return values
