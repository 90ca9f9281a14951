"""A small bidirectional GRU (Cho et al., 2014) that classifies every byte of a sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol for short sequences. It forces the update gate to zero, so it never changes the hidden state.
PADDING = 256
_N_SYMBOLS = 257
_RESET, _UPDATE, _PROPOSAL = range(3)


class BidirectionalGRU(NamedTuple):
    """GRU weights for both directions. Inputs are symbol arrays with one sequence per column."""

    # Shape: (gate, direction * symbol, unit).
    inputs: np.ndarray
    # Shape: (gate, direction, unit, unit).
    recurrent: np.ndarray
    # Shape: (direction, class, unit).
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def random(
        cls, n_units: int, n_classes: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        def sample_normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        inputs = sample_normal(0.3, 3, 2 * _N_SYMBOLS, n_units)
        # Bias the update gates so that initial memory timescales range from one byte to a few dozen.
        inputs[_UPDATE] -= np.linspace(-0.5, 1.8, n_units, dtype=np.float32)
        inputs[_UPDATE, PADDING::_N_SYMBOLS] = -1e4
        recurrent = sample_normal(0.5 / np.sqrt(n_units), 3, 2, n_units, n_units)
        return cls(
            inputs,
            recurrent,
            sample_normal(0.3, 2, n_classes, n_units),
            np.zeros((n_classes, 1), np.float32),
        )

    def _steps(
        self, input_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the hidden states, gate activations and the candidate's hidden-state projection at each time step."""
        states = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_ids in input_ids:
            gates = self.inputs.take(step_ids, axis=1)
            hidden_proj = states @ self.recurrent
            sigmoid_gates = gates[:_PROPOSAL]
            candidate = gates[_PROPOSAL]
            sigmoid_gates += hidden_proj[:_PROPOSAL]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            states = states + gates[_UPDATE] * (candidate - states)
            yield states, gates, hidden_proj[_PROPOSAL]

    def _classify(self, states: Iterable[np.ndarray]) -> np.ndarray:
        logits = np.stack([self.outputs @ state.swapaxes(1, 2) for state in states])
        logits = logits[:, 0] + logits[::-1, 1] + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, sequence), with zeros at padded positions."""
        states = (step[0] for step in self._steps(_input_rows(symbols)))
        return self._classify(states) * (symbols != PADDING)[:, None]

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> BidirectionalGRU:
        """Compute the gradient of the mean cross-entropy over all bytes using backpropagation through time."""
        input_ids = _input_rows(symbols)
        states, gates, hidden_proj = map(np.stack, zip(*self._steps(input_ids)))
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        d_logits = self._classify(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        is_byte = symbols != PADDING
        d_logits *= is_byte[:, None] / is_byte.sum()
        d_step_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_states = d_step_logits.swapaxes(2, 3) @ self.outputs

        d_inputs = np.empty_like(gates)
        d_hidden_proj = np.empty_like(gates)
        d_state = 0
        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        for step in reversed(range(len(input_ids))):
            reset, update, candidate = gates[step]
            d_state = d_state + d_output_states[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_inputs[step, _RESET] = (
                d_candidate * hidden_proj[step] * 2 * reset * (1 - reset)
            )
            d_inputs[step, _UPDATE] = (
                d_state * (candidate - prev_states[step]) * 2 * update * (1 - update)
            )
            d_inputs[step, _PROPOSAL] = d_candidate
            d_hidden_proj[step] = d_inputs[step]
            d_hidden_proj[step, _PROPOSAL] *= reset
            d_state = d_state * (1 - update) + (
                d_hidden_proj[step] @ recurrent_transposed
            ).sum(axis=0)

        d_inputs_by_unit = d_inputs.transpose(1, 4, 0, 2, 3).reshape(-1, input_ids.size)
        d_input_weights = np.stack(
            [
                np.bincount(input_ids.ravel(), grad, 2 * _N_SYMBOLS)
                for grad in d_inputs_by_unit
            ]
        )
        return BidirectionalGRU(
            d_input_weights.reshape(3, -1, 2 * _N_SYMBOLS).swapaxes(1, 2),
            (prev_states.swapaxes(2, 3)[:, None] @ d_hidden_proj).sum(axis=0),
            (d_step_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )


def _input_rows(symbols: np.ndarray) -> np.ndarray:
    """Return input weight row indices of shape (step, direction, sequence). The second direction is reversed."""
    return np.stack([symbols, symbols[::-1] + _N_SYMBOLS], axis=1, dtype=np.intp)


def train(
    network: BidirectionalGRU,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> None:
    """Train the network in place with Adam, using one (symbols, labels) batch per learning rate in ``lr_schedule``."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(lr_schedule, batches), start=1):
        gradients = network.gradients(*batch)
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        for weights, gradient, exp_avg, exp_avg_sq in zip(
            network, gradients, first_moments, second_moments
        ):
            clipped = gradient / max(norm, 1.0)
            exp_avg += 0.1 * (clipped - exp_avg)
            exp_avg_sq += 0.01 * (clipped * clipped - exp_avg_sq)
            weights -= (
                lr
                * (exp_avg / (1 - 0.9**step))
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
