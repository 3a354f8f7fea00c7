"""A small bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are concatenated into one matrix without padding. Timestep t processes row t of every
sequence that is long enough, so one very long sequence adds no padding overhead to the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from slopewise.llm.word_arrays import lengths_to_offsets

DIRECTIONS = ("forward", "backward")
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02


@dataclass(frozen=True)
class BiLstm:
    """A tanh embedding, one LSTM per direction, and a logistic layer over all three outputs."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> BiLstm:
        shapes = {"embed": (input_size, hidden_size), "out": (3 * hidden_size,)}
        biases = {"embed_bias": np.zeros(hidden_size), "out_bias": np.zeros(1)}
        for direction in DIRECTIONS:
            shapes |= {
                f"{direction}_input": (hidden_size, 4 * hidden_size),
                f"{direction}_state": (hidden_size, 4 * hidden_size),
            }
            # Gate order: input, forget, output, candidate. A forget bias of 1 helps retain state.
            biases[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size)
        weights = {
            name: rng.normal(0, 0.05, shape) for name, shape in shapes.items()
        } | biases
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row, given the length of each sequence."""
        return self._forward(inputs, lengths)[0]

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        logits, features, caches = self._forward(inputs, lengths)
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        grads = {"out": features.T @ d_logits, "out_bias": d_logits.sum(keepdims=True)}
        embedded = np.hsplit(features, 3)[0]
        d_embedded, *d_states = np.hsplit(np.outer(d_logits, self.weights["out"]), 3)
        for direction, cache, d_state in zip(DIRECTIONS, caches, d_states):
            w_recurrent = self.weights[f"{direction}_state"]
            d_gates, grads[f"{direction}_state"] = _backward_pass(
                w_recurrent, cache, d_state
            )
            grads[f"{direction}_input"] = embedded.T @ d_gates
            grads[f"{direction}_bias"] = d_gates.sum(axis=0)
            d_embedded = d_embedded + d_gates @ self.weights[f"{direction}_input"].T
        d_preact = d_embedded * (1 - embedded**2)
        return grads | {
            "embed": inputs.T @ d_preact,
            "embed_bias": d_preact.sum(axis=0),
        }

    def train(
        self,
        batches: Sequence[tuple[np.ndarray, ...]],
        n_epochs: int,
        rng: np.random.Generator,
    ) -> None:
        """Train on (inputs, lengths, labels) batches using AdamW and linear learning rate decay."""
        exp_avg = {name: np.zeros_like(values) for name, values in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(n_epochs)]
        )
        for step, batch_idx in enumerate(batch_order, 1):
            lr = LEARNING_RATE * (1 - (step - 1) / len(batch_order))
            for name, gradient in self.gradients(*batches[batch_idx]).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-4
                update = (
                    exp_avg[name] / (1 - 0.9**step) / denom
                    + WEIGHT_DECAY * self.weights[name]
                )
                self.weights[name] -= lr * update

    def _forward(self, inputs: np.ndarray, lengths: np.ndarray) -> tuple:
        weights = self.weights
        embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
        layer_outputs, caches = [embedded], []
        for direction, timesteps in zip(DIRECTIONS, _timestep_indices(lengths)):
            input_proj = (
                embedded @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
            )
            states, cache = _forward_pass(
                weights[f"{direction}_state"], input_proj, timesteps
            )
            layer_outputs.append(states)
            caches.append(cache)
        features = np.hstack(layer_outputs)
        return features @ weights["out"] + weights["out_bias"], features, caches


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _timestep_indices(lengths: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the row indices for each timestep in the forward and backward directions.

    Sequences are sorted longest first, so the ones still active always form a prefix.
    """
    order = np.argsort(-lengths, kind="stable")
    first_rows = lengths_to_offsets(lengths)[order]
    last_rows = np.cumsum(lengths)[order] - 1
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    forward = [first_rows[:n] + step for step, n in enumerate(n_active)]
    return forward, [last_rows[:n] - step for step, n in enumerate(n_active)]


def _forward_pass(
    w_recurrent: np.ndarray, input_proj: np.ndarray, timesteps: list[np.ndarray]
) -> tuple:
    hidden_size = len(w_recurrent)
    states = np.empty((len(input_proj), hidden_size), input_proj.dtype)
    cache = []
    state = cell = np.zeros((len(timesteps[0]), hidden_size), input_proj.dtype)
    for rows in timesteps:
        prev_state = state[: len(rows)]
        prev_cell = cell[: len(rows)]
        preact = input_proj[rows] + prev_state @ w_recurrent
        gates = _sigmoid(preact[:, : 3 * hidden_size])
        candidate = np.tanh(preact[:, 3 * hidden_size :])
        cell = (
            gates[:, :hidden_size] * candidate
            + gates[:, hidden_size : 2 * hidden_size] * prev_cell
        )
        tanh_cell = np.tanh(cell)
        states[rows] = state = gates[:, 2 * hidden_size :] * tanh_cell
        cache.append((rows, prev_state, prev_cell, gates, candidate, tanh_cell))
    return states, cache


def _backward_pass(
    w_recurrent: np.ndarray, cache: list[tuple], d_states: np.ndarray
) -> tuple:
    """Backpropagate hidden state gradients to the gate pre-activations and recurrent weights."""
    hidden_size = len(w_recurrent)
    d_preact = np.empty((len(d_states), 4 * hidden_size), d_states.dtype)
    d_recurrent = np.zeros_like(w_recurrent)
    d_next_state, d_next_cell = np.zeros(
        (2, len(cache[0][0]), hidden_size), d_states.dtype
    )
    for rows, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(cache):
        active = slice(len(rows))
        d_state = d_states[rows] + d_next_state[active]
        d_cell = d_next_cell[active] + d_state * gates[:, 2 * hidden_size :] * (
            1 - tanh_cell**2
        )
        d_gates = np.hstack(
            [d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell]
        )
        d_candidate = d_cell * gates[:, :hidden_size] * (1 - candidate**2)
        d_preact[rows] = d_step_preact = np.hstack(
            [d_gates * gates * (1 - gates), d_candidate]
        )
        d_recurrent += prev_state.T @ d_step_preact
        d_next_state[active] = d_step_preact @ w_recurrent.T
        d_next_cell[active] = d_cell * gates[:, hidden_size : 2 * hidden_size]
    return d_preact, d_recurrent
