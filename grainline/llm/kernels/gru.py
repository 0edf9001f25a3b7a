"""Bidirectional gated recurrent unit (GRU) network that predicts a class distribution for each byte of a window.

Windows are byte arrays of shape (position, window), padded with ``PAD_BYTE``. Each direction's gates are stored
in the order update, reset, candidate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from grainline.llm.kernels.words import PAD_BYTE

DIRECTIONS = (slice(None), slice(None, None, -1))
# This input saturates the update gate at exactly 1, so padding leaves the state unchanged and gets no gradient.
GATE_SATURATION = 100.0
PEAK_LEARNING_RATE = 0.04


class GruNetwork(NamedTuple):
    inputs: np.ndarray  # shape (direction, gate, byte, unit); includes the gate biases
    recurrent: np.ndarray  # shape (direction, gate, unit, unit)
    outputs: np.ndarray  # shape (direction, class, unit)
    bias: np.ndarray  # shape (class, 1)


def init_network(
    num_units: int, num_classes: int, rng: np.random.Generator
) -> GruNetwork:
    shapes = (
        (2, 3, 256, num_units),
        (2, 3, num_units, num_units),
        (2, num_classes, num_units),
        (num_classes, 1),
    )
    network = GruNetwork(
        *(rng.normal(0, 0.25, shape).astype(np.float32) for shape in shapes)
    )
    network.inputs[:, 0, PAD_BYTE] = GATE_SATURATION
    return network


def _forward_steps(
    inputs: np.ndarray, recurrent: np.ndarray, windows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the forward pass in one direction, yielding each new state and the activations backpropagation needs."""
    state = np.zeros((windows.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for symbols in windows:
        gates = inputs.take(symbols, axis=1)
        hidden_proj = state @ recurrent
        prev_state = state
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = prev_state - candidate
        state *= update
        state += candidate
        yield state, prev_state, gates, hidden_proj[2]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def predict_position_probabilities(
    network: GruNetwork, windows: np.ndarray
) -> np.ndarray:
    """Return class probabilities of shape (position, class, window), with zeros at padded positions."""
    logits = np.tile(network.bias, (len(windows), 1, windows.shape[1]))
    for order, inputs, recurrent, outputs in zip(
        DIRECTIONS, network.inputs, network.recurrent, network.outputs
    ):
        for step_logits, (state, *_) in zip(
            logits[order], _forward_steps(inputs, recurrent, windows[order])
        ):
            step_logits += outputs @ state.T
    return _softmax(logits) * (windows != PAD_BYTE)[:, None]


def compute_gradient(
    network: GruNetwork, windows: np.ndarray, labels: np.ndarray
) -> GruNetwork:
    """Compute the gradient of the mean per-byte cross-entropy by backpropagation through time."""
    tapes = [
        list(_forward_steps(inputs, recurrent, windows[order]))
        for order, inputs, recurrent in zip(
            DIRECTIONS, network.inputs, network.recurrent
        )
    ]
    states = [
        np.stack([step[0] for step in tape])[order]
        for order, tape in zip(DIRECTIONS, tapes)
    ]
    d_logits = _softmax(
        network.bias
        + sum(outputs @ hidden.mT for outputs, hidden in zip(network.outputs, states))
    )
    d_logits[:, labels, np.arange(len(labels))] -= 1
    is_text = windows != PAD_BYTE
    d_logits *= is_text[:, None] / is_text.sum()

    grads = GruNetwork(*map(np.zeros_like, network))
    num_units = network.recurrent.shape[-1]
    for direction, (order, tape) in enumerate(zip(DIRECTIONS, tapes)):
        grads.outputs[direction] = (d_logits @ states[direction]).sum(axis=0)
        d_state_from_logits = (d_logits.mT @ network.outputs[direction])[order]
        d_gates = np.empty((3, *d_state_from_logits.shape), d_state_from_logits.dtype)
        d_state = 0
        for position in reversed(range(len(tape))):
            _, prev_state, (update, reset, candidate), candidate_proj = tape[position]
            d_state = d_state + d_state_from_logits[position]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * candidate_proj * 2 * reset * (1 - reset)
            d_gates[:, position] = d_hidden_proj = np.stack(
                [d_update, d_reset, d_candidate]
            )
            d_hidden_proj[2] *= reset
            grads.recurrent[direction] += prev_state.T @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ network.recurrent[direction].mT
            ).sum(axis=0)
        indices = (
            windows[order].astype(np.intp)[..., None] * num_units + np.arange(num_units)
        ).ravel()
        for gate, d_gate in enumerate(d_gates):
            grads.inputs[direction, gate] = np.bincount(
                indices, d_gate.ravel(), 256 * num_units
            ).reshape(256, num_units)
    grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
    return grads


def train(
    network: GruNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
) -> None:
    """Train the network in place with Adam, decaying the learning rate linearly to zero over ``num_steps`` batches."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, num_steps + 1), batches):
        step_size = (
            PEAK_LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network,
            compute_gradient(network, windows, labels),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
