"""A byte-level bidirectional GRU, trained with backpropagation through time.

Each direction has an update gate ``z``, a reset gate ``r`` and a candidate state ``n``::

    z = (1 + s(Ez[byte] + h Uz)) / 2
    r = (1 + s(Er[byte] + h Ur)) / 2
    n = s(En[byte] + r * (h Un))
    h = h + z * (n - h)

``s`` is softsign, ``x / (1 + |x|)``, which NumPy computes four times faster than tanh. A softmax
layer over the hidden states of both directions classifies each position.

Windows are the columns of a ``(time, window)`` byte array, right-padded with ``PADDING``. Its
embedding is zero, so the backward state is still zero when it reaches the last non-padding byte.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = PADDING + 1


class Weights(NamedTuple):
    """Model parameters or their gradients."""

    embedding: np.ndarray  # shape: (gates, directions * vocab size, units)
    recurrent: np.ndarray  # shape: (gates, directions, units, units)
    output: np.ndarray  # shape: (directions, labels, units)
    bias: np.ndarray  # shape: (labels, 1)


def init_weights(units: int, num_labels: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights, biasing the update gates to retain about eight bytes."""
    embedding = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, units))
    embedding[0] -= 3
    embedding[:, PADDING::_VOCAB_SIZE] = 0
    recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
    output = rng.normal(0, units**-0.5, (2, num_labels, units))
    params = embedding, recurrent, output, np.zeros((num_labels, 1))
    return Weights(*(param.astype(np.float32) for param in params))


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _get_embedding_indices(windows: np.ndarray) -> np.ndarray:
    """Return the embedding row indices for both directions at each time step."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _compute_hidden_states(
    weights: Weights, indices: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the initial and per-step hidden states, saving activations to ``cache`` if given."""
    num_steps, _, batch_size = indices.shape
    states = np.zeros(
        (num_steps + 1, 2, batch_size, weights.output.shape[2]), weights.output.dtype
    )
    for step_indices, state, next_state in zip(indices, states, states[1:]):
        activations = weights.embedding.take(step_indices, axis=1)
        hidden_proj = state @ weights.recurrent
        gates, (update, reset, candidate) = activations[:2], activations
        gates += hidden_proj[:2]
        _softsign(gates)
        gates += 1
        gates *= 0.5
        candidate += reset * hidden_proj[2]
        _softsign(candidate)
        np.subtract(candidate, state, out=next_state)
        next_state *= update
        next_state += state
        if cache is not None:
            cache.append((activations, hidden_proj[2]))
    return states


def _softmax(weights: Weights, states: np.ndarray) -> np.ndarray:
    scores = weights.output[0] @ states[1:, 0].mT
    scores += weights.output[1] @ states[:0:-1, 1].mT
    scores += weights.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape ``(time, label, window)``, with zeros at padded positions."""
    return (
        _softmax(
            weights, _compute_hidden_states(weights, _get_embedding_indices(windows))
        )
        * (windows != PADDING)[:, None]
    )


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-position cross-entropy, given one label per window."""
    indices = _get_embedding_indices(windows)
    cache = []
    states = _compute_hidden_states(weights, indices, cache)
    valid_mask = windows != PADDING
    d_scores = _softmax(weights, states)
    d_scores[:, labels, np.arange(len(labels))] -= 1
    d_scores *= valid_mask[:, None] / valid_mask.sum()
    d_by_direction = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_states = d_by_direction.mT @ weights.output

    d_inputs = np.empty((3, *d_states.shape), d_states.dtype)
    d_recurrent = np.zeros_like(weights.recurrent)
    d_state = 0
    for step in reversed(range(len(cache))):
        (update, reset, candidate), candidate_proj = cache[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
        d_update = (
            d_state
            * (candidate - states[step])
            * 2
            * np.minimum(update, 1 - update) ** 2
        )
        d_reset = d_candidate * candidate_proj * 2 * np.minimum(reset, 1 - reset) ** 2
        d_inputs[:, step] = d_update, d_reset, d_candidate
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
        d_recurrent += states[step].mT @ d_hidden_proj
        d_state = d_state * (1 - update) + (d_hidden_proj @ weights.recurrent.mT).sum(
            axis=0
        )

    d_embedding = np.zeros_like(weights.embedding)
    for gate, unit in np.ndindex(3, d_embedding.shape[2]):
        d_unit_inputs = d_inputs[gate, ..., unit].ravel()
        d_embedding[gate, :, unit] = np.bincount(
            indices.ravel(), d_unit_inputs, 2 * _VOCAB_SIZE
        )
    d_embedding[:, PADDING::_VOCAB_SIZE] = 0
    d_output = (d_by_direction @ states[1:]).sum(axis=0)
    return Weights(
        d_embedding, d_recurrent, d_output, d_scores.sum(axis=(0, 2))[:, None]
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with Adam, one ``(windows, labels)`` batch per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        for param, grad, m, v in zip(
            weights, compute_gradients(weights, *batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
