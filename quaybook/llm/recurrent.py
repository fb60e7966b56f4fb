"""A small bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Windows are the columns of a ``(time, window)`` array of symbols. Both directions are stacked along the first axis
of a single array, so each time step takes only a few large numpy calls.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256


class GruNetwork(NamedTuple):
    """GRU weights. The rows of ``from_input`` and ``from_state`` hold the reset gate, update gate and candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_label: np.ndarray


class _GruStep(NamedTuple):
    embedded: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(
    num_labels: int, hidden_size: int, rng: np.random.Generator
) -> GruNetwork:
    """Initialise random weights. The first embedding column starts at 1 for every byte, so it acts as the bias term."""
    embedding = rng.normal(0, 1, (PADDING + 1, hidden_size))
    embedding[:, 0] = 1
    from_input, from_state = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (2, 2, 3 * hidden_size, hidden_size)
    )
    # Start with the update gate nearly closed so that early gradients propagate over many time steps.
    from_input[:, hidden_size : 2 * hidden_size, 0] = -1
    to_label = rng.normal(0, 0.1, (2, num_labels, hidden_size))
    return GruNetwork(
        *(
            weights.astype(np.float32)
            for weights in (embedding, from_input, from_state, to_label)
        )
    )


def predict_position_probabilities(
    network: GruNetwork, symbols: np.ndarray
) -> np.ndarray:
    """Return label probabilities with shape ``(time, label, window)``. Padding positions are all zero."""
    return _compute_probabilities(network, symbols, _run_forward_pass(network, symbols))


def train(
    network: GruNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train the network in place with Adam, taking one step per batch of windows and labels."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (learning_rate, (symbols, labels)) in enumerate(
        zip(learning_rates, batches), 1
    ):
        grads = compute_gradients(network, symbols, labels)
        clip_scale = 1 / max(1.0, np.sqrt(sum(np.sum(grad**2) for grad in grads)))
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * ((clip_scale * grad) ** 2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )


def compute_gradients(
    network: GruNetwork, symbols: np.ndarray, labels: np.ndarray
) -> GruNetwork:
    """Compute the gradient of the mean cross-entropy over non-padding positions by backpropagation through time."""
    hidden_size = network.from_state.shape[2]
    steps = list(_run_forward_pass(network, symbols))
    d_logits = _compute_probabilities(network, symbols, steps)
    d_logits[:, labels, np.arange(len(labels))] -= symbols != PADDING
    d_logits /= max(1, np.count_nonzero(symbols != PADDING))

    grads = GruNetwork(*(np.zeros_like(weights) for weights in network))
    d_state = np.zeros_like(steps[0].state)
    d_inputs = []
    for step, d_step_logits in zip(
        reversed(steps), _stack_bidirectional(d_logits)[::-1]
    ):
        grads.to_label[...] += d_step_logits @ step.state.mT
        d_state = d_state + network.to_label.mT @ d_step_logits
        reset = step.gates[:, :hidden_size]
        update = step.gates[:, hidden_size:]
        d_candidate = d_state * update * (1 - step.candidate**2)
        d_gates = np.concatenate(
            [d_candidate * step.recalled, d_state * (step.candidate - step.previous)],
            axis=1,
        )
        d_gates *= 2 * step.gates * (1 - step.gates)
        d_input_proj = np.concatenate([d_gates, d_candidate], axis=1)
        d_state_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
        grads.from_input[...] += d_input_proj @ step.embedded
        grads.from_state[...] += d_state_proj @ step.previous.mT
        d_inputs.append(d_input_proj.mT @ network.from_input)
        d_state = d_state * (1 - update) + network.from_state.mT @ d_state_proj

    flat_symbols = _stack_bidirectional(symbols)[::-1].ravel()
    for column, column_grads in enumerate(
        np.reshape(d_inputs, (len(flat_symbols), -1)).T
    ):
        grads.embedding[:, column] = np.bincount(
            flat_symbols, column_grads, PADDING + 1
        )
    return grads


def _run_forward_pass(network: GruNetwork, symbols: np.ndarray) -> Iterator[_GruStep]:
    hidden_size = network.from_state.shape[2]
    state = np.zeros((2, hidden_size, symbols.shape[1]), network.from_state.dtype)
    for step_symbols in _stack_bidirectional(symbols):
        embedded = network.embedding.take(step_symbols, axis=0)
        input_proj = network.from_input @ embedded.mT
        state_proj = network.from_state @ state
        gates = input_proj[:, : 2 * hidden_size]
        candidate = input_proj[:, 2 * hidden_size :]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, because numpy's tanh uses SIMD instructions.
        gates += state_proj[:, : 2 * hidden_size]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[:, :hidden_size] * state_proj[:, 2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= gates[:, hidden_size:]
        state += prev_state
        yield _GruStep(
            embedded,
            prev_state,
            gates,
            state_proj[:, 2 * hidden_size :],
            candidate,
            state,
        )


def _compute_probabilities(
    network: GruNetwork, symbols: np.ndarray, steps: Iterable[_GruStep]
) -> np.ndarray:
    direction_logits = np.stack([network.to_label @ step.state for step in steps])
    logits = direction_logits[:, 0] + direction_logits[::-1, 1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * (
        (symbols != PADDING)[:, None] / exp_logits.sum(axis=1, keepdims=True)
    )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
