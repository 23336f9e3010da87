"""Forward and backward passes for a bidirectional GRU with attention pooling and one logit per sequence.

Arrays are laid out as (step, direction, unit, sequence). Both directions are computed in the same matrix
multiplications, and each gate is contiguous in memory across all sequences.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tillhouse.llm.training import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. Gate matrix rows are ordered as reset gate, update gate, candidate state."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.standard_normal(shape) / np.sqrt(2 * shape[-1])
        for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def _stack_bidirectional(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)


def _compute_hidden_states(
    weights: Weights, steps: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden states of both directions, shaped (step, unit, sequence).

    If ``cache`` is given, each step's activations are appended to it for backpropagation.
    """
    hidden_size = weights["recurrent"].shape[2]
    states = np.empty((len(steps), 2, hidden_size, steps.shape[3]), steps.dtype)
    state = np.zeros_like(states[0])
    for t, step in enumerate(steps):
        input_proj = weights["input"] @ step + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        if cache is not None:
            cache.append(
                (state, reset, update, candidate, hidden_proj[:, -hidden_size:])
            )
        state = candidate + update * (state - candidate)
        states[t, 0], states[-1 - t, 1] = state
    return states.reshape(len(steps), 2 * hidden_size, -1)


def _pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("ts,tus->us", attention, states)
    return attention, pooled, weights["output"] @ pooled + weights["output_bias"]


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute logits for ``inputs`` shaped (step, sequence, feature). Attention ignores steps where ``mask`` is false."""
    return _pool(
        weights, _compute_hidden_states(weights, _stack_bidirectional(inputs)), mask
    )[2]


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Return the loss gradients with respect to the weights and the inputs.

    ``loss_grad_fn`` takes the logits and returns the gradient of the loss with respect to them.
    """
    steps, cache = _stack_bidirectional(inputs), []
    states = _compute_hidden_states(weights, steps, cache)
    attention, pooled, logits = _pool(weights, states, mask)

    d_logits = loss_grad_fn(logits)
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = attention * np.einsum("us,tus->ts", d_pooled, states - pooled)
    d_states = (
        attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_forward, d_backward = np.split(d_states, 2, axis=1)
    d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

    d_input_proj, d_recurrent, d_prev_state = [], 0, 0
    for d_state, (prev_state, reset, update, candidate, candidate_proj) in zip(
        d_states[::-1], cache[::-1], strict=True
    ):
        d_state = d_state + d_prev_state
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
        d_recurrent = d_recurrent + d_hidden_proj @ prev_state.swapaxes(1, 2)
        d_prev_state = (
            d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
        )

    d_input_proj = np.stack(d_input_proj[::-1])
    d_steps = d_input_proj.swapaxes(2, 3) @ weights["input"]
    d_weights = {
        "input": (d_input_proj @ steps.swapaxes(2, 3)).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("ts,tus->u", d_scores, states),
        "output": pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    return d_weights, d_steps[:, 0] + d_steps[::-1, 1]
