"""Forward and backward passes for a bidirectional GRU layer with attention pooling.

Arrays have shape (step, direction, feature, window), so a single matrix multiplication advances
both directions for a batch of windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "from_input": sample_normal(2, 3 * n_hidden, n_inputs),
        "from_state": sample_normal(2, 3 * n_hidden, n_hidden) / 2,
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        # The first row produces a step's attention score, the second the value to be pooled.
        "readout": np.tile(sample_normal(2, 1, n_hidden), (1, 2, 1)),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logit for each window and a function that backpropagates the logit gradients.

    `inputs` has one vector per step and window, and `mask` is false for right padding. The backward
    function returns the weight and input gradients, and requires `learning=True`.
    """
    n_steps, n_windows, _ = inputs.shape
    n_hidden = weights["from_state"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    bidir_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
    tape = []
    outputs = np.empty((n_steps, 2, 2, n_windows), inputs.dtype)
    for step in range(n_steps):
        input_proj = weights["from_input"] @ bidir_inputs[step].swapaxes(1, 2)
        input_proj += weights["gate_bias"]
        state_proj = weights["from_state"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + state_proj[:, : 2 * n_hidden])
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:] * bidir_mask[step]
        recurrent_term = state_proj[:, 2 * n_hidden :]
        candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * recurrent_term)
        prev_state = state
        state = state + update * (candidate - state)
        outputs[step] = weights["readout"] @ state
        if learning:
            tape.append((prev_state, reset, update, recurrent_term, candidate, state))
    scores, values = (outputs[:, 0] + outputs[::-1, 1]).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_output = np.stack([d_values * (values - pooled), d_values], axis=1)
        d_outputs = np.stack([d_output, d_output[::-1]], axis=1)
        gradients, d_inputs = _backprop_through_time(
            weights, bidir_inputs, tape, d_outputs
        )
        gradients["bias"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return pooled + weights["bias"], backward


def _backprop_through_time(
    weights: Weights, inputs: np.ndarray, tape: list[tuple], d_outputs: np.ndarray
) -> tuple[Weights, np.ndarray]:
    names = ("from_input", "from_state", "gate_bias", "readout")
    gradients = {name: np.zeros_like(weights[name]) for name in names}
    d_inputs, d_state = np.empty_like(inputs), 0
    for step, (prev_state, reset, update, recurrent_term, candidate, state) in reversed(
        list(enumerate(tape))
    ):
        d_state = d_state + weights["readout"].swapaxes(1, 2) @ d_outputs[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_state_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        gradients["readout"] += d_outputs[step] @ state.swapaxes(1, 2)
        gradients["from_input"] += d_input_proj @ inputs[step]
        gradients["from_state"] += d_state_proj @ prev_state.swapaxes(1, 2)
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_inputs[step] = d_input_proj.swapaxes(1, 2) @ weights["from_input"]
        d_state = (
            d_state * (1 - update) + weights["from_state"].swapaxes(1, 2) @ d_state_proj
        )
    return gradients, d_inputs
