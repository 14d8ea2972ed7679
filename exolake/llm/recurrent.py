"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, unit, window). Both directions are computed in the same
loop; the second reads each window in reverse.
"""

from typing import NamedTuple

import numpy as np

from exolake.llm.training import Parameters, sigmoid, softmax


class ForwardPass(NamedTuple):
    """The `logits` for a batch of windows, and the activations cached for backpropagation."""

    logits: np.ndarray
    attention: np.ndarray
    votes: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights. The first three arrays stack update, reset and candidate rows."""

    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_normal(2, 3 * hidden_size, input_size),
        "recurrent": init_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        # The attention query and the output weights for each direction.
        "readout": init_normal(2, 2, hidden_size) / 2,
        "bias": np.zeros(1, np.float32),
    }


def forward(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> ForwardPass:
    """Score windows of `inputs` (step, window, input), attending only where `mask` is true."""
    seq_len, batch_size, _ = inputs.shape
    hidden_size = parameters["recurrent"].shape[-1]
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    readouts = np.empty((seq_len, 2, 2, batch_size), inputs.dtype)
    states, step_cache = [], []
    for step in range(seq_len):
        step_inputs = inputs[[step, -1 - step]]
        input_proj = parameters["input"] @ step_inputs.mT + parameters["gate_bias"]
        hidden_proj = parameters["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        candidate = np.tanh(
            input_proj[:, -hidden_size:]
            + gates[:, hidden_size:] * hidden_proj[:, -hidden_size:]
        )
        prev_state = state
        state = state + gates[:, :hidden_size] * (candidate - state)
        readouts[step] = parameters["readout"] @ state
        if training:
            states.append(state)
            step_cache.append(
                (
                    step_inputs,
                    prev_state,
                    gates,
                    candidate,
                    hidden_proj[:, -hidden_size:],
                )
            )

    # The output is linear in the pooled state, so per-step logits can be computed before pooling.
    attention_scores, step_logits = (readouts[:, 0] + readouts[::-1, 1]).swapaxes(0, 1)
    attention = softmax(np.where(mask, attention_scores, -1e4))
    logits = (attention * step_logits).sum(axis=0) + parameters["bias"]
    return ForwardPass(logits, attention, step_logits, np.array(states), step_cache)


def backward(
    parameters: Parameters, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate `d_logits` through a training pass; return parameter and input gradients."""
    hidden_size = parameters["recurrent"].shape[-1]
    d_step_logits = cache.attention * d_logits
    d_attention_scores = d_step_logits * (
        cache.votes - (cache.logits - parameters["bias"])
    )
    d_aligned = np.stack([d_attention_scores, d_step_logits], axis=1)
    d_readouts = np.stack([d_aligned, d_aligned[::-1]], axis=1)
    d_states = parameters["readout"].mT @ d_readouts

    gradients = {
        name: np.zeros_like(parameters[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    gradients["readout"] = (d_readouts @ cache.states.mT).sum(axis=0)
    gradients["bias"] = d_logits.sum(keepdims=True)
    d_step_inputs, d_state = [], 0
    for step in reversed(range(len(cache.steps))):
        step_inputs, prev_state, gates, candidate, candidate_hidden_proj = cache.steps[
            step
        ]
        d_state = d_state + d_states[step]
        d_candidate = d_state * gates[:, :hidden_size] * (1 - candidate**2)
        d_gates = np.concatenate(
            [d_state * (candidate - prev_state), d_candidate * candidate_hidden_proj],
            axis=1,
        )
        d_gates *= gates * (1 - gates)
        d_input_proj = np.concatenate([d_gates, d_candidate], axis=1)
        d_hidden_proj = np.concatenate(
            [d_gates, d_candidate * gates[:, hidden_size:]], axis=1
        )
        gradients["input"] += d_input_proj @ step_inputs
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_step_inputs.append(d_input_proj.mT @ parameters["input"])
        d_state = (
            d_state * (1 - gates[:, :hidden_size])
            + parameters["recurrent"].mT @ d_hidden_proj
        )
    d_inputs_reversed = np.array(d_step_inputs)
    return gradients, d_inputs_reversed[::-1, 0] + d_inputs_reversed[:, 1]
