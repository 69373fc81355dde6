"""A bidirectional GRU with attention pooling and backpropagation, implemented in numpy.

Inputs have shape (step, feature, window), and masks have shape (step, window). The window axis comes
last so that each gate is contiguous in memory for the whole batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]

_DIRECTIONS = {"ahead": 1, "back": -1}


def initial_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize small random weights. Each direction's rows are update gate, reset gate, candidate."""
    shapes = {
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
        "output_bias": (1,),
    }
    for direction in _DIRECTIONS:
        shapes[f"{direction}_input"] = (3 * hidden_size, input_size)
        shapes[f"{direction}_state"] = (3 * hidden_size, hidden_size)
        shapes[f"{direction}_bias"] = (3 * hidden_size, 1)
    return {
        name: rng.normal(0, 0 if "bias" in name else shape[-1] ** -0.5, shape).astype(
            np.float32
        )
        for name, shape in shapes.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def logits(parameters: Parameters, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute the logit for each window. Every window must have at least one unmasked step."""
    states = [
        _forward_pass(parameters, direction, inputs, mask) for direction in _DIRECTIONS
    ]
    return _attention_pool(parameters, np.concatenate(states, axis=1), mask)[0]


def gradients(
    parameters: Parameters,
    inputs: np.ndarray,
    mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Parameters, np.ndarray]:
    """Compute parameter and input gradients. ``loss_grad_fn`` maps logits to their loss gradients."""
    tapes = {direction: [] for direction in _DIRECTIONS}
    direction_states = [
        _forward_pass(parameters, direction, inputs, mask, tapes[direction])
        for direction in tapes
    ]
    states = np.concatenate(direction_states, axis=1)
    outputs, weights, step_logits = _attention_pool(parameters, states, mask)

    d_outputs = loss_grad_fn(outputs)
    d_step_logits = d_outputs * weights
    d_scores = d_step_logits * (step_logits - (weights * step_logits).sum(axis=0))
    grads = {
        "output_bias": d_outputs.sum(keepdims=True),
        "output": np.einsum("tb,thb->h", d_step_logits, states),
        "attention": np.einsum("tb,thb->h", d_scores, states),
    }
    d_states = (
        d_step_logits[:, None] * parameters["output"][:, None]
        + d_scores[:, None] * parameters["attention"][:, None]
    )
    d_inputs = np.zeros_like(inputs)
    for direction, d_direction_states in zip(tapes, np.split(d_states, 2, axis=1)):
        state_weights = parameters[f"{direction}_state"]
        d_gates, grads[f"{direction}_state"] = _backward_pass(
            state_weights, tapes[direction], d_direction_states
        )
        grads[f"{direction}_input"] = (d_gates @ inputs.transpose(0, 2, 1)).sum(axis=0)
        grads[f"{direction}_bias"] = d_gates.sum(axis=(0, 2))[:, None]
        d_inputs += parameters[f"{direction}_input"].T @ d_gates
    return grads, d_inputs


def _forward_pass(
    parameters: Parameters,
    direction: str,
    inputs: np.ndarray,
    mask: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Compute one direction's hidden state at every step. Masked steps zero the update gate."""
    input_weights, state_weights, bias = (
        parameters[f"{direction}_{name}"] for name in ("input", "state", "bias")
    )
    hidden_size = state_weights.shape[1]
    states = np.empty((len(inputs), hidden_size, mask.shape[1]), inputs.dtype)
    state = np.zeros_like(states[0])
    for step in range(len(inputs))[:: _DIRECTIONS[direction]]:
        input_proj = input_weights @ inputs[step] + bias
        state_proj = state_weights @ state
        gates = sigmoid(input_proj[: 2 * hidden_size] + state_proj[: 2 * hidden_size])
        update = gates[:hidden_size] * mask[step]
        reset = gates[hidden_size:]
        recurrent_term = state_proj[2 * hidden_size :]
        candidate = np.tanh(input_proj[2 * hidden_size :] + reset * recurrent_term)
        if tape is not None:
            tape.append((step, state, update, reset, recurrent_term, candidate))
        state = states[step] = state + update * (candidate - state)
    return states


def _backward_pass(
    state_weights: np.ndarray, tape: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time, returning gradients for the input projections and state weights."""
    d_input_proj = np.empty(
        (len(tape), len(state_weights), d_states.shape[2]), d_states.dtype
    )
    d_weights = np.zeros_like(state_weights)
    d_state = 0
    for step, prev_state, update, reset, recurrent_term, candidate in reversed(tape):
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_input_proj[step] = np.concatenate([d_update, d_reset, d_candidate])
        d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
        d_weights += d_state_proj @ prev_state.T
        d_state = d_state * (1 - update) + state_weights.T @ d_state_proj
    return d_input_proj, d_weights


def _attention_pool(
    parameters: Parameters, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pooled logits, the attention weights and the per-step logits."""
    scores = np.where(mask, parameters["attention"] @ states, -np.inf)
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    step_logits = parameters["output"] @ states
    return (
        (weights * step_logits).sum(axis=0) + parameters["output_bias"],
        weights,
        step_logits,
    )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Parameters) -> None:
        self._parameters, self._steps = parameters, 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, grads: Parameters, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in grads.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
