"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs are an embedding ``table`` with one vector per distinct word and ``windows``, a matrix of indices into that table
with one row per time step and one column per window. Input projections are therefore computed once per distinct word.
"""

from __future__ import annotations

import numpy as np

from lurelens.llm.adam import Parameters
from lurelens.llm.arrays import sum_rows_by_group

_RESET, _UPDATE, _CANDIDATE = range(3)
_ATTENTION, _VALUE = range(2)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(values, -60)))


def init_parameters(
    input_size: int,
    hidden_size: int,
    rng: np.random.Generator,
    dtype: type = np.float32,
) -> Parameters:
    """Initialize random weights. Attention and value weights start equal, so attention favours steps that raise the logit."""
    parameters = {
        "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, hidden_size)),
        "recurrent": rng.normal(
            0, hidden_size**-0.5 / 2, (2, 3, hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3, 1, hidden_size)),
        "readout": rng.normal(0, 1, (2, hidden_size, 1)).repeat(2, axis=2),
        "offset": np.array([-1.0]),
    }
    return {name: values.astype(dtype) for name, values in parameters.items()}


class RecurrentNetwork:
    """A bidirectional GRU bound to one embedding table."""

    def __init__(self, parameters: Parameters, table: np.ndarray) -> None:
        self.parameters, self.table = parameters, table
        self.projected = table @ parameters["input"] + parameters["bias"]

    def _forward(
        self, windows: np.ndarray, cache: list | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each step's attention weight and value. Pooling is linear, so hidden states need not be stored."""
        outputs = np.zeros((*windows.shape, 2), self.table.dtype)
        for direction, steps in enumerate(
            [range(len(windows)), range(len(windows))[::-1]]
        ):
            recurrent, readout = (
                self.parameters[name][direction] for name in ("recurrent", "readout")
            )
            state = np.zeros((windows.shape[1], len(readout)), self.table.dtype)
            for step in steps:
                input_proj = self.projected[direction].take(windows[step], axis=1)
                hidden_proj = state @ recurrent
                reset, update = sigmoid(
                    input_proj[:_CANDIDATE] + hidden_proj[:_CANDIDATE]
                )
                candidate = np.tanh(
                    input_proj[_CANDIDATE] + reset * hidden_proj[_CANDIDATE]
                )
                prev_state = state
                state = state + update * (candidate - state)
                outputs[step] += state @ readout
                if cache is not None:
                    cache.append(
                        (
                            direction,
                            step,
                            prev_state,
                            reset,
                            update,
                            candidate,
                            hidden_proj[_CANDIDATE],
                            state,
                        )
                    )
        attention = np.exp(
            outputs[..., _ATTENTION] - outputs[..., _ATTENTION].max(axis=0)
        )
        return attention / attention.sum(axis=0), outputs[..., _VALUE]

    def logits(self, windows: np.ndarray) -> np.ndarray:
        attention, values = self._forward(windows, None)
        return (attention * values).sum(axis=0) + self.parameters["offset"]

    def gradients(
        self, windows: np.ndarray, grad_logits: np.ndarray
    ) -> tuple[Parameters, np.ndarray]:
        """Backpropagate the loss gradient from the logits and return the parameter and embedding table gradients."""
        parameters, cache = self.parameters, []
        attention, values = self._forward(windows, cache)
        pooled = (attention * values).sum(axis=0)
        grad_outputs = np.stack(
            [grad_logits * attention * (values - pooled), grad_logits * attention],
            axis=-1,
        )

        grads = {name: np.zeros_like(weights) for name, weights in parameters.items()}
        grads["offset"] += grad_logits.sum()
        grad_gates = np.zeros(
            (2, 3, *windows.shape, self.projected.shape[-1]), self.table.dtype
        )
        grad_carry = [0, 0]
        for (
            direction,
            step,
            prev_state,
            reset,
            update,
            candidate,
            hidden_proj,
            state,
        ) in reversed(cache):
            grads["readout"][direction] += state.T @ grad_outputs[step]
            grad_state = (
                grad_carry[direction]
                + grad_outputs[step] @ parameters["readout"][direction].T
            )
            grad_step = grad_gates[direction, :, step]
            grad_step[_CANDIDATE] = grad_state * update * (1 - candidate**2)
            grad_step[_UPDATE] = (
                grad_state * (candidate - prev_state) * update * (1 - update)
            )
            grad_step[_RESET] = (
                grad_step[_CANDIDATE] * hidden_proj * reset * (1 - reset)
            )
            grad_hidden_proj = np.stack(
                [grad_step[_RESET], grad_step[_UPDATE], grad_step[_CANDIDATE] * reset]
            )
            grads["recurrent"][direction] += prev_state.T @ grad_hidden_proj
            grad_via_gates = (
                grad_hidden_proj @ parameters["recurrent"][direction].mT
            ).sum(axis=0)
            grad_carry[direction] = grad_state * (1 - update) + grad_via_gates

        grad_gates = grad_gates.reshape(2, 3, windows.size, -1)
        grads["input"] = self.table[windows.ravel()].T @ grad_gates
        grads["bias"] = grad_gates.sum(axis=2, keepdims=True)
        return grads, sum_rows_by_group(
            windows.ravel(),
            (grad_gates @ parameters["input"].mT).sum(axis=(0, 1)),
            len(self.table),
        )
