"""The Adam optimizer (Kingma and Ba, 2015) for small models trained in NumPy."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


class Adam:
    """Optimizer that updates named parameter arrays in place to minimize a loss."""

    def __init__(self, parameters: Parameters) -> None:
        self.parameters = parameters
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, values in self.parameters.items():
            self.means[name] += 0.1 * (gradients[name] - self.means[name])
            self.squares[name] += 0.01 * (gradients[name] ** 2 - self.squares[name])
            values -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-6)
            )
