"""Shared utilities for the small NumPy models."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer with in-place updates and per-parameter learning rates (Kingma and Ba, ICLR 2015)."""

    def __init__(
        self,
        parameters: Mapping[str, np.ndarray],
        learning_rates: Mapping[str, float],
        floor: float = 1e-8,
    ) -> None:
        self.parameters = parameters
        self.rates = learning_rates
        self.floor = floor
        self.steps = 0
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], lr_scale: float = 1.0) -> None:
        """Apply one optimization step, with the learning rates multiplied by ``lr_scale``."""
        self.steps += 1
        for name, gradient in gradients.items():
            values = self.parameters[name]
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self.steps)) + self.floor
            values -= (
                lr_scale
                * self.rates[name]
                / (1 - 0.9**self.steps)
                * first_moment
                / denominator
            )
