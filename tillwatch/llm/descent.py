"""Gradient descent for small models trained on a sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates parameter arrays in place.

    For gradients much smaller than ``epsilon``, the step is proportional to the gradient, so the
    weights of rare features receive only small updates.
    """

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, epsilon: float = 1e-3
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._floor = epsilon
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], pace: float = 1.0) -> None:
        self._steps += 1
        step_size = pace * self._rate / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + self._floor)
            )
