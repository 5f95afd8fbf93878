"""Gradient descent utilities shared by the classifiers."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero over `steps`."""

    MEAN_DECAY = 0.9
    SQUARE_DECAY = 0.99

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place. `gradients` must be in the same order as the parameters."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - self.SQUARE_DECAY**self._taken) ** 0.5 / (
            1 - self.MEAN_DECAY**self._taken
        )
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (
                gradient * gradient - second_moment
            )
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Compute the numerically stable softmax of `logits` along `axis`."""
    probs = logits - logits.max(axis, keepdims=True)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis, keepdims=True)
    return probs
