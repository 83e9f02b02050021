"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    step_size: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay, clipping weights to a minimum of ``lowest``."""
    weights = initial_weights
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        weights = np.maximum(
            weights - step_size * (1 - (step - 1) / steps) * direction, lowest
        )
    return weights
