"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    num_parameters: int,
    num_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Fit parameters with Adam (Kingma and Ba, 2015), using zero initialisation and linear learning rate decay to zero."""
    parameters, first_moment, second_moment = np.zeros((3, num_parameters))
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(parameters)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
        parameters -= learning_rate * (1 - step / num_steps) * direction
    return parameters
