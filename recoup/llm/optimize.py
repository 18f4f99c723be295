"""L-BFGS optimiser for training small models with smooth convex losses."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    loss: Loss, n_weights: int, ridge: float, max_steps: int = 100
) -> np.ndarray:
    """Return the weights that minimise ``loss`` plus a ridge (L2) penalty.

    ``loss`` must return its value and gradient. Uses L-BFGS with a backtracking line search,
    starting from zero.
    """

    def regularized_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(weights)
        return value + ridge * (weights @ weights) / 2, gradient + ridge * weights

    weights = np.zeros(n_weights)
    value, gradient = regularized_loss(weights)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        if np.abs(gradient).max(initial=0) < 1e-7:
            break
        step = -_lbfgs_direction(gradient, history)
        for _ in range(40):
            new_value, new_gradient = regularized_loss(weights + step)
            if new_value < value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        history.append((step, new_gradient - gradient))
        weights, value, gradient = weights + step, new_value, new_gradient
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)
        ) * step
    return direction
