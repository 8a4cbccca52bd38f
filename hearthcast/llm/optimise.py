"""L-BFGS optimiser for fitting small convex models on a bounded sample of labelled rows."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    l2_penalty: float,
    max_iter: int = 80,
) -> np.ndarray:
    """Return the weights that minimise ``loss + l2_penalty * ||weights||^2 / 2``, using L-BFGS.

    ``objective`` returns the loss and its gradient.
    """

    def regularised_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        return (
            loss + l2_penalty * (weights * weights).sum() / 2,
            gradient + l2_penalty * weights,
        )

    weights, history = np.zeros(n_weights), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = regularised_objective(weights)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        step = -_newton_direction(gradient, history)
        while (trial := regularised_objective(weights + step))[0] > loss + 1e-4 * (
            gradient * step
        ).sum():
            step /= 2
        if ((trial[1] - gradient) * step).sum() <= 0:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step * direction).sum() / (step * gradient_delta).sum())
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= (step * gradient_delta).sum() / (gradient_delta * gradient_delta).sum()
    for step, gradient_delta in history:
        direction += (
            alphas.pop()
            - (gradient_delta * direction).sum() / (step * gradient_delta).sum()
        ) * step
    return direction
