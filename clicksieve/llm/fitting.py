"""L-BFGS optimiser for the small models that are fitted on bounded samples of labelled rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from warnings import warn

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    objective: Objective, n_weights: int, tolerance: float = 1e-3, max_steps: int = 1000
) -> np.ndarray:
    """Find the weights that minimise a smooth convex ``objective``, which returns (loss, gradient), using L-BFGS.

    Stops when the relative improvement in loss over the last ten steps falls below ``tolerance``.
    """
    weights = np.zeros(n_weights)
    history = deque(maxlen=10)
    losses = deque([np.inf], maxlen=10)
    loss, gradient = objective(weights)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            new_loss, new_gradient = objective(weights + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        step = step_size * direction
        grad_delta = new_gradient - gradient
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        if losses[0] - loss <= tolerance * abs(loss) or step @ grad_delta <= 0:
            return weights
        history.append((step, grad_delta))
        losses.append(loss)
    warn(f"the fit was still improving after {max_steps} steps", stacklevel=2)
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += (alphas.pop() - grad_delta @ result / (step @ grad_delta)) * step
    return result
