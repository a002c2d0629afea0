"""Utilities for fitting small linear models on a bounded number of examples."""

from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseBinaryMatrix:
    """A sparse binary matrix, built from the column indices of each row's nonzero entries."""

    def __init__(self, rows: Sequence[Sequence[int]], width: int):
        self.height, self.width = len(rows), width
        self._row = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        self._column = np.array([column for row in rows for column in row], int)

    def times(self, dense: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self._row, vector[self._column], self.height)
                for vector in dense.T
            ]
        )

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self._column, vector[self._row], self.width)
                for vector in dense.T
            ]
        )


def minimize(
    objective: Objective, x0: np.ndarray, steps: int = 100, history_size: int = 10
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` must return the value and its gradient."""
    x, history = x0.astype(float), []
    loss, gradient = objective(x)
    for _ in range(steps):
        if np.abs(gradient).max(initial=0) < 1e-6:
            break
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            new_loss, new_gradient = objective(x + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        step = step_size * direction
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 0:
            history = [*history[1 - history_size :], (step, grad_diff)]
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / np.linalg.norm(vector)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector


def softmax_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed negative log-likelihood of ``labels`` and its gradient with respect to the logits."""
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    row_indices = np.arange(len(labels))
    gradient = np.exp(log_probs)
    gradient[row_indices, labels] -= 1
    return -log_probs[row_indices, labels].sum(), gradient
