"""Sparse logistic regression on soft labels."""

from __future__ import annotations

import numpy as np

_ITERATIONS = 300
_LEARNING_RATE = 0.15
_LASSO, _RIDGE = 0.5, 0.05


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    rows: np.ndarray, columns: np.ndarray, n_columns: int, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit and return weights and bias for a binary feature matrix in COO format, with ones at ``(rows, columns)``.

    ``targets`` are probabilities. Weights have an elastic net penalty and are constrained to be non-negative, so
    padding a toxic text with clean words cannot lower its score. The optimizer is Adam (Kingma and Ba, 2015).
    """
    base_rate = (targets.sum() + 0.5) / (len(targets) + 2)
    parameters = np.append(np.zeros(n_columns), np.log(base_rate / (1 - base_rate)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _ITERATIONS + 1):
        errors = (
            sigmoid(
                np.bincount(rows, parameters[columns], len(targets)) + parameters[-1]
            )
            - targets
        )
        weight_gradient = (
            np.bincount(columns, errors[rows], n_columns)
            + _LASSO
            + _RIDGE * parameters[:-1]
        )
        gradient = np.append(weight_gradient, errors.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / (_ITERATIONS + 1)) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
