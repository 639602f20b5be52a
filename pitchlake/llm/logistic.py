"""A small logistic regression for features gathered from a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights, the intercept last, by Newton's method with a ridge penalty.

    ``y`` may hold probabilities.  Without rows, or with a single class, the
    penalty keeps the weights finite.
    """
    rows = np.column_stack((x, np.ones(len(x))))
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = probability(x, weights)
        slope = rows.T @ (p - y) + penalty * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The fitted probability of each row."""
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
