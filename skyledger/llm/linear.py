"""Linear SVM and logistic regression, fitted with Newton's method on a bounded feature matrix."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 100

# Maps margins to the loss values and their first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first two derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first two derivatives. Models fitted with it output log odds."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def fit(
    features: np.ndarray, labels: np.ndarray, loss: Loss, costs: np.ndarray | float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the L2-regularised loss, weighted by ``costs``."""
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features *= np.where(labels, 1, -1)[:, None]
    l2_penalty = np.append(np.ones(features.shape[1]), 1e-4)

    def objective(params: np.ndarray) -> float:
        return (
            np.sum(costs * loss(signed_features @ params)[0])
            + l2_penalty @ params**2 / 2
        )

    weights = np.zeros(len(l2_penalty))
    for _ in range(_MAX_ITERATIONS):
        _, slope, curvature = loss(signed_features @ weights)
        gradient = signed_features.T @ (costs * slope) + l2_penalty * weights
        active_rows = signed_features[curvature > 0]
        active_rows *= np.sqrt(costs * curvature)[curvature > 0, None]
        hessian = active_rows.T @ active_rows + np.diag(l2_penalty)
        step = np.linalg.solve(hessian, gradient)
        current_objective = objective(weights)
        if gradient @ step < 1e-8 * current_objective:
            break
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])
