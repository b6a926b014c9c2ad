"""Logistic regression over a small table of counts."""

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit weights using damped Newton steps, with L2 regularisation towards ``prior``.

    Targets may be probabilities.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probabilities - targets)) + ridge * (
            weights - prior
        )
        hessian = (features.T * counts * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while np.abs(step).max() > _TOLERANCE and compute_loss(
            weights - step
        ) > compute_loss(weights):
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            break
        weights -= step
    return weights
