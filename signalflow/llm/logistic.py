"""Logistic regression on small datasets, for score calibration and final classifiers."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float,
    num_iterations: int = 60,
) -> np.ndarray:
    """Fit coefficients that minimise weighted log loss plus a ridge penalty, by Newton's method.

    Targets may be probabilities. A backtracking line search halves each step until the loss no
    longer increases.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        penalty = ridge / 2 * coefficients @ coefficients
        return sample_weights @ (np.logaddexp(0.0, logits) - targets * logits) + penalty

    coefficients = np.zeros(features.shape[1])
    for _ in range(num_iterations):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probabilities - targets))
            + ridge * coefficients
        )
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(coefficients)), gradient)
        while np.abs(step).max() > 1e-9 and compute_loss(
            coefficients - step
        ) > compute_loss(coefficients):
            step /= 2
        coefficients -= step
    return coefficients
