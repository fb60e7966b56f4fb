"""Logistic regression on a bounded sample, for calibrating a few features."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    prior_strength: float,
) -> np.ndarray:
    """Fit MAP coefficients under a Gaussian prior using damped Newton steps. Return the prior if there are no rows."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        penalty = prior_strength / 2 * np.sum((coefficients - prior) ** 2)
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    coefficients = np.array(prior, float)
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (
            sample_weights * (predicted - targets)
        ) + prior_strength * (coefficients - prior)
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        step = np.linalg.solve(
            hessian + prior_strength * np.eye(len(coefficients)), gradient
        )
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
