"""Logistic regression on sparse binary features with probabilities as targets."""

from collections.abc import Callable, Iterator

import numpy as np

from aftergale.llm import arrays

# Elastic net regularisation strengths. The L1 penalty zeroes the weights of spurious features.
L1_PENALTY, L2_PENALTY = 0.1, 0.05
# Stop once no proximal gradient component exceeds this fraction of a single row's maximum error.
TOLERANCE = 1e-4

_ROUNDING_TOLERANCE = 1e-12


def predict_probabilities(
    weights: np.ndarray, bias: float, features: np.ndarray, row_sizes: np.ndarray
) -> np.ndarray:
    """Return each row's probability of class 1, where ``row_sizes`` splits up ``features``."""
    margins = bias + np.bincount(
        arrays.parent_indices(row_sizes), weights[features], len(row_sizes)
    )
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray,
    row_sizes: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    width: int,
) -> tuple[np.ndarray, float]:
    """Fit ``width`` feature weights and a bias, weighting the rows by their ``counts``.

    Each step approximately minimises a quadratic model of the loss, with a backtracking line search
    (Lee, Sun and Saunders, "Proximal Newton-type methods", 2014).
    """
    row_indices = arrays.parent_indices(row_sizes)
    penalty_mask = np.arange(width + 1) < width

    def compute_margins(coefs: np.ndarray) -> np.ndarray:
        return coefs[-1] + np.bincount(row_indices, coefs[features], len(row_sizes))

    def sum_by_coefficient(values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(features, values[row_indices], width), values.sum()
        )

    def compute_loss(coefs: np.ndarray) -> float:
        margins = compute_margins(coefs)
        penalties = L1_PENALTY * np.abs(coefs) + L2_PENALTY / 2 * coefs**2
        return (
            counts @ (np.logaddexp(0, margins) - targets * margins)
            + penalty_mask @ penalties
        )

    def approximate_gradient(coefs: np.ndarray) -> np.ndarray:
        errors = counts * (probs - targets) + variances * compute_margins(
            coefs - current
        )
        return sum_by_coefficient(errors) + L2_PENALTY * penalty_mask * coefs

    current = np.zeros(width + 1)
    while True:
        probs = predict_probabilities(current[:-1], current[-1], features, row_sizes)
        variances = counts * probs * (1 - probs)
        curvature = sum_by_coefficient(variances * (row_sizes + 1)) + L2_PENALTY
        steps = _proximal_gradient_steps(
            current, approximate_gradient, curvature, L1_PENALTY * penalty_mask
        )
        _, initial_norm = next(steps)
        if not initial_norm > TOLERANCE:
            return current[:-1], float(current[-1])
        candidate = next(
            coefs for coefs, grad_norm in steps if grad_norm <= initial_norm / 10
        )
        while compute_loss(candidate) > compute_loss(current) * (
            1 + _ROUNDING_TOLERANCE
        ):
            candidate = (candidate + current) / 2
        current = candidate


def _proximal_gradient_steps(
    initial_coefs: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    curvature: np.ndarray,
    l1_penalty: np.ndarray,
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield FISTA iterates (Beck and Teboulle, 2009) with the max norm of the proximal gradient.

    Coordinates are scaled by bounds on their curvature, so there is no learning rate to tune.
    Momentum is reset whenever it points in an ascent direction (adaptive restart).
    """
    coefs = initial_coefs
    lookahead = initial_coefs
    n_steps = 0
    while True:
        updated = lookahead - gradient_fn(lookahead) / curvature
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - l1_penalty / curvature, 0
        )
        prox_gradient = (lookahead - thresholded) * curvature
        yield thresholded, np.abs(prox_gradient).max()
        n_steps = n_steps + 1 if prox_gradient @ (thresholded - coefs) < 0 else 0
        coefs, lookahead = thresholded, thresholded + n_steps / (n_steps + 3) * (
            thresholded - coefs
        )
