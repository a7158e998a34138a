"""Small regressions fitted from sufficient statistics aggregated by Spark, without row-level data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np

# Spark columns and NumPy arrays both support the arithmetic in ``fit_polynomial_from_sums``.
Number = TypeVar("Number")

# Shape and rate of the vague gamma priors on the noise and weight precisions, and the stopping criteria.
_PRIOR = 1e-6
_MAX_UPDATES = 300
_CONVERGENCE_TOLERANCE = 1e-3


def fit_polynomial_from_sums(
    power_sums: Sequence[Number],
    moments: Sequence[Number],
    curvature_fn: Callable[[Number, Number], Number],
) -> tuple[Number, Number, Number]:
    """Return the least-squares intercept, slope and curvature from the sums of t^0..t^4 and y t^0..y t^2.

    ``curvature_fn`` receives the numerator and denominator of the curvature. It should return their quotient
    for a quadratic fit and 0 for a linear fit.
    """
    n, t1, t2, t3, t4 = power_sums
    y0, y1, y2 = moments
    var_t = n * t2 - t1 * t1
    cov_t_t2 = n * t3 - t1 * t2
    var_t2 = n * t4 - t2 * t2
    cov_t_y = n * y1 - t1 * y0
    cov_t2_y = n * y2 - t2 * y0
    curvature = curvature_fn(
        var_t * cov_t2_y - cov_t_t2 * cov_t_y, var_t * var_t2 - cov_t_t2 * cov_t_t2
    )
    slope = (cov_t_y - cov_t_t2 * curvature) / var_t
    return (y0 - slope * t1 - curvature * t2) / n, slope, curvature


def _matrix_square_root(scatter: np.ndarray) -> np.ndarray:
    """Return a square matrix R with R'R = ``scatter``. Factoring at unit scale keeps small-scale columns accurate."""
    scale = np.sqrt(np.maximum(np.diag(scatter), 0))
    divisor = np.where(scale > 0, scale, np.inf)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(divisor, divisor))
    return (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))).T * scale


def fit_bayesian_ridge(gram: np.ndarray, target_index: int) -> np.ndarray:
    """Regress one column on all others, choosing the penalty by evidence maximization (MacKay 1992; Tipping 2001).

    ``gram`` is X'X, where the last column of X is the constant 1. Returns one coefficient per column,
    with 0 for the target itself and the intercept last.
    """
    num_rows = gram[-1, -1]
    means = gram[-1, :-1] / num_rows
    scatter = gram[:-1, :-1] - num_rows * np.outer(means, means)
    # After centring, a constant column contains only rounding error.
    has_variance = np.diag(scatter) > 1e-12 * np.diag(gram)[:-1]
    scatter_root = _matrix_square_root(scatter * np.outer(has_variance, has_variance))
    features = np.delete(scatter_root, target_index, axis=1)
    response = scatter_root[:, target_index]
    u, singular_values, vt = np.linalg.svd(features, full_matrices=False)

    noise_precision = 1 / (response @ response / num_rows + np.finfo(float).eps)
    weight_precision = 1.0
    weights = np.full(features.shape[1], np.inf)
    for _ in range(_MAX_UPDATES):
        shrinkage = singular_values / (
            singular_values**2 + weight_precision / noise_precision
        )
        prev_weights = weights
        weights = vt.T @ (shrinkage * (u.T @ response))
        if np.abs(weights - prev_weights).sum() < _CONVERGENCE_TOLERANCE:
            break
        effective_dof = shrinkage @ singular_values
        squared_error = np.square(response - features @ weights).sum()
        weight_precision = (effective_dof + 2 * _PRIOR) / (
            weights @ weights + 2 * _PRIOR
        )
        noise_precision = (max(num_rows - effective_dof, 0) + 2 * _PRIOR) / (
            squared_error + 2 * _PRIOR
        )

    weights = np.insert(weights, target_index, 0.0)
    return np.append(weights, means[target_index] - weights @ means)
