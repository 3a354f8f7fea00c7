"""Least squares solvers that operate on :class:`Moments` whose last column is the label."""

from __future__ import annotations

import numpy as np

from slopewise.operators.moments import Moments

# Correlation matrix eigenvalues up to this fraction of the largest indicate collinearity.
RANK_TOLERANCE = 1e-12


def compute_solution_space(
    moments: Moments, alpha: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal slopes and a matrix whose columns span the null space.

    ``alpha`` is the L2 penalty on the standardized slopes. If the solution is not unique, the one
    with the minimum standardized norm is chosen. Slopes are returned in original feature units.
    """
    n_features = len(moments.mean) - 1
    norms = np.sqrt(np.diag(moments.scatter)[:n_features])
    nonconstant = np.flatnonzero(norms)
    scale = norms[nonconstant]
    correlation = moments.scatter[np.ix_(nonconstant, nonconstant)] / np.outer(
        scale, scale
    )
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    above_cutoff = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=0)

    basis = np.zeros((n_features, len(nonconstant)))
    basis[nonconstant] = eigenvectors / scale[:, None]
    projected_rhs = moments.scatter[n_features, :n_features] @ basis[:, above_cutoff]
    slopes = basis[:, above_cutoff] @ (
        projected_rhs / (eigenvalues[above_cutoff] + alpha / moments.count)
    )
    return slopes, np.hstack(
        [basis[:, ~above_cutoff], np.eye(n_features)[:, norms == 0]]
    )


def solve_slopes(
    moments: Moments, alpha: float = 0.0, standardize: bool = False
) -> np.ndarray:
    """Return the least squares slopes in original feature units, with L2 penalty ``alpha``.

    If ``standardize`` is set, the penalty and the minimum-norm tie-break apply to the standardized
    slopes. Constant features get a slope of exactly 0.
    """
    if standardize:
        slopes, _ = compute_solution_space(moments, alpha)
    elif alpha:
        gram = moments.scatter[:-1, :-1]
        slopes = np.linalg.solve(
            gram + alpha * np.eye(len(gram)), moments.scatter[-1, :-1]
        )
    else:
        slopes, null_space = compute_solution_space(moments)
        basis, _ = np.linalg.qr(null_space)
        slopes = slopes - basis @ (basis.T @ slopes)
    return np.where(np.diag(moments.scatter)[:-1] > 0, slopes, 0.0)


def intercept(moments: Moments, slopes: np.ndarray) -> float:
    return float(moments.mean[-1] - moments.mean[:-1] @ slopes)


def mean_squared_error(moments: Moments, slopes: np.ndarray) -> float:
    """Return the MSE over the rows summarized by ``moments``; a perfect fit gives exactly 0."""
    weights = np.append(-slopes, 1.0)
    squared_error = weights @ moments.scatter @ weights
    is_perfect_fit = squared_error <= RANK_TOLERANCE * moments.scatter[-1, -1]
    return 0.0 if is_perfect_fit else float(squared_error / moments.count)
