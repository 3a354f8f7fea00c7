"""Tie-breaking rule for equally good splits, shared by the trunk and the subtrees.

Floating-point sums depend on summation order, so gains are compared within a tolerance. Ties are
broken by feature rank, then by lowest threshold.
"""

from __future__ import annotations

RELATIVE_TOLERANCE = 1e-10
# Tolerance for near-zero gains, scaled by the node's row count and squared target range.
ABSOLUTE_TOLERANCE = 1e-20


def min_tied_gain(best_gain, n_rows, target_range):
    """Return the lowest gain that ties with the best. Accepts NumPy arrays or Spark columns."""
    abs_tolerance = n_rows * target_range * target_range * ABSOLUTE_TOLERANCE
    return best_gain * (1 - RELATIVE_TOLERANCE) - abs_tolerance


def feature_rank(feature, n_features: int, n_rows, depth: int, seed: int | None):
    """Rank features in column order. A seed rotates the order per node to avoid feature bias."""
    if seed is None:
        return feature
    return (feature + n_rows + (depth + seed) % n_features) % n_features
