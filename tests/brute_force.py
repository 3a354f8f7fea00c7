"""Single-machine reference implementations for verifying the distributed models."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from itertools import accumulate

import numpy as np

from slopewise.sources.tables import FEATURES, MEASURES, TARGET
from tests.support import load


def get_holdout_keys(keys, seed=42) -> set:
    sorted_keys = sorted(
        keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )
    return set(sorted_keys[: -(-len(keys) // 5)])


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


class Records:
    """Complete patient records as NumPy arrays, with the standard train/test split."""

    def __init__(self, data_dir):
        rows = load(data_dir, "patient_records").to_pylist()
        self.rows = [
            row for row in rows if all(is_finite(row[name]) for name in MEASURES)
        ]
        self.ids = [row["record_id"] for row in self.rows]
        self.x = np.array([[row[name] for name in FEATURES] for row in self.rows])
        self.y = np.array([row[TARGET] for row in self.rows])
        self.test = np.isin(self.ids, list(get_holdout_keys(self.ids)))
        self.train = ~self.test


def standardize(x: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(x, axis=0) > 0
    return np.where(has_variance, x - x.mean(axis=0), 0) / np.where(
        has_variance, x.std(axis=0), 1
    )


def line(x: np.ndarray, y: np.ndarray, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Fit the intercept and minimum-norm slopes, applying the ridge penalty as augmented rows."""
    design = np.vstack([x - x.mean(axis=0), math.sqrt(alpha) * np.eye(x.shape[1])])
    target = np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    slopes = np.linalg.lstsq(design, target, rcond=1e-11)[0]
    return float(y.mean() - x.mean(axis=0) @ slopes), slopes


def predict_linear(
    x: np.ndarray, y: np.ndarray, train: np.ndarray, alpha=0.0
) -> np.ndarray:
    intercept, slopes = line(x[train], y[train], alpha)
    return intercept + x @ slopes


def mae(observed: np.ndarray, predicted: np.ndarray) -> float:
    return float(np.abs(observed - predicted).mean())


def r2(observed: np.ndarray, predicted: np.ndarray) -> float | None:
    if len(observed) < 2:
        return None
    if np.ptp(observed) == 0:
        return float((observed == predicted).all())
    return float(1 - ((observed - predicted) ** 2).mean() / observed.var())


def tree(
    x: np.ndarray, y: np.ndarray, max_depth: int | None, node_id: int = 1
) -> dict[int, tuple]:
    """Fit a regression tree by exhaustive split search.

    Returns a mapping of node ID to ``(depth, n_rows, mean, feature, threshold)``. Splits are
    compared in exact arithmetic on the decimal representation of the targets.
    """
    depth, splits = node_id.bit_length() - 1, []
    if depth != max_depth and np.ptp(y) > 0:
        y_exact = np.array([Fraction(str(target)) for target in y])
        for feature, column in enumerate(x.T):
            values = np.sort(column)
            prefix_sums = list(accumulate(y_exact[np.argsort(column)]))
            for idx in np.flatnonzero(np.diff(values)).tolist():
                n_left, left_sum = idx + 1, prefix_sums[idx]
                score = left_sum**2 / n_left + (prefix_sums[-1] - left_sum) ** 2 / (
                    len(y) - n_left
                )
                splits.append((-score, feature, (values[idx] + values[idx + 1]) / 2))
    if not splits:
        return {node_id: (depth, len(y), float(y.mean()), None, None)}
    _, feature, threshold = min(splits)
    left_mask = x[:, feature] <= threshold
    return {
        node_id: (depth, len(y), float(y.mean()), feature, float(threshold)),
        **tree(x[left_mask], y[left_mask], max_depth, 2 * node_id),
        **tree(x[~left_mask], y[~left_mask], max_depth, 2 * node_id + 1),
    }


def tree_rules(nodes: dict[int, tuple], features) -> list[tuple]:
    return [
        (
            node_id,
            depth,
            n_rows,
            mean,
            None if feature is None else features[feature],
            threshold,
        )
        for node_id, (depth, n_rows, mean, feature, threshold) in nodes.items()
    ]


def predict_tree(nodes: dict[int, tuple], x: np.ndarray, max_depth=None) -> np.ndarray:
    def predict_row(row, node_id=1):
        depth, _, mean, feature, threshold = nodes[node_id]
        if feature is None or depth == max_depth:
            return mean
        return predict_row(row, 2 * node_id + int(row[feature] > threshold))

    return np.array([predict_row(row) for row in x])
