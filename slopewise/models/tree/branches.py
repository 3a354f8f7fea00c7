"""Task-local training and scoring of a single size-bounded subtree.

A subtree is grown left to right in *parts*: either a single large node, or a small node with all
of its descendants. Each part is stored as one row per level, with one array element per node. When
sorted by depth and part, each level lists the two children of every split node in parent order, so
no child pointers need to be stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slopewise.models.tree import ties
from slopewise.models.tree.coding import DictionaryColumn, encode
from slopewise.operators.arrow import to_matrix

# Only nodes with at most this many points are decoded and sorted, so they fit in the CPU cache.
CACHED_POINTS = 40_000

LEVEL_SCHEMA = (
    "root BIGINT, depth BIGINT, part BIGINT, node ARRAY<BIGINT>, n_rows ARRAY<BIGINT>,"
    " mean_target ARRAY<DOUBLE>, feature ARRAY<BIGINT>, threshold ARRAY<DOUBLE>, gain ARRAY<DOUBLE>"
)

_LEFT, _RIGHT, _DONE = 0, 1, 2
_NO_CUT = -1


class _Points(NamedTuple):
    """Decoded points. Packing weight and total into one complex number halves gathers and sums."""

    values: np.ndarray
    sums: np.ndarray
    least: np.ndarray
    most: np.ndarray


class _Settings(NamedTuple):
    max_depth: int | None
    seed: int | None


class SubtreeRules(NamedTuple):
    """A subtree flattened into arrays for scoring. Split k has child nodes 2k + 1 and 2k + 2."""

    root_depth: int
    mean_of_node: np.ndarray
    split_of_node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> SubtreeRules:
        """Build the rules from a subtree's rows, which must be sorted by depth and part."""
        levels = pa.Table.from_batches(batches)

        def flatten_split_column(name: str, dtype: type) -> np.ndarray:
            arrays = (level.values.drop_null().to_numpy() for level in levels[name])
            return np.concatenate([values.astype(dtype) for values in arrays])

        feature = flatten_split_column("feature", np.int32)
        threshold = flatten_split_column("threshold", float)
        is_leaf = np.concatenate(
            [level.values.is_null() for level in levels["feature"]]
        )
        split_idx = np.full(len(is_leaf), _NO_CUT, np.int32)
        split_idx[~is_leaf] = np.arange(len(feature), dtype=np.int32)
        mean = np.concatenate([level.values for level in levels["mean_target"]])
        return cls(levels["depth"][0].as_py(), mean, split_idx, feature, threshold)

    def predict(self, values: np.ndarray, max_depth: int | None) -> np.ndarray:
        """Score each column of ``values``, traversing the subtree no deeper than ``max_depth``."""
        active = np.arange(values.shape[1])
        node_idx = np.zeros(values.shape[1], int)
        depth = self.root_depth
        while len(active) and (max_depth is None or depth < max_depth):
            split_idx = self.split_of_node[node_idx[active]]
            active = active[split_idx != _NO_CUT]
            split_idx = split_idx[split_idx != _NO_CUT]
            goes_right = (
                values[self.feature[split_idx], active] > self.threshold[split_idx]
            )
            node_idx[active] = 2 * split_idx + 1 + goes_right
            depth += 1
        return self.mean_of_node[node_idx]


def grow_subtree_batches(
    batches: Iterator[pa.RecordBatch], max_depth: int | None, seed: int | None
) -> Iterator[pa.RecordBatch]:
    """Grow the subtree rooted at one node, evaluating every candidate threshold.

    Points are dictionary-encoded batch by batch, and each part is yielded as soon as it is complete.
    """
    first_batch = next(batches)
    root = first_batch["_node"][0].as_py()
    root_depth = first_batch["_depth"][0].as_py()
    names = ["_x", "weight", "total", "least", "most"]
    columns = encode(
        to_matrix(batch.select(names).columns)
        for batch in chain([first_batch], batches)
    )
    settings = _Settings(max_depth, seed)

    stack = [(np.arange(len(columns[0].codes)), root, root_depth)]
    part_ids = count()
    while stack:
        indices, node, depth = stack.pop()
        if len(indices) > CACHED_POINTS:
            level, child_indices = _split_large_node(
                columns, indices, node, depth, settings
            )
            children = 2 * np.array([node]) + [_LEFT, _RIGHT]
            stack += [
                (idx, child, depth + 1) for idx, child in zip(child_indices, children)
            ][::-1]
            levels = [level]
        else:
            levels = list(
                _grow_levels(*_decode_points(columns, indices), node, depth, settings)
            )
        nodes, offsets = pa.concat_batches(levels), np.cumsum([0, *map(len, levels)])
        list_columns = [
            pa.ListArray.from_arrays(offsets, column) for column in nodes.columns
        ]
        key_columns = {
            "root": [root] * len(levels),
            "depth": depth + np.arange(len(levels)),
            "part": [next(part_ids)] * len(levels),
        }
        yield pa.record_batch(key_columns | dict(zip(nodes.column_names, list_columns)))


def grow_subtree(table: pa.Table, max_depth: int | None, seed: int | None) -> pa.Table:
    """Grow a subtree from in-memory points and return its rows sorted by depth and part."""
    parts = pa.Table.from_batches(
        grow_subtree_batches(iter(table.to_batches()), max_depth, seed)
    )
    return parts.sort_by([("depth", "ascending"), ("part", "ascending")])


def predict(subtree: pa.Table, values: np.ndarray, max_depth: int | None) -> np.ndarray:
    """Score each column of ``values`` with a subtree from :func:`grow_subtree`."""
    return SubtreeRules.of(subtree.to_batches()).predict(values, max_depth)


def _split_large_node(
    columns: list[DictionaryColumn],
    indices: np.ndarray,
    node: int,
    depth: int,
    settings: _Settings,
) -> tuple[pa.RecordBatch, list[np.ndarray]]:
    """Split a large node using per-value sums; return its record and each child's point indices."""
    *features, weights, totals, target_mins, target_maxes = columns
    min_target = target_mins.at(indices).min()
    target_range = target_maxes.at(indices).max() - min_target
    weight, centred = weights.at(indices), totals.at(indices)
    n_rows = int(weight.sum())
    mean = centred.sum() / n_rows if target_range else min_target

    def build_node_record(feature=None, threshold=None, gain=None) -> pa.RecordBatch:
        split = {
            "feature": pa.array([feature], pa.int64()),
            "threshold": pa.array([threshold], pa.float64()),
            "gain": pa.array([gain], pa.float64()),
        }
        return pa.record_batch(
            {"node": [node], "n_rows": [n_rows], "mean_target": [mean], **split}
        )

    if not target_range or depth == settings.max_depth:
        return build_node_record(), []
    centred -= weight * mean
    centred /= target_range
    residual_mean = centred.sum() / n_rows

    def compute_gains(column: DictionaryColumn) -> tuple[np.ndarray, np.ndarray]:
        codes = column.codes[indices]
        weight_by_code = np.bincount(codes, weight)
        present_codes = np.flatnonzero(weight_by_code)
        left_weight = np.cumsum(weight_by_code[present_codes[:-1]])
        left_residual = (
            np.cumsum(np.bincount(codes, centred)[present_codes[:-1]])
            - residual_mean * left_weight
        )
        return (
            left_residual**2 * n_rows / (left_weight * (n_rows - left_weight)),
            present_codes,
        )

    feature_gains = np.array(
        [compute_gains(column)[0].max(initial=_NO_CUT) for column in features]
    )
    if (best_gain := feature_gains.max()) == _NO_CUT:
        return build_node_record(), []
    min_gain = min(best_gain, ties.min_tied_gain(best_gain, n_rows, target_range=1))
    ranks = ties.feature_rank(
        np.arange(len(features)), len(features), n_rows, depth, settings.seed
    )
    feature = np.where(feature_gains >= min_gain, ranks, len(features)).argmin()
    gains, present_codes = compute_gains(features[feature])
    last_left = np.argmax(gains >= min_gain)
    threshold = float(
        _compute_split_thresholds(
            *features[feature].distinct[present_codes[last_left : last_left + 2]]
        )
    )
    goes_right = features[feature].codes[indices] > present_codes[last_left]
    child_indices = [indices[~goes_right], indices[goes_right]]
    return (
        build_node_record(feature, threshold, best_gain * target_range**2),
        child_indices,
    )


def _decode_points(
    columns: list[DictionaryColumn], indices: np.ndarray
) -> tuple[_Points, np.ndarray]:
    """Return a small node's points as contiguous arrays, with their sort order for each feature."""
    *values, weight, total, target_mins, target_maxes = (
        column.at(indices) for column in columns
    )
    codes = np.array([column.codes[indices] for column in columns[: len(values)]])
    points = _Points(np.array(values), weight + 1j * total, target_mins, target_maxes)
    return points, np.argsort(codes, axis=1, kind="stable")


def _compute_split_thresholds(below: np.ndarray, above: np.ndarray) -> np.ndarray:
    midpoint = below / 2 + above / 2
    return np.where(midpoint < above, midpoint, below)


def _grow_levels(
    points: _Points, order: np.ndarray, root: int, root_depth: int, settings: _Settings
) -> Iterator[pa.RecordBatch]:
    """Grow the subtree at ``root`` breadth-first, yielding one batch of nodes per level.

    ``order`` holds the indices of the active points once per feature, sorted by node and then by
    that feature. ``sizes`` gives the number of points in each node, and ``output_order`` the order
    in which the nodes are stored.
    """
    sizes = np.array([order.shape[1]])
    node_ids = np.array([root])
    output_order = np.array([0])
    for depth in count(root_depth):
        starts = np.cumsum(sizes) - sizes
        totals = np.add.reduceat(points.sums[order[0]], starts)
        min_target = np.minimum.reduceat(points.least[order[0]], starts)
        target_range = np.maximum.reduceat(points.most[order[0]], starts) - min_target
        is_pure = target_range == 0
        n_rows = totals.real.astype(np.int64)
        gains = _compute_split_gains(
            points, order, sizes, totals, np.where(is_pure, 1, target_range)
        )
        features = np.arange(len(order))[:, None]
        ranks = ties.feature_rank(features, len(order), n_rows, depth, settings.seed)
        best_gain, feature, last_left = _find_best_splits(gains, sizes, n_rows, ranks)
        is_split = ~is_pure & (best_gain != _NO_CUT) & (depth != settings.max_depth)

        below = points.values[feature, order[feature, last_left]]
        above = points.values[feature, order[feature, last_left + is_split]]
        nodes = {
            "node": node_ids,
            "n_rows": n_rows,
            "mean_target": np.where(is_pure, min_target, totals.imag / totals.real),
            "feature": pa.array(feature, mask=~is_split),
            "threshold": pa.array(
                _compute_split_thresholds(below, above), mask=~is_split
            ),
            "gain": pa.array(best_gain * target_range**2, mask=~is_split),
        }
        yield pa.record_batch(nodes).take(output_order)
        if not is_split.any():
            return

        order, sizes = _partition_points(order, sizes, is_split, feature, last_left)
        node_ids = np.concatenate([2 * node_ids[is_split], 2 * node_ids[is_split] + 1])
        left_children = (np.cumsum(is_split) - 1)[output_order[is_split[output_order]]]
        output_order = np.column_stack(
            [left_children, left_children + is_split.sum()]
        ).ravel()


def _compute_split_gains(
    points: _Points,
    order: np.ndarray,
    sizes: np.ndarray,
    totals: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Compute the scaled squared error reduction for a split after each position in ``order``.

    Targets are centred per node and divided by ``scales``, so a single cumulative sum can cover
    all nodes without losing precision.
    """
    point_sums = points.sums.take(order[0])
    point_sums.imag -= point_sums.real * (totals.imag / totals.real).repeat(sizes)
    point_sums.imag /= scales.repeat(sizes)
    centred = np.empty_like(points.sums)
    centred[order[0]] = point_sums
    ends = np.cumsum(sizes)
    weight = totals.real.repeat(sizes)
    residual_mean = (
        np.add.reduceat(point_sums.imag, ends - sizes).repeat(sizes) / weight
    )
    gains = np.empty(order.shape)
    for gain, indices, column in zip(gains, order, points.values):
        left_sums = np.cumsum(centred.take(indices))
        left_sums[sizes[0] :] -= left_sums[ends[:-1] - 1].repeat(sizes[1:])
        left_residual = left_sums.imag - residual_mean * left_sums.real
        with np.errstate(divide="ignore", invalid="ignore"):
            np.divide(
                left_residual**2 * weight,
                left_sums.real * (weight - left_sums.real),
                out=gain,
            )
        sorted_values = column.take(indices)
        np.putmask(gain[:-1], sorted_values[:-1] == sorted_values[1:], _NO_CUT)
        gain[ends - 1] = _NO_CUT
    return gains


def _find_best_splits(
    gains: np.ndarray, sizes: np.ndarray, n_rows: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best gain, its top-ranked tied feature and the first tied position."""
    starts = np.cumsum(sizes) - sizes
    positions = np.arange(gains.shape[1])
    feature_gains = np.maximum.reduceat(gains, starts, axis=1)
    best_gain = feature_gains.max(axis=0)
    min_gain = np.minimum(
        best_gain, ties.min_tied_gain(best_gain, n_rows, target_range=1)
    )
    feature = np.where(feature_gains >= min_gain, ranks, len(gains)).argmin(axis=0)
    is_tied = gains[feature.repeat(sizes), positions] >= min_gain.repeat(sizes)
    return (
        best_gain,
        feature,
        np.minimum.reduceat(np.where(is_tied, positions, len(positions)), starts),
    )


def _partition_points(
    order: np.ndarray,
    sizes: np.ndarray,
    is_split: np.ndarray,
    feature: np.ndarray,
    last_left: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Stably partition points into the next ``order`` and ``sizes``, left children first."""
    positions = np.arange(order.shape[1])
    side_by_point = np.empty(order[0].max() + 1, np.int8)
    side_by_point[order[feature.repeat(sizes), positions]] = np.where(
        is_split.repeat(sizes), positions > last_left.repeat(sizes), _DONE
    )
    sides = side_by_point.take(order)
    child_orders = [
        order.take(np.flatnonzero(sides == side)) for side in (_LEFT, _RIGHT)
    ]
    right_sizes = (np.cumsum(sizes) - 1 - last_left)[is_split]
    return (
        np.hstack(
            [child_order.reshape(len(order), -1) for child_order in child_orders]
        ),
        np.concatenate([sizes[is_split] - right_sizes, right_sizes]),
    )
