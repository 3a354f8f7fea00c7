"""Best-fit decreasing bin packing within a partition, and a lower bound on the bin count."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

MAX_STAIRS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items, longest first, into the tightest-fitting bin and return zero-based bin IDs."""
    bin_ids = np.empty(len(lengths), np.int64)
    n_bins = 0
    # Bit r of ``space_mask`` is set while some bin has exactly r units of free space.
    bins_by_space, space_mask = defaultdict(list), 0
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bin_ids[item_index] = bin_id
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual-feasible function transforms lengths so that items that fit in one bin still do, which
    makes the transformed volume a valid bound. This tries the identity and the Fekete-Schepers
    staircase functions. Each is combined with every threshold e, dropping items shorter than e
    and counting items longer than ``capacity`` - e as full bins.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    transforms = [sizes]
    for k in range(1, MAX_STAIRS + 1):
        quotients, remainders = np.divmod((k + 1) * sizes, capacity)
        transforms.append(np.where(remainders == 0, k * sizes, quotients * capacity))
    transformed_sizes = np.array(transforms)
    cum_volumes = np.cumsum(transformed_sizes * counts, axis=1)
    medium_item_volumes = (
        cum_volumes[:, capacity - thresholds] - cum_volumes[:, thresholds - 1]
    )
    return int(
        (n_full_bins - (-medium_item_volumes // transformed_sizes[:, -1:])).max()
    )
