"""Mergeable sufficient statistics for fitting linear models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (summed products of deviations from the means).

    A constant column has exactly its value as the mean and exactly zero scatter, even after merging.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls) -> Moments:
        return cls(0, np.zeros(0), np.zeros((0, 0)))

    @classmethod
    def of(cls, columns: np.ndarray) -> Moments:
        """Compute the moments of a non-empty matrix of shape ``(n_columns, n_rows)``."""
        deviations = columns - columns[:, :1]
        shift = deviations.mean(axis=1)
        deviations -= shift[:, None]
        return cls(columns.shape[1], columns[:, 0] + shift, deviations @ deviations.T)

    @classmethod
    def from_flat(
        cls, count: int, mean: Sequence[float], scatter: Sequence[float]
    ) -> Moments:
        return cls(
            int(count), np.array(mean), np.reshape(scatter, (len(mean), len(mean)))
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at the given indices."""
        if not self.count:
            return self
        indices = list(indices)
        return Moments(
            self.count, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    @property
    def std(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.scatter) / self.count)


def merge_moments(partials: Iterable[Moments]) -> Moments:
    return reduce(Moments.__add__, partials, Moments.empty())


def leave_one_out_moments(partials: Sequence[Moments]) -> list[Moments]:
    """For each partial aggregate, return the merged moments of all the others.

    Nothing is subtracted, so the excluded aggregate cannot affect its result, even through rounding.
    """
    prefixes = accumulate(partials, initial=Moments.empty())
    suffixes = list(accumulate(reversed(partials), initial=Moments.empty()))[-2::-1]
    return [prefix + suffix for prefix, suffix in zip(prefixes, suffixes)]
