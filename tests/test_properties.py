"""Property-based tests for executor-side numerical routines, using inputs with many ties."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopewise.models.least_squares import solve_slopes
from slopewise.models.tree import branches
from slopewise.operators.moments import Moments, leave_one_out_moments, merge_moments
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

small_tables = st.lists(
    st.tuples(*[st.integers(-3, 3)] * 4), min_size=3, max_size=25
).map(lambda rows: np.array(rows, dtype=float))


def assert_same_moments(actual: Moments, rows: np.ndarray) -> None:
    assert actual.count == len(rows)
    assert actual.mean == pytest.approx(rows.mean(axis=0))
    assert actual.scatter == pytest.approx(
        np.cov(rows.T, bias=True) * len(rows), abs=1e-7
    )
    assert ((actual.std == 0) == (np.ptp(rows, axis=0) == 0)).all()


@deterministic_settings
@given(small_tables)
def test_merged_partial_moments_match_direct_computation(table):
    blocks = np.array_split(table / 10 + 1e6, 3)
    partial_moments = [Moments.of(block.T) for block in blocks]
    assert_same_moments(merge_moments(partial_moments), np.vstack(blocks))
    assert_same_moments(
        leave_one_out_moments(partial_moments)[1], np.vstack(blocks[::2])
    )


@deterministic_settings
@given(small_tables)
def test_slopes_have_minimum_norm_and_shrink_with_alpha(table):
    moments = Moments.of(table.T)
    _, slopes = brute_force.line(table[:, :-1], table[:, -1])
    assert solve_slopes(moments) == pytest.approx(slopes, abs=1e-8)
    ridge_slopes = [
        solve_slopes(moments, alpha, standardize=True) for alpha in (0, 1, 100)
    ]
    assert (
        np.diff(np.linalg.norm(ridge_slopes * moments.std[:-1], axis=1)) <= 1e-12
    ).all()


@deterministic_settings
@given(small_tables, st.sampled_from([0, 2, None]), st.sampled_from([1, 8, 100]))
def test_subtree_matches_brute_force_tree(table, max_depth, cached_points):
    x, y = table[:, :-1], table[:, -1].copy()
    root = {"_node": [1] * len(y), "_depth": [0] * len(y), "weight": [1] * len(y)}
    points = pa.table({**root, "_x": x.tolist(), "total": y, "least": y, "most": y})
    with mock.patch.object(branches, "CACHED_POINTS", cached_points):
        subtree = branches.grow_subtree(points, max_depth, seed=None)
    nodes = brute_force.tree(x, y, max_depth)
    assert subtree["node"].combine_chunks().flatten().to_pylist() == sorted(nodes)
    x_test = np.vstack([x, x[::-1] * [1, -1, 0.5]])
    expected = brute_force.predict_tree(nodes, x_test)
    assert branches.predict(subtree, x_test.T, None) == pytest.approx(expected)
