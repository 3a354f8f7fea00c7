"""Solver for sparse linear systems stored in a DataFrame, using a few scans and no joins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELATIVE_RESIDUAL = 1e-13
DIRECTIONS_PER_SCAN = 64
# Restart from the current solution once the search basis exceeds this many elements.
MAX_BASIS_VALUES = 1 << 24
MIN_NEW_LENGTH = 1e-8


def solve_sparse(
    terms_df: DataFrame, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a symmetric positive definite system, using its ``diagonal`` as a preconditioner.

    The matrix is the sum of the outer products of ``left`` and ``right`` over the rows of
    ``terms_df``; both are sparse vectors stored as arrays of ``slot, value``. As in enlarged
    conjugate gradients (Grigori et al., 2016), each scan splits the residual into multiple search
    directions and finds the best solution in the accumulated subspace. A system with at most
    :data:`DIRECTIONS_PER_SCAN` unknowns is solved in one scan.
    """
    n_unknowns = len(rhs)
    scale = 1 / np.sqrt(diagonal)[:, None]
    solution = np.zeros((n_unknowns, 1))
    residual = scale * rhs[:, None]
    tolerance = RELATIVE_RESIDUAL * np.linalg.norm(residual)
    split_mask = np.arange(n_unknowns)[:, None] % DIRECTIONS_PER_SCAN == np.arange(
        DIRECTIONS_PER_SCAN
    )
    basis = basis_products = np.empty((n_unknowns, 0))
    while np.linalg.norm(residual) > tolerance:
        directions = _compute_basis_extension(residual * split_mask, basis)
        if not directions.size:
            break
        basis = np.hstack([basis, directions])
        basis_products = np.hstack(
            [basis_products, scale * _multiply(terms_df, scale * directions)]
        )
        coefficients = np.linalg.solve(basis.T @ basis_products, basis.T @ residual)
        step = basis @ coefficients
        step_product = basis_products @ coefficients
        solution = solution + step
        residual = residual - step_product
        if basis.size > MAX_BASIS_VALUES:
            basis = step / np.linalg.norm(step)
            basis_products = step_product / np.linalg.norm(step)
    return (scale * solution).ravel()


def _compute_basis_extension(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``candidates`` against orthonormal ``basis``, dropping dependent vectors."""
    norms = np.linalg.norm(candidates, axis=0)
    directions = candidates[:, norms > 0] / norms[norms > 0]
    # Reorthogonalize in a second pass to remove basis components left by rounding error.
    for _ in range(2):
        orthogonalized = directions - basis @ (basis.T @ directions)
        singular_vectors, norms, _ = np.linalg.svd(orthogonalized, full_matrices=False)
        directions = singular_vectors[:, norms > MIN_NEW_LENGTH]
    return directions


def _multiply(terms_df: DataFrame, vectors: np.ndarray) -> np.ndarray:
    def to_coo(sparse_vectors: pa.ListArray) -> Iterator[np.ndarray]:
        for array in (
            pc.list_parent_indices(sparse_vectors),
            *sparse_vectors.flatten().flatten(),
        ):
            yield array.to_numpy()

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros(vectors.shape)
        for batch in batches:
            left_term, left_slot, left_value = to_coo(batch["left"])
            right_term, right_slot, right_value = to_coo(batch["right"])
            for vector, product in zip(vectors.T, products.T):
                dot_products = np.bincount(
                    right_term, right_value * vector[right_slot], batch.num_rows
                )
                product += np.bincount(
                    left_slot, left_value * dot_products[left_term], len(vector)
                )
        flat_indices = np.flatnonzero(products)
        yield pa.record_batch(
            {"cell": flat_indices, "value": products.ravel()[flat_indices]}
        )

    partial_sums_df = terms_df.mapInArrow(
        multiply_partition, "cell BIGINT, value DOUBLE"
    )
    flat_indices, values = (
        partial_sums_df.groupBy("cell").agg(F.sum("value")).toArrow().columns
    )
    return np.bincount(
        flat_indices.to_numpy(), values.to_numpy(), vectors.size
    ).reshape(vectors.shape)
