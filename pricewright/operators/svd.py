"""Truncated, uncentred SVD of a sparse matrix A, with rows stored as `(term_indices, weights)` or in packed form.

MLlib's `computeSVD` scans the data once per Lanczos step, several hundred times for 128 components.
Block Krylov iteration (Musco and Musco, 2015) needs three or four passes. In each pass, tasks multiply their
partition's contribution to A^T A by a broadcast block of basis vectors, and a shuffle sums the partial
products by term range. All broadcast and collected data has size vocabulary x components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from pricewright.batches import SparseRows, from_matrix, to_matrix
from pricewright.execution import coalesce_splits
from pricewright.sources.tables import load_state, save_state

MIN_PASSES = 3
NUM_OVERSAMPLES = 16
TERMS_PER_RANGE = 512

# Passes run in single precision, so directions below this fraction of the dominant one are treated as noise.
RELATIVE_NOISE_THRESHOLD = 1e-6

# Converts the columns of a record batch to sparse rows.
UnpackFn = Callable[..., SparseRows]


@dataclass(frozen=True)
class SvdBasis:
    """The right singular vectors of a matrix.

    `axes` has one orthonormal column per component, by descending singular value. Columns beyond the rank are zero.
    """

    axes: np.ndarray

    def project(self, spark: SparkSession, packed: Column, unpack: UnpackFn) -> Column:
        """Project each `packed` row onto the basis."""
        broadcast_axes = spark.sparkContext.broadcast(self.axes)

        @arrow_udf("array<double>")
        def project_batch(values: pa.Array) -> pa.Array:
            return from_matrix(unpack(values) @ broadcast_axes.value)

        return project_batch(packed)

    def save(self, spark: SparkSession, path: str) -> None:
        save_state(spark, path, loadings=from_matrix(self.axes))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SvdBasis":
        return cls(to_matrix(load_state(spark, path)["loadings"]))


def fit_svd(
    df: DataFrame,
    squared_column_norms: np.ndarray,
    n_components: int,
    tolerance: float = 0.05,
    max_passes: int = 16,
    seed: int = 42,
    unpack: UnpackFn | None = None,
) -> SvdBasis:
    """Fit a truncated SVD on the materialized `df`, using `term_indices` and `weights` or the output of `unpack`.

    `squared_column_norms` can be approximate; it biases the random initialisation towards high-weight terms. Each
    pass yields two successive estimates of the singular values, and the fit converges when no relative change
    exceeds `tolerance`. The remaining error is then about half the tolerance. Raises `ArithmeticError` if the fit
    does not converge within `max_passes`.
    """
    if unpack is None:
        df = df.select("term_indices", "weights")
        unpack = SparseRows.from_lists
    n_terms = len(squared_column_norms)
    axes = np.zeros((max(n_terms, 1), n_components), np.float32)
    if n_terms == 0:
        return SvdBasis(axes)
    random_block = (
        np.random.default_rng(seed).random((n_terms, n_components + NUM_OVERSAMPLES))
        - 0.5
    )
    krylov_basis = gram_products = np.empty((n_terms, 0))
    block = _orthonormalize_against(
        random_block * np.sqrt(squared_column_norms)[:, None], krylov_basis
    )
    for n_passes in range(1, max_passes + 1):
        block_product = _gram_product(df, unpack, block)
        krylov_basis = np.hstack([krylov_basis, block])
        gram_products = np.hstack([gram_products, block_product])
        block = _orthonormalize_against(block_product, krylov_basis)
        subspace_exhausted = block.size == 0
        if subspace_exhausted or n_passes >= MIN_PASSES:
            top_vectors, relative_change = _estimate_components(
                krylov_basis, gram_products, n_components
            )
            if subspace_exhausted or relative_change <= tolerance:
                break
    else:
        raise ArithmeticError(
            f"The singular values did not settle to {tolerance} within {max_passes} passes"
        )
    axes[:, : top_vectors.shape[1]] = top_vectors * np.where(
        top_vectors.max(axis=0) >= -top_vectors.min(axis=0), 1, -1
    )
    return SvdBasis(axes)


def _orthonormalize_against(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise `block` against the orthonormal columns of `basis`, and orthonormalise the residual."""
    noise_floor = RELATIVE_NOISE_THRESHOLD**2 * np.vdot(block, block)
    if basis.size:
        block = block - basis @ (basis.T @ block)
    return block @ _whitening_transform(block.T @ block, noise_floor)[1]


def _estimate_components(
    krylov_basis: np.ndarray, gram_products: np.ndarray, n_components: int
) -> tuple[np.ndarray, float]:
    """Return the top singular vectors in the span of `gram_products`, and the largest relative singular value change."""
    projected_gram = krylov_basis.T @ gram_products
    noise_floor = RELATIVE_NOISE_THRESHOLD * projected_gram.diagonal().max()
    initial_eigvals, to_left = _whitening_transform(projected_gram, noise_floor)
    refined_eigvals, to_right = _whitening_transform(
        to_left.T @ (gram_products.T @ gram_products) @ to_left, noise_floor
    )
    rank = min(n_components, len(refined_eigvals))
    return (
        gram_products @ (to_left @ to_right[:, :rank]),
        1 - np.sqrt(initial_eigvals[:rank] / refined_eigvals[:rank]).min(),
    )


def _whitening_transform(
    gram: np.ndarray, noise_floor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the descending eigenvalues of X's Gram matrix above `noise_floor`, and W such that X @ W is orthonormal."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    significant_indices = np.flatnonzero(eigvals > noise_floor)[::-1]
    return eigvals[significant_indices], eigvecs[:, significant_indices] / np.sqrt(
        eigvals[significant_indices]
    )


def _gram_product(df: DataFrame, unpack: UnpackFn, block: np.ndarray) -> np.ndarray:
    """Compute A^T A @ block in one pass over the data."""
    spark = df.sparkSession
    n_terms, n_vectors = block.shape
    broadcast_block = spark.sparkContext.broadcast(block.astype(np.float32))

    def serialize_ranges(range_sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for start, values in range_sums.items():
            yield pa.record_batch(
                {"first_term": [start], "values": [values.astype(np.float32).tobytes()]}
            )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms, n_vectors))
        for batch in batches:
            matrix = unpack(*batch.columns)
            matrix = replace(matrix, values=matrix.values.astype(np.float32))
            term_indices, transposed = matrix.transposed(n_terms).without_empty_rows()
            total[term_indices] += transposed @ (matrix @ broadcast_block.value)
        return serialize_ranges(
            {
                start: total[start : start + TERMS_PER_RANGE]
                for start in range(0, n_terms, TERMS_PER_RANGE)
            }
        )

    def sum_by_range(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        range_sums = {}
        for batch in batches:
            for start, values in zip(batch["first_term"].to_pylist(), batch["values"]):
                range_sums[start] = range_sums.get(
                    start, np.float64(0)
                ) + np.frombuffer(values.as_buffer(), np.float32)
        return range_sums

    schema = "first_term bigint, values binary"
    partials_df = coalesce_splits(df).mapInArrow(multiply_partition, schema)
    sums_df = partials_df.repartition("first_term").mapInArrow(
        lambda batches: serialize_ranges(sum_by_range(batches)), schema
    )
    range_totals = sum_by_range(sums_df.toArrow().to_batches())
    broadcast_block.destroy()
    return np.concatenate(
        [range_totals[start] for start in sorted(range_totals)]
    ).reshape(n_terms, n_vectors)
