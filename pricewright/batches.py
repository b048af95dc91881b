"""Conversions between Arrow batches and dense or sparse NumPy matrices, for use on executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Sparse entries multiplied per chunk, sized so that the gathered dense rows stay in the CPU cache.
NUM_CELLS_PER_PRODUCT = 512


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Lists must be non-null and of equal length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: row i is the slice `offsets[i]:offsets[i + 1]` of `indices` and `values`."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, indices: pa.Array, values: pa.Array) -> "SparseRows":
        offsets = indices.offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def transposed(self, num_cols: int) -> "SparseRows":
        # Downcast the indices because NumPy radix-sorts integers of up to 16 bits in linear time.
        order = np.argsort(
            self.indices.astype(np.min_scalar_type(num_cols)), kind="stable"
        )
        row_indices = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        offsets = np.concatenate(
            [[0], np.bincount(self.indices, minlength=num_cols).cumsum()]
        )
        return SparseRows(offsets, row_indices[order], self.values[order])

    def without_empty_rows(self) -> tuple[np.ndarray, "SparseRows"]:
        """Return the indices of the non-empty rows and a matrix containing only those rows."""
        non_empty = np.flatnonzero(np.diff(self.offsets))
        return non_empty, SparseRows(
            np.append(self.offsets[non_empty], self.offsets[-1]),
            self.indices,
            self.values,
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of entries into vectorized NumPy calls."""
        lengths = np.diff(self.offsets)
        product = np.zeros((len(lengths), dense.shape[1]), self.values.dtype)
        for length in np.unique(lengths[lengths > 0]):
            same_length_rows = np.flatnonzero(lengths == length)
            chunk_size = max(NUM_CELLS_PER_PRODUCT // length, 1)
            for start in range(0, len(same_length_rows), chunk_size):
                rows = same_length_rows[start : start + chunk_size]
                positions = self.offsets[rows, None] + np.arange(length)
                gathered = dense.take(self.indices[positions], axis=0).astype(
                    product.dtype, copy=False
                )
                product[rows] = (self.values[positions][:, None, :] @ gathered)[:, 0]
        return product
