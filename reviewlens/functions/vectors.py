"""Vector column expressions, and NumPy representations of vectors for use within a task.

A dense vector is an array of numbers, and a sparse vector is a struct of `width`, `indices` and
`values`. A null or empty vector is treated as the zero vector.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.batches import (
    iter_chunks,
    get_list_lengths,
    get_parent_indices,
)

SPARSE_VECTOR = "struct<width:int,indices:array<int>,values:array<double>>"

# Scores are compared at six decimals so that summation order cannot change the ranking.
SCORE_SCALE = 1e6

# Up to this many entries per sparse vector, an inverted index is faster than a dense matrix product.
_SHORT_VECTOR = 32
# Small enough that the gathered vectors are still in the CPU cache when they are summed.
_GATHER_BATCH_SIZE = 1024


def round_score(score: Column) -> Column:
    """Round half up to six decimals using only floating-point arithmetic."""
    return F.floor(score * SCORE_SCALE + 0.5) / SCORE_SCALE


def dot(left: Column, right: Column) -> Column:
    """Compute the double-precision dot product of two dense vectors."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column) -> Column:
    """Compute the L2 norm of an array of doubles."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def is_nonzero(vector: Column) -> Column:
    """Check whether a dense vector has any nonzero component."""
    return F.exists(vector, lambda component: component != 0)


def segment_sum(
    matrix: np.ndarray, rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Split the indices in `rows` into segments by `lengths`, and sum each one's `matrix` rows."""
    sums = np.zeros((len(lengths), matrix.shape[1]))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        for segment_ids in iter_chunks(
            np.flatnonzero(lengths == length), max(1, _GATHER_BATCH_SIZE // length)
        ):
            segment_rows = rows[starts[segment_ids] + np.arange(length)[:, None]]
            sums[segment_ids] = matrix.take(segment_rows, axis=0).sum(
                axis=0, dtype=float
            )
    return sums


def segment_mean(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the mean of each segment of consecutive rows, or zeros for an empty segment."""
    return (
        segment_sum(matrix, np.arange(len(matrix)), lengths)
        / np.maximum(lengths, 1)[:, None]
    )


@dataclass(frozen=True)
class DenseBlock:
    """A batch of rows from a dense vector column."""

    matrix: np.ndarray

    def __len__(self) -> int:
        return len(self.matrix)

    def take(self, rows: np.ndarray) -> "DenseBlock":
        return DenseBlock(self.matrix[rows])

    def norms(self) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", self.matrix, self.matrix))

    def unit(self) -> "DenseBlock":
        return DenseBlock(self.matrix / _safe_divisors(self.norms())[:, None])

    def dense(self, columns: np.ndarray | None = None) -> np.ndarray:
        return self.matrix if columns is None else self.matrix[:, columns]

    def dot(self, other: "DenseBlock") -> np.ndarray:
        if not (self.matrix.size and other.matrix.size):
            return np.zeros((len(self), len(other)))
        return self.matrix @ other.matrix.T


@dataclass(frozen=True)
class SparseBlock:
    """A batch of rows from a sparse vector column, flattened into a CSR-like layout."""

    width: int
    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    def take(self, rows: np.ndarray) -> "SparseBlock":
        lengths = self.lengths[rows]
        shifts = np.cumsum(self.lengths)[rows] - np.cumsum(lengths)
        entries = np.arange(lengths.sum()) + np.repeat(shifts, lengths)
        return SparseBlock(
            self.width, lengths, self.indices[entries], self.values[entries]
        )

    def norms(self) -> np.ndarray:
        return np.sqrt(
            np.bincount(get_parent_indices(self.lengths), self.values**2, len(self))
        )

    def unit(self) -> "SparseBlock":
        return replace(
            self,
            values=self.values / np.repeat(_safe_divisors(self.norms()), self.lengths),
        )

    def dense(self, columns: np.ndarray | None = None) -> np.ndarray:
        columns = np.arange(self.width) if columns is None else columns
        column_map = np.full(self.width, -1)
        column_map[columns] = np.arange(len(columns))
        positions = column_map[self.indices]
        selected = np.flatnonzero(positions >= 0)
        matrix = np.zeros((len(self), len(columns)))
        matrix[get_parent_indices(self.lengths)[selected], positions[selected]] = (
            self.values[selected]
        )
        return matrix

    def dot(self, other: "Block") -> np.ndarray:
        if isinstance(other, DenseBlock) or len(self.indices) > _SHORT_VECTOR * len(
            self
        ):
            active_columns = np.flatnonzero(np.bincount(self.indices))
            return self.dense(active_columns) @ other.dense(active_columns).T
        postings = other.transposed.take(self.indices)
        pair_ids = (
            np.repeat(get_parent_indices(self.lengths) * len(other), postings.lengths)
            + postings.indices
        )
        products = np.repeat(self.values, postings.lengths) * postings.values
        sums = np.bincount(pair_ids, products, len(self) * len(other)).astype(
            float, copy=False
        )
        return sums.reshape(len(self), len(other))

    @cached_property
    def transposed(self) -> "SparseBlock":
        order = np.argsort(
            self.indices.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        lengths = np.bincount(self.indices, minlength=self.width)
        return SparseBlock(
            len(self),
            lengths,
            get_parent_indices(self.lengths)[order],
            self.values[order],
        )


Block = DenseBlock | SparseBlock


def make_block_reader(column: pa.ChunkedArray) -> Callable[[np.ndarray], Block]:
    """Return a function that reads rows of a vector column on demand, to avoid a full copy."""
    array = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if pa.types.is_struct(array.type) or not (lengths := get_list_lengths(array)).any():
        return lambda rows: to_block(array.take(rows))
    non_empty_vectors = array.flatten().to_numpy().reshape(-1, lengths.max())
    row_map = np.where(lengths > 0, np.cumsum(lengths > 0) - 1, -1)

    def read_block(rows: np.ndarray) -> DenseBlock:
        positions = row_map[rows]
        matrix = non_empty_vectors.take(positions, axis=0).astype(float, copy=False)
        matrix[positions < 0] = 0
        return DenseBlock(matrix)

    return read_block


def to_block(column: pa.Array | pa.ChunkedArray) -> Block:
    """Convert a dense or sparse Arrow vector column to a double-precision block."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_struct(column.type):
        width, indices, values = column.flatten()
        return SparseBlock(
            pc.max(width).as_py() or 0,
            get_list_lengths(indices),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
    lengths = get_list_lengths(column)
    matrix = np.zeros((len(column), lengths.max(initial=0)))
    if matrix.size:
        matrix[lengths > 0] = column.flatten().to_numpy().reshape(-1, matrix.shape[1])
    return DenseBlock(matrix)


def _safe_divisors(norms: np.ndarray) -> np.ndarray:
    return np.where(norms > 0, norms, 1.0)
