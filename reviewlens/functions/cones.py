"""Upper bounds on dot products with a group of vectors, from its direction, radius and norm."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from reviewlens.functions.batches import iter_chunks
from reviewlens.functions.vectors import Block, DenseBlock

# Number of vectors read or normalized at a time, to keep temporary copies small.
VECTOR_BATCH_SIZE = 4096

_GROUP_ROWS = 1024
_MARGIN = 1e-6


@dataclass(frozen=True)
class Cones:
    """Bounding cones: a centre direction, angular radius and maximum vector norm per group."""

    centres: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    @classmethod
    def around(cls, groups: Sequence[Block]) -> "Cones":
        centres, radii = [], []
        for unit_vectors in (group.unit() for group in groups):
            centre = DenseBlock(unit_vectors.dense().sum(axis=0, keepdims=True)).unit()
            centres.append(centre.matrix[0])
            radii.append(safe_arccos(unit_vectors.dot(centre).min()))
        return cls(
            np.array(centres),
            np.array(radii),
            np.array([g.norms().max() for g in groups]),
        )

    def take(self, indices: np.ndarray) -> "Cones":
        return Cones(self.centres[indices], self.radii[indices], self.longest[indices])

    def closeness(self, queries: Block) -> np.ndarray:
        """Return the cosine similarity between each query and each centre."""
        return queries.unit().dot(DenseBlock(self.centres))

    def best_case(self, queries: Block) -> np.ndarray:
        """Return an upper bound on each query's dot product with the vectors of each group."""
        min_angles = np.clip(
            safe_arccos(self.closeness(queries)) - self.radii - _MARGIN, 0, np.pi / 2
        )
        return (
            np.cos(min_angles) * (1 + _MARGIN) * np.outer(queries.norms(), self.longest)
        )


def safe_arccos(cosines: np.ndarray) -> np.ndarray:
    """Compute arccos, clipping inputs to [-1, 1] to guard against rounding error."""
    return np.arccos(np.clip(cosines, -1, 1))


def split_into_cones(
    read_block: Callable[[np.ndarray], Block],
    norms: np.ndarray,
    rows: np.ndarray,
    cells: np.ndarray,
) -> Iterator[np.ndarray]:
    """Split each cell's `rows` into small groups, by norm if norms are skewed, else by direction."""
    rows = rows[np.argsort(cells[rows], kind="stable")]
    pending = (
        np.split(rows, np.flatnonzero(np.diff(cells[rows])) + 1) if len(rows) else []
    )
    while pending:
        rows = pending.pop()
        if len(rows) <= _GROUP_ROWS:
            yield np.sort(rows)
        elif norms[rows].max() > 1.25 * np.median(norms[rows]):
            pending += np.array_split(rows[np.argsort(norms[rows])], 2)
        else:
            pending += _split_by_nearest_pivot(read_block, rows)


def _split_by_nearest_pivot(
    read_block: Callable[[np.ndarray], Block], rows: np.ndarray
) -> list[np.ndarray]:
    """Split rows by the nearer of two distant pivots, keeping at least 10% on each side."""
    unit_blocks = [
        read_block(chunk).unit() for chunk in iter_chunks(rows, VECTOR_BATCH_SIZE)
    ]

    def compute_cosines(row: int) -> np.ndarray:
        block_idx, offset = divmod(row, VECTOR_BATCH_SIZE)
        pivot = unit_blocks[block_idx].take(np.array([offset]))
        return np.concatenate([pivot.dot(block)[0] for block in unit_blocks])

    first_pivot_cosines = compute_cosines(compute_cosines(0).argmin())
    cosine_diffs = first_pivot_cosines - compute_cosines(first_pivot_cosines.argmin())
    split_idx = np.clip(
        np.count_nonzero(cosine_diffs < 0), len(rows) // 10, len(rows) - len(rows) // 10
    )
    return np.split(rows[np.argsort(cosine_diffs)], [split_idx])
