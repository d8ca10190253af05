"""Build and solve the normal equations for one least-squares step within a task.

An id's optimal factors depend on its ratings only through their *moments*: the summed outer
products of the fixed factors and ratings, plus the rating count. Moments are additive, so tasks can
compute partial aggregates. Each row stores the training moments followed by the holdout moments.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reviewlens.functions.batches import KeyedRows, mark_run_starts

# Metrics that `solve` appends to each id's factors.
MEASURES = ("n_ratings", "squared_error", "penalty", "n_held_out", "held_out_error")

# Relative to the trace. A smaller penalty would be lost to rounding and leave the system singular.
_MIN_RIDGE_PENALTY = 1e-13


def compute_moments(
    ids: pa.Array, ratings: pa.RecordBatch, factors: np.ndarray
) -> KeyedRows:
    """Aggregate moments per id from `ratings` and the corresponding rows of `factors`.

    The input must be sorted by `ids`, then `held_out`. Each row is either a single rating or an
    aggregate of `n` ratings, with their mean in `overall` and their sum of squares in `squares`.
    """
    held_out = ratings["held_out"].to_numpy(zero_copy_only=False).astype(int)
    is_new_id = mark_run_starts(ids)
    starts = np.flatnonzero(is_new_id | mark_run_starts(ratings["held_out"]))
    lengths = np.diff(starts, append=len(ratings))
    terms = np.zeros((len(ratings) + 1, factors.shape[1] + 1))
    terms[:-1, :-1], terms[:-1, -1] = factors, ratings["overall"].to_numpy()
    if "n" in ratings.column_names:
        weights = ratings["n"].to_numpy()
        sums = _sum_outer_products(terms * np.r_[weights, 0][:, None], terms, lengths)
        sums[:, -1] = np.add.reduceat(ratings["squares"].to_numpy(), starts)
        counts = np.add.reduceat(weights, starts)
    else:
        sums = _sum_outer_products(terms, terms, lengths)
        counts = lengths
    moments = np.zeros((is_new_id.sum(), 2, sums.shape[1] + 1))
    id_idx = np.cumsum(is_new_id)[starts] - 1
    split_idx = held_out[starts]
    moments[id_idx, split_idx, :-1], moments[id_idx, split_idx, -1] = sums, counts
    return ids.filter(is_new_id), moments.reshape(len(moments), -1)


def _sum_outer_products(
    left: np.ndarray, right: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the packed upper triangle of `left.T @ right` for each run of rows.

    Both inputs must end in a zero row, used to pad runs to powers of two for batched multiplication.
    """
    triu_idx = np.flatnonzero(np.tri(left.shape[1]).T)
    sums = np.empty((len(lengths), len(triu_idx)))
    starts = np.cumsum(lengths) - lengths
    padded_lengths = 1 << np.ceil(np.log2(lengths)).astype(int)
    for length in np.unique(padded_lengths):
        runs = np.flatnonzero(padded_lengths == length)
        offsets = np.arange(length)
        rows = np.where(offsets < lengths[runs, None], starts[runs, None] + offsets, -1)
        products = left.take(rows, axis=0).mT @ right.take(rows, axis=0)
        sums[runs] = products.reshape(len(runs), -1).take(triu_idx, axis=1)
    return sums


@dataclass(frozen=True)
class Ridge:
    """Ridge regression with an L2 penalty of `regularisation` times the number of ratings."""

    rank: int
    regularisation: float

    def solve(self, ids: pa.Array, moments: np.ndarray) -> KeyedRows:
        """Return the factors followed by the `MEASURES` for each id with a training rating."""
        moments = moments.reshape(len(ids), 2, -1)
        has_training = moments[:, 0, -1] > 0
        train_counts, holdout_counts = moments[has_training, :, -1].T
        equations = self._triangle(moments[has_training, 0])
        l2_weights = self.regularisation * train_counts
        trace = sum(row[0] for row in equations[:-1])
        factors = _solve_by_elimination(
            equations[:-1], np.maximum(l2_weights, _MIN_RIDGE_PENALTY * trace)
        )

        errors = np.zeros((2, len(train_counts)))
        errors[0] = _squared_errors(equations, factors)
        if (has_holdout := holdout_counts > 0).any():
            holdout_equations = self._triangle(
                moments[np.flatnonzero(has_training)[has_holdout], 1]
            )
            errors[1, has_holdout] = _squared_errors(
                holdout_equations, factors[:, has_holdout]
            )
        # The trace sums the fixed factors' squared norms once per rating, giving their L2 penalty.
        penalty = l2_weights * (factors**2).sum(axis=0) + self.regularisation * trace
        measures = train_counts, errors[0], penalty, holdout_counts, errors[1]
        return ids.filter(has_training), np.vstack([factors, *measures]).T

    def _triangle(self, moments: np.ndarray) -> list[np.ndarray]:
        """Unpack the moments into upper-triangular rows, each an array with one column per id."""
        ends = np.cumsum(np.arange(self.rank + 1, 0, -1))
        return np.split(np.ascontiguousarray(moments.T), ends)[:-1]


def _solve_by_elimination(
    equations: list[np.ndarray], damping: np.ndarray
) -> np.ndarray:
    """Run Gaussian elimination vectorized across ids, avoiding the overhead of per-id LAPACK calls.

    The damped equations are symmetric and positive definite, so they need no pivoting.
    """
    rows = [row.copy() for row in equations]
    for i, row in enumerate(rows):
        multipliers = row[1:] / (row[0] + damping)
        for offset, target_row in enumerate(rows[i + 1 :]):
            target_row -= row[offset + 1] * multipliers[offset:]
        rows[i] = multipliers
    factors = np.empty((len(rows), len(damping)))
    for i in reversed(range(len(rows))):
        factors[i] = rows[i][-1] - (rows[i][:-1] * factors[i + 1 :]).sum(axis=0)
    return factors


def _squared_errors(triangle: list[np.ndarray], factors: np.ndarray) -> np.ndarray:
    """Compute the sum of squared errors per column of `factors` from the moments in `triangle`."""
    coefficients = np.vstack([factors, -np.ones(factors.shape[1])])
    row_terms = (
        row[0] * coefficients[i] + 2 * (row[1:] * coefficients[i + 1 :]).sum(axis=0)
        for i, row in enumerate(triangle)
    )
    return np.maximum(sum(map(np.multiply, row_terms, coefficients)), 0)
