"""The vectorized least-squares solver, checked against solving each ID separately."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.functions.normal_equations import Ridge, compute_moments


@pytest.mark.parametrize("rank", [1, 10])
def test_vectorized_solve_matches_per_id_solve(rank, monkeypatch):
    rng = np.random.default_rng(rank)
    original_solve = np.linalg.solve
    train_counts = [1, 2, 0, 3, 8, 9, 300]
    holdout_counts = [0, 1, 2, 0, 5, 1, 17]
    ids = np.repeat(np.arange(7), np.add(train_counts, holdout_counts))
    holdout_mask = np.repeat(
        np.tile([False, True], 7), np.c_[train_counts, holdout_counts].ravel()
    )
    ratings = rng.uniform(1, 5, len(ids))
    factors = rng.normal(size=(len(ids), rank))
    batch = pa.record_batch({"held_out": holdout_mask, "overall": ratings})

    monkeypatch.setattr(
        np.linalg, "solve", lambda *_: pytest.fail("ids were solved one by one")
    )
    solved_ids, results = Ridge(rank, 0.005).solve(
        *compute_moments(pa.array(ids), batch, factors)
    )
    assert solved_ids.to_pylist() == [0, 1, 3, 4, 5, 6]
    for idx, row in zip(solved_ids.to_pylist(), results, strict=True):
        train_mask = (ids == idx) & ~holdout_mask
        ridge = 0.005 * train_counts[idx]
        x_train = factors[train_mask]
        solution = original_solve(
            x_train.T @ x_train + ridge * np.eye(rank), x_train.T @ ratings[train_mask]
        )
        sq_errors = (factors @ solution - ratings) ** 2 * (ids == idx)
        penalty = ridge * solution @ solution + 0.005 * (x_train**2).sum()
        metrics = (
            train_counts[idx],
            sq_errors[train_mask].sum(),
            penalty,
            holdout_counts[idx],
            sq_errors[holdout_mask].sum(),
        )
        assert np.allclose(row, [*solution, *metrics], rtol=1e-9, atol=1e-9)


def test_solve_does_not_materialize_full_matrices():
    ids = np.arange(5000)
    rng = np.random.default_rng(0)
    batch = pa.record_batch({"held_out": ids < 0, "overall": 1.0 + ids % 5})
    unique_ids, moments = compute_moments(
        pa.array(ids), batch, rng.normal(size=(len(ids), 10))
    )
    tracemalloc.start()
    try:
        Ridge(10, 0.005).solve(unique_ids, moments)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * moments.nbytes
