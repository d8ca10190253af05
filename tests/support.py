"""Assertion helpers and single-machine reference implementations of the library's algorithms."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row

from reviewlens.plans.shared_sql import RATINGS
from reviewlens.sources.tables import SCHEMAS

Factors = Mapping[str, np.ndarray]


def run_sql(folder: str, sql: str) -> list[Row]:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        result = conn.execute(sql)
        make_row = Row(*(column[0] for column in result.description))
        return [make_row(*values) for values in result.fetchall()]


def query_ratings(folder: str) -> list[Row]:
    """Return the reviews that qualify as ratings, each with its `held_out` flag."""
    return run_sql(folder, f"WITH {RATINGS} FROM ratings")


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `result_df` has the same columns and rows as the query, ignoring row order."""
    expected = run_sql(folder, sql)
    if expected:
        assert result_df.columns == list(expected[0].__fields__)
    assert_same_rows(result_df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _sort_key(row: Sequence) -> list[str]:
    floats = [value for value in row if isinstance(value, float)]
    exact_keys = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_keys + [f"{value:.6e}" for value in floats]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted


def group_ranked_rows(rows: Iterable[Row], *key_cols: str) -> dict[object, list[Row]]:
    """Group rows by `key_cols` in `rank` order, asserting that ranks are consecutive from 1."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        groups[
            (
                row[key_cols[0]]
                if len(key_cols) == 1
                else tuple(row[name] for name in key_cols)
            )
        ].append(row)
    for ranked_rows in groups.values():
        assert [row["rank"] for row in ranked_rows] == list(
            range(1, len(ranked_rows) + 1)
        )
    return dict(groups)


def collect_factors(factors_df: DataFrame) -> dict[str, np.ndarray]:
    """Collect the `factors` vectors into a dict keyed by the ID in the first column."""
    return {row[0]: np.array(row.factors) for row in factors_df.collect()}


def assert_top_unseen_products(
    recommendations: Iterable[Row],
    reviewer_factors: Factors,
    product_factors: Factors,
    seen: Iterable[tuple] = (),
) -> None:
    """Assert that each reviewer gets the top 10 unseen products by brute-force scoring."""
    rankings, seen = group_ranked_rows(recommendations, "reviewer_id"), set(seen)
    assert rankings.keys() <= reviewer_factors.keys()
    for reviewer, reviewer_vector in reviewer_factors.items():
        scores = {
            p: reviewer_vector @ vector
            for p, vector in product_factors.items()
            if (reviewer, p) not in seen
        }
        ranked_rows = rankings.get(reviewer, [])
        assert (
            len({row.asin for row in ranked_rows})
            == len(ranked_rows)
            == min(10, len(scores))
        )
        assert np.allclose(
            [row.score for row in ranked_rows],
            [scores[row.asin] for row in ranked_rows],
        )
        assert np.allclose(
            [row.score for row in ranked_rows], sorted(scores.values())[::-1][:10]
        )


def assert_scores_near_ratings(
    recommendations: Iterable[Row], ratings: Iterable[tuple[str, str, float]]
) -> None:
    """Assert that at least 80% of rated recommendations score within 1 of their mean rating."""
    ratings_by_pair = defaultdict(list)
    for reviewer, product, rating in ratings:
        ratings_by_pair[reviewer, product].append(rating)
    rated_rows = (
        row for row in recommendations if (row.reviewer_id, row.asin) in ratings_by_pair
    )
    within_tolerance = [
        abs(row.score - np.mean(ratings_by_pair[row.reviewer_id, row.asin])) <= 1
        for row in rated_rows
    ]
    assert within_tolerance and np.mean(within_tolerance) >= 0.8


def solve_factors(
    ratings: Iterable[tuple[str, str, float]],
    fixed_factors: Factors,
    regularisation: float = 0.005,
) -> dict[str, np.ndarray]:
    """Solve one ridge regression per ID from (ID, ID in `fixed_factors`, rating) triples."""
    samples_by_id = defaultdict(list)
    for entity_id, fixed_id, target in ratings:
        samples_by_id[entity_id].append((fixed_factors[fixed_id], target))
    solved_factors = {}
    for entity_id, samples in samples_by_id.items():
        features, target = map(np.array, zip(*samples))
        ridge = regularisation * len(samples) * np.eye(features.shape[1])
        solved_factors[entity_id] = np.linalg.solve(
            features.T @ features + ridge, features.T @ target
        )
    return solved_factors


def rmse(
    ratings: Iterable[Row], reviewer_factors: Factors, product_factors: Factors
) -> float:
    """Return the root mean squared error of the factor dot products against `overall`."""
    errors = [
        reviewer_factors[row.reviewer_id] @ product_factors[row.asin] - row.overall
        for row in ratings
    ]
    return math.sqrt(np.mean(np.square(errors)))


def compute_reference_als_history(
    ratings: Sequence[Row], product_factors: Factors, iterations: int
) -> list[tuple]:
    """Run alternating least squares and return (iteration, RMSE, objective) for each iteration."""
    history = []
    for iteration in range(1, iterations + 1):
        reviewer_factors = solve_factors(
            [(r.reviewer_id, r.asin, r.overall) for r in ratings], product_factors
        )
        product_factors = solve_factors(
            [(r.asin, r.reviewer_id, r.overall) for r in ratings], reviewer_factors
        )
        error = rmse(ratings, reviewer_factors, product_factors)
        l2_penalty = np.square(
            [
                [reviewer_factors[r.reviewer_id], product_factors[r.asin]]
                for r in ratings
            ]
        ).sum()
        history.append((iteration, error, len(ratings) * error**2 + 0.005 * l2_penalty))
    return history


def unit(vectors: Sequence) -> np.ndarray:
    """L2-normalise a vector, or each row of a matrix."""
    vectors = np.asarray(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
