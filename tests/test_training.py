"""Individual least-squares steps, tuning jobs and job restarts."""

from dataclasses import replace

import numpy as np
import pytest
from reviewlens.operators.least_squares import fold_in
from reviewlens.operators.recommender import AlsSettings
from reviewlens.plans.inputs import read_review_ratings
from reviewlens.plans.ratings_sql import BASELINE_ERRORS
from tests.support import (
    collect_factors,
    solve_factors,
    query_ratings,
)

FAST_ALS_SETTINGS = AlsSettings(rank=3, iterations=3)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


@pytest.fixture
def start(spark, odd_folder, tmp_path):
    """Save random initial product factors and return them with their Parquet path."""
    rng = np.random.default_rng(5)
    asins = sorted({row.asin for row in query_ratings(odd_folder)})
    product_factors = {asin: rng.normal(size=FAST_ALS_SETTINGS.rank) for asin in asins}
    rows = [(asin, vector.tolist()) for asin, vector in product_factors.items()]
    spark.createDataFrame(rows, ["asin", "factors"]).write.parquet(
        str(tmp_path / "start")
    )
    return product_factors, str(tmp_path / "start")


@pytest.mark.usefixtures("either_plan")
def test_new_reviewers_are_folded_in_by_ridge_regression(spark, odd_folder, start):
    product_factors, factors_path = start
    known_ids = spark.createDataFrame([("u1",), ("u1",), (None,)], "reviewer_id string")
    fixed_factors = spark.read.parquet(factors_path).where("asin <> 'p1'")
    actual = collect_factors(
        fold_in(read_review_ratings(spark, odd_folder), fixed_factors, known_ids)
    )
    ratings = [
        r[2:5]
        for r in query_ratings(odd_folder)
        if r.reviewer_id != "u1" and r.asin != "p1"
    ]
    expected = solve_factors(ratings, product_factors)
    assert actual.keys() == expected.keys()
    assert all(
        np.allclose(actual[reviewer_id], expected[reviewer_id])
        for reviewer_id in expected
    )
