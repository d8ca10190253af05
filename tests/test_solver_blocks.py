"""Factor exchange between ALS solver blocks, and shuffle file cleanup."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from reviewlens.functions.batches import from_parcel
from reviewlens.operators import least_squares
from reviewlens.operators.least_squares import AlternatingSolver
from tests.support import (
    assert_same_rows,
    compute_reference_als_history,
    collect_factors,
)


def get_shuffle_ids_on_disk(spark):
    rdd = spark.sparkContext.parallelize([0], 1)
    folders = rdd.map(lambda _: os.environ["SPARK_LOCAL_DIRS"]).first().split(",")
    files = (
        file for folder in folders for file in Path(folder).glob("*/shuffle_*.data")
    )
    return {file.name.split("_")[1] for file in files}


def make_initial_factors(spark, num_products):
    return spark.range(num_products).selectExpr(
        "id AS asin", "array(1d, sin(id)) AS factors"
    )


def test_shuffle_files_of_completed_iterations_are_deleted(spark):
    ratings = spark.range(300).selectExpr(
        "id % 31 AS reviewer_id", "id % 7 AS asin", "3d overall"
    )
    before = get_shuffle_ids_on_disk(spark)
    AlternatingSolver(ratings, 2, 0.005).run(
        make_initial_factors(spark, 7), range(1, 15)
    )
    # Spark may still be deleting shuffle files from the last iterations.
    assert len(get_shuffle_ids_on_disk(spark) - before) < 8


def test_solver_matches_reference_when_factors_span_multiple_batches(spark):
    ratings = spark.range(80_000).selectExpr(
        "xxhash64(id DIV 2) AS reviewer_id",
        "id % 2 * (id % 7) AS asin",
        "1d + id % 5 AS overall",
    )
    solver = AlternatingSolver(ratings, 2, 0.005)
    initial_factors = make_initial_factors(spark, 7)
    history = solver.run(initial_factors, range(1, 3)).history.select(
        "iteration", "train_rmse", "objective"
    )
    expected = compute_reference_als_history(
        ratings.collect(), collect_factors(initial_factors), 2
    )
    assert_same_rows(history.collect(), expected)
    assert (
        solver._reviewers.layout.count() < 100 and solver._products.layout.count() < 100
    )


@pytest.mark.usefixtures("low_limits")
def test_hot_key_is_split_across_blocks(spark):
    ratings = spark.range(3000).selectExpr(
        "id % 900 AS reviewer_id",
        "if(id % 3 = 0, 0, id % 400) AS asin",
        "3d AS overall",
    )
    solver = AlternatingSolver(ratings, rank=1, regularisation=0.1)
    for side in (solver._reviewers, solver._products):
        block_sizes = Counter()
        layout = side.layout.toArrow()
        for block_id, batch in zip(
            layout["home"].to_pylist(), map(from_parcel, layout["parcel"])
        ):
            if "overall" in batch.column_names:
                block_sizes[block_id] += len(batch)
            elif "places" in batch.column_names:
                block_sizes[block_id] += len(batch["places"].flatten())
        assert 0 < max(block_sizes.values()) < 300


def test_missing_product_factors_do_not_misalign_remaining_factors(spark):
    ratings = spark.range(40).selectExpr(
        "id AS reviewer_id", "id AS asin", "2d AS overall"
    )
    products = spark.range(1, 60, 3).selectExpr(
        "id AS asin", "array(double(id)) AS factors"
    )
    reviewer_factors = collect_factors(
        AlternatingSolver(ratings, 1, 0.5).place_reviewers(products)
    )
    assert reviewer_factors.keys() == set(range(1, 40, 3))
    assert all(
        np.allclose(actual, 2 * n / (n * n + 0.5))
        for n, actual in reviewer_factors.items()
    )


def test_factors_sent_per_block_respect_task_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "_MAIL_BYTES", 1600, raising=False)
    ratings = spark.range(600).selectExpr(
        "id reviewer_id", "id % 300 asin", "1d + id % 7 overall"
    )
    solver = AlternatingSolver(ratings, 2, 0.005)
    initial_factors = make_initial_factors(spark, 300)
    layout = solver._products.layout.where(f"role = {least_squares._SENDER}").toArrow()
    factor_counts = [
        sum(from_parcel(payload)["n"].to_pylist()) for payload in layout["parcel"]
    ]
    assert sum(factor_counts) == 600 and max(factor_counts) * 2 * 8 < 1.5 * 1600
    history = solver.run(initial_factors, range(1, 3)).history.select(
        "iteration", "train_rmse", "objective"
    )
    expected = compute_reference_als_history(
        ratings.collect(), collect_factors(initial_factors), 2
    )
    assert_same_rows(history.collect(), expected)


def test_block_count_rounds_up_to_multiple_of_cores_for_large_input(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        least_squares._choose_block_count(spark, (cores + 1) * 2_000_000, rank=1)
        == 2 * cores
    )
    assert least_squares._choose_block_count(spark, 100, rank=1) == 2
