"""End-to-end tests of the CLI commands, chained as a user would run them."""

import gzip
import subprocess
import sys
from pathlib import Path

import pytest

import reviewlens
from reviewlens.cli import main
from reviewlens.plans.corpus_sql import REVIEW_AUDIT
from tests import odd_tables
from tests.support import assert_matches_sql

FAST_TRAINING_ARGS = ["--rank", "2", "--iterations", "2"]


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("converted")
    (base_dir / "dumps").mkdir()
    for row in odd_tables.build()["dump_lines"]:
        with gzip.open(
            base_dir / "dumps" / row["file_name"], "at", encoding="utf-8"
        ) as dump:
            print(row["line"], file=dump)
    main(["convert", str(base_dir / "dumps"), str(base_dir / "out")])
    return str(base_dir / "out" / "reviews")


@pytest.fixture(scope="module")
def trained(converted, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("trained"))
    main(["train", converted, output, "--sweep", "1", "2", *FAST_TRAINING_ARGS])
    return output


@pytest.mark.parametrize("method", ["TFIDF", "WORD2VEC", "BERT"])
def test_each_search_method_writes_recommendations(
    spark, converted, odd_folder, tmp_path, method
):
    output = str(tmp_path / "run")
    encoder_path = f"{odd_folder}/encoder_tokens.parquet"
    query = "Top Marks Lovely jazz"
    main(
        [
            "search",
            converted,
            query,
            output,
            method,
            "--encoder-tokens",
            encoder_path,
            *FAST_TRAINING_ARGS,
        ]
    )
    top_hit = spark.read.json(f"{output}/hits").where("rank = 1").first()
    assert (top_hit.text, top_hit.score) == (query, 1.0)
    recommendations = spark.read.parquet(f"{output}/recommendations").collect()
    assert [row.reviewer_id for row in recommendations] == [top_hit.reviewer_id] * 10


def test_training_resumes_only_from_model_of_same_rank(
    converted, trained, tmp_path, capsys
):
    main(
        [
            "continue",
            converted,
            f"{trained}/model",
            f"{tmp_path}/more",
            *FAST_TRAINING_ARGS,
        ]
    )
    assert (
        "objective" in capsys.readouterr().out
        and (tmp_path / "more" / "final").exists()
    )
    with pytest.raises(ValueError, match="not of rank 10"):
        main(["continue", converted, f"{trained}/model", f"{tmp_path}/wider"])


def test_named_queries_are_listed_and_run(spark, odd_folder, tmp_path, capsys):
    main(["list"])
    assert "audit_reviews: Per category" in capsys.readouterr().out
    main(["run", "audit_reviews", odd_folder, "--save", str(tmp_path / "audit")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "audit")), odd_folder, REVIEW_AUDIT
    )
    with pytest.raises(SystemExit, match="takes no output"):
        main(["run", "audit_reviews", odd_folder, "--output", str(tmp_path / "unused")])


def test_failed_run_returns_nonzero_exit_code(tmp_path):
    command = [
        sys.executable,
        "-m",
        "reviewlens",
        "train",
        tmp_path / "absent",
        tmp_path / "run",
    ]
    root = Path(reviewlens.__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=120
    )
    assert result.returncode == 1 and "PATH_NOT_FOUND" in result.stderr
