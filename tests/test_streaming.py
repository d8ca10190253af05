"""Streaming results match batch results regardless of arrival order or restarts."""

import math
import random
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from reviewlens.operators.recommender import Recommender
from reviewlens.plans import streams, streams_sql
from reviewlens.plans.shared_sql import VALID_RATINGS
from reviewlens.streaming.ingest import DumpIngestJob
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_factors,
    run_sql,
    query_ratings,
)


def run_with_simulated_crash(spark, query, source_table, tmp_path):
    """Stream a table in two random halves, deleting the commit log in between to force a replay."""
    tables = odd_tables.build()
    rows = tables.pop(source_table)
    random.Random(0).shuffle(rows)
    folder = odd_tables.write(tmp_path / "tables", tables)
    source_dir = tmp_path / "tables" / f"{source_table}.parquet"
    output_dir = tmp_path / "job"

    odd_tables.write_file(source_dir / "first.parquet", source_table, rows[::2])
    query(spark, folder, str(output_dir))
    for commit in (output_dir / "progress" / "commits").iterdir():
        commit.unlink()
    odd_tables.write_file(source_dir / "second.parquet", source_table, rows[1::2])
    return query(spark, folder, str(output_dir))


@pytest.mark.parametrize(
    "query, streamed, sql",
    [
        (streams.stream_latest_ratings, "rating_lines", streams_sql.LATEST_RATINGS),
        (streams.stream_term_stats, "reviews", streams_sql.TERM_STATISTICS),
        (streams.stream_standing_questions, "reviews", streams_sql.STANDING_QUERY_HITS),
        (streams.stream_answer_requests, "search_requests", streams_sql.REQUEST_HITS),
    ],
    ids=["ratings", "terms", "standing questions", "requests"],
)
def test_rows_are_processed_exactly_once(
    spark, odd_folder, tmp_path, query, streamed, sql
):
    assert_matches_sql(
        run_with_simulated_crash(spark, query, streamed, tmp_path), odd_folder, sql
    )


def test_records_and_malformed_lines_are_stored_exactly_once(
    spark, odd_folder, tmp_path
):
    result = run_with_simulated_crash(
        spark, streams.stream_ingest_dump, "dump_lines", tmp_path
    )
    assert_matches_sql(result, odd_folder, streams_sql.INGESTED_RECORDS)
    quarantined = DumpIngestJob(spark, str(tmp_path / "job")).quarantine().collect()
    assert sorted(row.line for row in quarantined) == sorted(
        odd_tables.MALFORMED_DUMP_LINES
    )


def test_monthly_rmse_matches_saved_model(spark, odd_folder, tmp_path):
    result = run_with_simulated_crash(
        spark, streams.stream_rmse_by_month, "rating_lines", tmp_path
    )
    model = Recommender.load(spark, str(tmp_path / "job" / "watched" / "model"))
    reviewers = collect_factors(model.reviewers)
    products = collect_factors(model.products)
    mean = np.mean([row.overall for row in query_ratings(odd_folder)])

    by_month = defaultdict(list)
    for row in run_sql(odd_folder, f"WITH {VALID_RATINGS} FROM valid_ratings"):
        has_valid_time = 0 <= row.unix_time < 253_402_300_800
        month = (
            f"{datetime.fromtimestamp(row.unix_time, UTC):%Y-%m}"
            if has_valid_time
            else "unknown"
        )
        by_month[month].append(row)

    def root_mean_square(errors):
        return math.sqrt(np.mean(np.square(errors))) if errors else None

    expected = []
    for month, rows in by_month.items():
        scored = [
            row for row in rows if row.reviewer_id in reviewers and row.asin in products
        ]
        errors = [
            row.rating - reviewers[row.reviewer_id] @ products[row.asin]
            for row in scored
        ]
        baseline = root_mean_square([row.rating - mean for row in scored])
        expected.append(
            (month, len(rows), len(scored), baseline, root_mean_square(errors))
        )
    assert_same_rows(result.collect(), expected)
