"""Atomic writes and idempotent incremental table updates."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reviewlens.jobs.refresh import ReviewStore, TermStatisticsStore
from reviewlens.plans import ingest, ingest_sql, keywords_sql, ratings, ratings_sql
from reviewlens.session import get_shuffle_partitions
from reviewlens.sources import files
from reviewlens.sources.increments import IncrementalTable
from reviewlens.sources.tables import SCHEMAS, TableReader
from reviewlens.workspace import materialize, get_shared_folder
from tests.odd_tables import MALFORMED_DUMP_LINES
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def test_failed_write_leaves_no_output_and_can_be_retried(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(Exception, match="lost"):
        files.publish_table(spark.range(9).where(F.raise_error("lost").isNull()), path)
    assert files.list_children(spark, str(tmp_path)) == []
    files.publish_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 9
    with pytest.raises(FileExistsError):
        files.publish_table(spark.range(1), path)


def test_claim_folder_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="something else"):
        files.claim_folder(spark, str(tmp_path), {"job": "any"})


@pytest.mark.parametrize("key", [(), ("name",)])
def test_increments_aggregate_across_compactions_and_apply_once_per_name(
    spark, tmp_path, key
):
    def sum_by_name(df):
        return df.groupBy("name").agg(F.sum("n").alias("n"))

    table = IncrementalTable(spark, str(tmp_path), sum_by_name, key, fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 4, 5, 6, 0):
        df = spark.createDataFrame(
            [("all", 10**batch_id), (f"only{batch_id}", 1)], ["name", "n"]
        )
        table.add(df, f"delivery-{batch_id}")
    assert dict(table.read().collect()) == {"all": 1_111_111} | {
        f"only{n}": 1 for n in range(7)
    }
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 3


def test_merge_review_dump_is_idempotent(spark, odd_folder, tmp_path):
    ingest.merge_review_dump(spark, odd_folder, str(tmp_path))
    rerun_df = ingest.merge_review_dump(spark, odd_folder, str(tmp_path))
    assert_matches_sql(rerun_df, odd_folder, ingest_sql.MERGED_REVIEWS)
    quarantined = ReviewStore(spark, str(tmp_path)).quarantine().collect()
    assert {row.reason for row in quarantined} == {"bad_line", "no_id"}
    assert sorted(r.line for r in quarantined if r.reason == "bad_line") == sorted(
        MALFORMED_DUMP_LINES
    )


@pytest.mark.parametrize("threshold", ["-1", "100b"])
def test_large_batch_is_merged_in_one_pass(
    spark, odd_folder, configure, capsys, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    merged = ingest.merge_review_dump(spark, odd_folder)
    merged.explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        1,
        0,
    )
    assert plan.count("Sort [") == 1
    assert_matches_sql(merged, odd_folder, ingest_sql.MERGED_REVIEWS)


def test_partition_count_scales_with_table_size(
    spark, odd_folder, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("reviewlens.sources.increments._TASK_BYTES", 1000)
    merged = ingest.merge_review_dump(spark, odd_folder)
    total_bytes = sum(
        sum(files.iter_file_sizes(spark, name)) for name in merged.inputFiles()
    )
    assert (
        merged.rdd.getNumPartitions()
        >= total_bytes / 1000
        > get_shuffle_partitions(spark)
    )
    assert_matches_sql(merged, odd_folder, ingest_sql.MERGED_REVIEWS)


def test_small_batch_shuffles_only_affected_reviews(spark, odd_folder, capsys):
    ingest.merge_review_dump(spark, odd_folder).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("BroadcastHashJoin"),
        plan.count("Exchange hashpartitioning"),
    ) == (2, 1)


def test_batch_is_parsed_once_and_pruned_to_stored_columns(
    spark, odd_folder, monkeypatch
):
    checkpointed = []

    def materialize_spy(df):
        checkpointed.append(set(df.columns))
        return materialize(df)

    monkeypatch.setattr("reviewlens.jobs.refresh.materialize", materialize_spy)
    stored_columns = ingest.merge_review_dump(spark, odd_folder).drop("outcome").columns
    assert checkpointed == [
        {"file_name", "line_no", "line", "is_record", *stored_columns}
    ]


@pytest.mark.usefixtures("either_plan")
def test_upsert_handles_nulls_duplicates_and_empty_batches_in_either_plan(
    spark, tmp_path
):
    def to_json(reviewer, time, text):
        fields = {
            "reviewerID": reviewer,
            "asin": "p",
            "unixReviewTime": time,
            "reviewText": text,
        }
        return json.dumps(fields)

    # All reviews and dump lines, including the malformed ones, are synthetic.
    initial_df = spark.createDataFrame(
        [
            (1, "alone", None, None),
            (2, "twice", 5, "lower id"),
            (3, "twice", 5, "higher id"),
            (4, "tied", 5, "loaded"),
            (5, "", None, "loaded"),
            (6, None, 9, "no id"),
        ],
        "review_id bigint, reviewer_id string, unix_review_time bigint, review_text string",
    )
    batch_a = [
        to_json("tied", 5, "first"),
        to_json("twice", None, "undated"),
        to_json(None, 9, ""),
        "{",
    ]
    batch_b = [
        to_json("tied", 5, None),
        to_json("", None, ""),
        to_json("new", 1, "fresh"),
        "",
    ]
    store = ReviewStore(spark, str(tmp_path))
    store.create(
        initial_df.selectExpr("*", "'p' AS asin", "3d AS overall", "'title' AS summary")
    )
    for name, lines in (("b", batch_b), ("a", batch_a), ("c", []), ("a", batch_a)):
        rows = [(name, line_no, line) for line_no, line in enumerate(lines, 1)]
        store.upsert(spark.createDataFrame(rows * 2, SCHEMAS["dump_lines"]))

    assert sorted(store.read().collect()) == [
        ("", "p", None, None, "", None, "updated"),
        ("alone", "p", 3.0, "title", None, None, "kept"),
        ("new", "p", None, None, "fresh", 1, "inserted"),
        ("tied", "p", None, None, None, 5, "updated"),
        ("twice", "p", 3.0, "title", "higher id", 5, "kept"),
    ]
    assert sorted(store.quarantine().collect()) == [
        ("a", 3, batch_a[2], "no_id"),
        ("a", 4, "{", "bad_line"),
        ("b", 4, "", "bad_line"),
    ]


def test_term_statistics_cover_file_split_across_batches(spark, odd_folder, tmp_path):
    tables = TableReader(spark, odd_folder)
    store = TermStatisticsStore(spark, str(tmp_path))
    store.create(tables.read("reviews"))
    for predicate in ("line_no % 3 = 0", "line_no % 3 > 0 OR line_no > 20"):
        changes = store.refresh(
            tables.read("dump_lines").where(predicate), tables.read("stop_words")
        )
    expected = run_sql(odd_folder, keywords_sql.VOCABULARY_CHANGES)
    assert_same_rows(
        changes.select("term", "occurrences", "new_idf").collect(),
        [(row.term, row.occurrences, row.new_idf) for row in expected],
    )


def test_extend_id_dictionaries_is_idempotent(spark, odd_folder, tmp_path):
    ratings.extend_id_dictionaries(spark, odd_folder, str(tmp_path))
    before = set(tmp_path.rglob("*"))
    rerun_df = ratings.extend_id_dictionaries(spark, odd_folder, str(tmp_path))
    assert_matches_sql(rerun_df, odd_folder, ratings_sql.EXTENDED_DICTIONARIES)
    assert set(tmp_path.rglob("*")) == before


def test_materialize_checkpoints_to_shared_folder(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    before = set(folder.glob("rdd-*/part-*"))
    checkpointed = materialize(spark.range(10, numPartitions=3))
    assert (
        len(set(folder.glob("rdd-*/part-*")) - before) == 3
        and checkpointed.count() == 10
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
