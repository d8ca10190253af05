"""End-to-end tests for the five pipeline stages, each reading the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import make_documents_df, edge_case_rows, read_sample_rows


def test_applies_each_stage_and_reuses_outputs_on_rerun(spark, sample_folder, tmp_path):
    chunks = corpus_pipeline.run(spark, sample_folder, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes
        == spark.read.parquet(f"{sample_folder}/documents.parquet").dtypes
        for stage_df in stage_dfs
    )
    filtered, deduplicated, masked, mixed = (
        {row.doc_id: row for row in stage_df.collect()} for stage_df in stage_dfs
    )

    labels = read_sample_rows(sample_folder, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality in labels
    ) > 0.98 * len(labels)
    texts_before, texts_after = (
        {row.text for row in rows.values()} for rows in (filtered, deduplicated)
    )
    assert len(texts_after) == len(deduplicated) < len(texts_before)
    assert masked.keys() == deduplicated.keys() and masked != deduplicated
    assert all(
        row.n_chars == len(row.text) and "@mail" not in row.text
        for row in masked.values()
    )
    assert (
        mixed.items() < masked.items()
        and {row.doc_id for row in chunks} == mixed.keys()
    )
    rerun_chunks = corpus_pipeline.run(spark, sample_folder, str(tmp_path)).collect()
    assert Counter(rerun_chunks) == Counter(chunks)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    null_columns = dict.fromkeys(
        ["lang", "source", "topic", "n_mentions"], F.lit(None).cast("string")
    )
    documents_df = make_documents_df(spark, rows).withColumns(
        null_columns | {"n_chars": F.lit(None).cast("long")}
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    chunks_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output")
    mixed_df = spark.read.parquet(f"{tmp_path}/output/mixing")
    assert (
        mixed_df.dtypes == documents_df.dtypes
        and chunks_df.where("piece = 0").count() == mixed_df.count()
    )
    assert spark.read.parquet(f"{tmp_path}/output/personal_data").count() == max(
        0, len(rows) - 2
    )
