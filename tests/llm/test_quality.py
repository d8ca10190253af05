"""Tests for the quality classifier and rules against held-out labels and reference SQL."""

import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm.additive_model import AdditiveModel, BoostingConfig
from reviewlens.llm.quality_classifier import QualityClassifier, is_held_out
from reviewlens.llm.quality_rules import apply_quality_rules
from reviewlens.llm.queries import score_document_quality, classify_document_quality
from reviewlens.llm.queries_sql import BASE_QUALITY_COUNTS
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def held_out_labels(folder):
    labels = read_sample_rows(folder, "labels", "doc_id", "quality")
    return {
        doc_id: label
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }


def assert_counts_match_sql(result_df, documents_df):
    with duckdb.connect() as conn:
        conn.register("documents", documents_df.select("doc_id", "text").toArrow())
        expected = conn.execute(BASE_QUALITY_COUNTS)
        column_names = [column[0] for column in expected.description]
        assert_same_rows(result_df.select(*column_names).collect(), expected.fetchall())


def test_classifier_accuracy_on_held_out_labels(spark, large_folder):
    labels = held_out_labels(large_folder)
    predictions = [
        row
        for row in score_document_quality(spark, large_folder).collect()
        if row.doc_id in labels
    ]
    assert all(
        row.held_out and row.predicted == (row.score >= 0.3) for row in predictions
    )
    assert np.mean([row.predicted == labels[row.doc_id] for row in predictions]) > 0.99


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_folder, tmp_path
):
    documents_df, labels_df = (
        spark.read.parquet(f"{sample_folder}/{t}.parquet")
        for t in ("documents", "labels")
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df.drop("lang", "source").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        score_document_quality(spark, str(folder)).collect()
        for folder in (sample_folder, tmp_path)
    )
    assert sorted(before) == sorted(after)


def test_learning_xor_requires_pairwise_interaction():
    values = np.random.default_rng(0).normal(size=(3, 6000))
    labels = (values[0] > 0) != (values[2] > 0)
    train_features, test_features = (
        dict(zip("abc", half)) for half in np.split(values, 2, axis=1)
    )
    accuracies = []
    for pairs in (0, 1):
        model = AdditiveModel.fit(
            train_features, labels[:3000].astype(float), BoostingConfig(pairs=pairs)
        )
        accuracies.append(
            np.mean((model.probabilities(test_features) > 0.5) == labels[3000:])
        )
    assert ("a", "c") in model.tables and accuracies[0] < 0.6 and accuracies[1] > 0.95


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (5, 1), (5, 0), (7, 1), (6, None), (99, 1), (None, 0)]]
)
def test_classifier_handles_edge_cases_after_save_and_load(spark, tmp_path, labels):
    documents_df = make_documents_df(spark, edge_case_rows())
    fitted = QualityClassifier.fit(
        documents_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    fitted.save(spark, f"{tmp_path}/model.json")
    loaded = QualityClassifier.load(spark, f"{tmp_path}/model.json")
    assert loaded.model.to_json() == fitted.model.to_json()
    predictions = loaded.score(documents_df).collect()
    scores = {row.text: row.score for row in predictions}
    assert len(predictions) == len(edge_case_rows()) and scores[None] == scores[""]
    assert all(0 < score < 1 if labels else score == 0.5 for score in scores.values())
    assert fitted.score(make_documents_df(spark, [])).collect() == []


def test_rules_match_sql_and_held_out_labels(spark, large_folder):
    result_df = classify_document_quality(spark, large_folder)
    labels = held_out_labels(large_folder)
    assert_counts_match_sql(
        result_df, spark.read.parquet(f"{large_folder}/documents.parquet")
    )
    predictions = [row for row in result_df.collect() if row.doc_id in labels]
    assert not any(row.kept for row in predictions if row.base_failed)
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in predictions
                if not row.base_failed
            ]
        )
        > 0.99
    )


def test_rules_handle_edge_cases_and_empty_input(spark):
    half_repeated = " ".join(map(str, [*range(75), *range(25)]))
    rows = [
        (20, "a\n\n \n \na\na \na\r\n"),
        (21, "x x x x"),
        (22, half_repeated),
        (23, "<é|é> #"),
    ]
    rows += [
        (24, generate_text(5, 49)),
        (25, generate_text(5, 50)),
        (26, f"{half_repeated} 25"),
    ]
    documents_df = make_documents_df(spark, edge_case_rows() + rows)
    result_df = apply_quality_rules(documents_df, documents_df.limit(0))
    assert_counts_match_sql(result_df, documents_df)
    assert all(
        row.log_ratio == 0 and row.kept != row.base_failed
        for row in result_df.collect()
    )
    assert (
        apply_quality_rules(make_documents_df(spark, []), documents_df).collect() == []
    )


def test_log_ratio_is_independent_of_document_length(spark):
    clean_text = generate_text(0, 400)
    spam = generate_text(1, 400).upper().replace(" ", "!! ")
    rows = [(n, generate_text(n + 10, 400)) for n in range(30)]
    documents_df = make_documents_df(
        spark, rows + [(40, clean_text), (41, spam), (42, f"{spam} {spam} {spam}")]
    )
    actual = apply_quality_rules(
        documents_df, documents_df.where("doc_id < 30")
    ).collect()
    ratios = {row.doc_id: row.log_ratio for row in actual}
    assert ratios[40] > -0.25 > ratios[41] == pytest.approx(ratios[42], abs=0.02)
