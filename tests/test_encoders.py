"""Tests for user-supplied sentence encoders."""

import numpy as np
import pytest

from reviewlens.operators import sentences
from reviewlens.operators.encoders import ModelEncoder, TokenTableEncoder, onnx_encoder
from reviewlens.plans.embeddings import embed_sentences
from reviewlens.plans.embeddings_sql import SENTENCES
from reviewlens.plans.search import search_sentences
from tests import odd_tables, tiny_network
from tests.support import assert_same_rows, run_sql


def test_custom_batch_model_encodes_corpus(spark, odd_folder):
    def encode_batch(texts):
        return np.array([[len(text), text.count("a")] for text in texts], float)

    encoded_df = embed_sentences(
        spark, odd_folder, ModelEncoder(lambda: encode_batch, batch_size=7)
    )
    expected = [
        (row.review_id, row.sentence_no, encode_batch([row.sentence])[0].tolist())
        for row in run_sql(odd_folder, SENTENCES)
    ]
    assert_same_rows(encoded_df.collect(), expected)


def test_onnx_encoder_excludes_padding_from_mean_pooling(spark, tmp_path):
    vectors = np.array([[9, 9], [1, 0], [0, 1], [0, 0]])
    model_files = tiny_network.write(tmp_path, ["[PAD]", "jazz", "Jazz", "."], vectors)
    encoder = onnx_encoder(spark, *model_files, window=4)
    rows = [(1, "jazz. Jazz"), (2, "jazz jazz jazz Jazz Jazz"), (3, " ")]
    texts_df = spark.createDataFrame(rows, "id int, text string").coalesce(1)

    expected_per_sentence = {1: [[0.5, 0], [0, 1]], 2: [[0.75, 0.25]], 3: []}
    assert (
        dict(sentences.encode_sentence_lists(texts_df, encoder).collect())
        == expected_per_sentence
    )
    expected_pooled = {1: [0.25, 0.5], 2: [0.75, 0.25], 3: [0, 0]}
    assert (
        dict(sentences.pool_sentence_vectors(texts_df, encoder, "mean").collect())
        == expected_pooled
    )


def test_sentence_search_supports_onnx_encoder(spark, odd_folder, tmp_path):
    tokens = ["[PAD]", *odd_tables.VOCABULARY]
    vectors = np.random.default_rng(0).normal(size=(len(tokens), 128))
    encoder = onnx_encoder(spark, *tiny_network.write(tmp_path, tokens, vectors))
    hits_df = search_sentences(spark, odd_folder, encoder=encoder)
    top_hit = hits_df.where("question_id = 0 AND rank = 1").first()
    assert (top_hit.text, top_hit.score) == ("jazz piano", 1.0)


def test_text_longer_than_one_batch_is_not_truncated(spark):
    tokens_df = spark.createDataFrame(
        [("tent", [1.0, 0.0]), ("end", [0.0, 1.0])], ["token", "vector"]
    )
    rows = [(1, "end"), (2, "tent tent. " * 59_999 + "end"), (3, "tent")]
    texts_df = spark.createDataFrame(rows, "id int, text string").coalesce(1)
    pooled_df = sentences.pool_sentence_vectors(
        texts_df, TokenTableEncoder(tokens_df), "mean"
    )
    expected = [(1, [0.0, 1.0]), (2, [59_999 / 60_000, 1 / 60_000]), (3, [1.0, 0.0])]
    assert_same_rows(pooled_df.collect(), expected)


def test_unknown_pooling_strategy_raises(spark):
    with pytest.raises(ValueError, match="pooling"):
        sentences.pool_sentence_vectors(
            spark.createDataFrame([], "text string"), ModelEncoder(list), "last"
        )
