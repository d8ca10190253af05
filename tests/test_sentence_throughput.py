"""Sentence encoding throughput on large corpora: balanced partitions and low per-token overhead."""

import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.letter_runs import (
    extract_alphanumeric_tokens,
    with_ascii_gaps,
)
from reviewlens.functions.sentences import sentence_list
from reviewlens.functions.text import ASCII_WHITE_SPACE, strip_short_words
from reviewlens.plans.embeddings import collect_sentence_vectors, embed_sentences
from reviewlens.sources.tables import SCHEMAS, TableReader


@pytest.fixture
def uneven_folder(spark, tmp_path):
    """Write synthetic reviews with skewed file sizes: one small file per core and one large file."""
    cores = spark.sparkContext.defaultParallelism
    ids = spark.range(0, cores, 1, cores).union(spark.range(cores, 2000, 1, 1))
    reviews = ids.selectExpr(
        "id AS review_id", "'Tent.' AS summary", "'Dry tent' AS review_text"
    )
    reviews.write.parquet(str(tmp_path / "reviews.parquet"))
    tokens = spark.createDataFrame([("tent", [1.0, 2.0])], SCHEMAS["encoder_tokens"])
    tokens.write.parquet(str(tmp_path / "encoder_tokens.parquet"))
    return str(tmp_path)


def assert_balanced_partitions(df, expected_count):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == expected_count
    assert len(sizes) % df.sparkSession.sparkContext.defaultParallelism == 0
    assert max(sizes) < 1.05 * min(sizes)


def test_embed_sentences_balances_skewed_input(spark, uneven_folder):
    assert_balanced_partitions(embed_sentences(spark, uneven_folder), 4000)


def test_collect_sentence_vectors_balances_skewed_input(spark, uneven_folder):
    assert_balanced_partitions(collect_sentence_vectors(spark, uneven_folder), 2000)


def test_read_balanced_skips_shuffle_with_many_partitions(
    spark, uneven_folder, configure, capsys
):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    TableReader(spark, uneven_folder).read_balanced("reviews").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_tokenization_and_pooling_run_in_one_arrow_pass(spark, uneven_folder, capsys):
    encoded = embed_sentences(spark, uneven_folder)
    encoded.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") MapInArrow") == 1 and "bags#" not in plan
    assert not encoded.schema["vector"].dataType.containsNull


def test_alphanumeric_tokens_match_regex_for_all_unicode_characters(spark):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF]
    texts = ["a".join(characters[i : i + 128]) for i in range(0, len(characters), 128)]
    regex_tokens = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), 0)
    df = spark.createDataFrame(zip(texts), "text string")
    normalized, expected = (
        df.select(with_ascii_gaps(F.col("text")), regex_tokens).toArrow().columns
    )
    assert (
        extract_alphanumeric_tokens(normalized.combine_chunks(), 512).to_pylist()
        == expected.to_pylist()
    )


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_alphanumeric_tokens_respect_row_boundaries_and_token_limit(kind):
    texts = pa.array(["skipped", "a_b c d", "", None, "?!", " Año", "7."], kind)[1:]
    assert extract_alphanumeric_tokens(texts, 3).to_pylist() == [
        ["a", "b", "c"],
        [],
        [],
        [],
        ["Año"],
        ["7"],
    ]
    assert extract_alphanumeric_tokens(texts[1:3], 3).to_pylist() == [[], []]
    assert not len(extract_alphanumeric_tokens(texts[:0], 3))


def test_cleaning_and_splitting_match_regex_on_short_and_long_texts(spark):
    # Synthetic input: every short combination of character classes, plus very long repetitions.
    texts = [
        "".join(chars)
        for size in range(7)
        for chars in product("a.! \n😀", repeat=size)
    ]
    texts += [
        segment * 100_000
        for segment in ("tent ", "a ", "a.", ". ", "a", ".", " ", "😀")
    ]
    df = spark.createDataFrame(zip(texts), "text string")
    text_col = F.col("text")
    actual = df.select(strip_short_words(text_col), sentence_list(text_col)).collect()
    for raw, (cleaned, sentences) in zip(texts, actual, strict=True):
        assert cleaned == re.sub(r"(?a)\b\w\w?\b", "", raw)
        segments = (
            segment.strip(ASCII_WHITE_SPACE)
            for segment in re.split(r"(?a)(?<=[.!?])\s", raw)
        )
        assert sentences == [segment for segment in segments if segment]
