"""Sentence splitting and encoding. None of these operators triggers a shuffle.

Each operator replaces the `text` column and passes the other columns through.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.sentences import (
    PUNCTUATION_BOUNDARY,
    first_sentence,
    extract_sentence_with_offsets,
    split_into_segments,
    sentence_list,
    with_end_offsets,
)
from reviewlens.operators.encoders import SentenceEncoder

Pooling = Literal["first", "mean"]


def split(texts: DataFrame, boundary: str = PUNCTUATION_BOUNDARY) -> DataFrame:
    """Return one row per `sentence`, with its `sentence_no`, `begin_offset` and `end_offset`."""
    passthrough_cols = texts.drop("text").columns
    segmented = texts.withColumn("pieces", split_into_segments(F.col("text"), boundary))
    exploded = F.posexplode(with_end_offsets(F.col("pieces"))).alias(
        "sentence_no", "found"
    )
    sentence_cols = extract_sentence_with_offsets(
        F.col("found.piece"), F.col("found.end")
    )
    return segmented.select(*passthrough_cols, exploded).select(
        *passthrough_cols, "sentence_no", *sentence_cols
    )


def encode_sentence_lists(texts: DataFrame, encoder: SentenceEncoder) -> DataFrame:
    """Return one row per text, with the `vectors` of its sentences."""
    return encoder.encode(_split_into_sentences(texts, sentence_list))


def encode_sentence_rows(texts: DataFrame, encoder: SentenceEncoder) -> DataFrame:
    """Return one row per sentence, with `sentence_no`, `vector` and any other encoder outputs."""
    passthrough_cols = texts.drop("text").columns
    encoded = encode_sentence_lists(texts, encoder).withColumnRenamed(
        "vectors", "vector"
    )
    zipped = F.arrays_zip(*encoded.drop(*passthrough_cols).columns)
    exploded = F.posexplode(zipped).alias("sentence_no", "found")
    return encoded.select(*passthrough_cols, exploded).select(
        *passthrough_cols, "sentence_no", "found.*"
    )


def encode_passages(texts: DataFrame, encoder: SentenceEncoder) -> DataFrame:
    """Return one row per `sentence`, with its `sentence_no` and `vector`."""
    exploded = F.posexplode(sentence_list(F.col("text"))).alias(
        "sentence_no", "sentence"
    )
    passages = texts.select(*texts.drop("text").columns, exploded)
    return encoder.encode_mean(passages.withColumn("sentences", F.array("sentence")))


def pool_sentence_vectors(
    texts: DataFrame, encoder: SentenceEncoder, pooling: Pooling = "first"
) -> DataFrame:
    """Return one `vector` per text using first-sentence or mean pooling (zero for blank text)."""
    splitters = {"first": first_sentence, "mean": sentence_list}
    if pooling not in splitters:
        raise ValueError(
            f"the pooling must be one of {tuple(splitters)}, not {pooling!r}"
        )
    return encoder.encode_mean(_split_into_sentences(texts, splitters[pooling]))


def _split_into_sentences(
    texts: DataFrame, splitter: Callable[[Column], Column]
) -> DataFrame:
    return texts.withColumn("sentences", splitter(F.col("text"))).drop("text")
