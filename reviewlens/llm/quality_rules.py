"""Quality filtering based on count heuristics and n-gram similarity to trusted documents.

One multinomial over hashed n-grams is fitted to the trusted documents and one to the full corpus,
as in Xie et al., "Data Selection for Language Models via Importance Resampling", 2023. A fixed
threshold replaces the resampling step, so the result is deterministic.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.rows import broadcast_if_small, unwrap_rows, wrap_rows
from reviewlens.llm.text_statistics import compute_base_counts
from reviewlens.llm.texts import (
    HASH_MULTIPLIER,
    Spans,
    Texts,
    hash_ngrams,
    map_texts,
    rebatch_by_text_size,
    make_struct_array,
    reduce_segments,
)
from reviewlens.workspace import materialize_to_parquet

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Smoothing pseudocount, added to each bucket's trusted count and proportionally to its raw count.
# Without it, rare n-grams would be penalized just because the trusted sample is smaller.
_PRIOR_COUNT = 5.0


def apply_quality_rules(
    documents: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = -0.5,
    bucket_bits: int = 18,
) -> DataFrame:
    """Evaluate each `text`, using documents with a `doc_id` in `trusted` as the target distribution.

    Adds the counts from `text_statistics.compute_base_counts`, plus:

    - `base_failed`: fewer than `MIN_WORDS` words, or over `MAX_REPEATED_PERCENT` of them repeated;
    - `log_ratio`: the mean log ratio of target to raw probability across the text's word unigrams,
      word bigrams and byte trigrams, hashed into `2 ** bucket_bits` buckets;
    - `kept`: not `base_failed`, and `log_ratio` is at least `min_log_ratio`.

    Null text is treated as empty: its counts and log ratio are 0, and it fails. Duplicate rows are
    each counted and get the same result. Null ids are never trusted. Without trusted text, every
    log ratio is 0. Long texts are not truncated, empty input returns no rows, and existing columns
    with the same names are overwritten.
    """
    if not 1 <= bucket_bits <= 22:
        raise ValueError("bucket_bits must be between 1 and 22")
    log_ratios = _fit_log_ratios(documents, trusted, bucket_bits)
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: Texts) -> pa.StructArray:
        word_hashes = texts.hashes(words := texts.words())
        log_ratio_sums = np.zeros(len(texts))
        ngram_counts = np.zeros(len(texts))
        for buckets, counts in _hashed_ngrams(texts, words, word_hashes, bucket_bits):
            log_ratio_sums += reduce_segments(broadcast_ratios.value[buckets], counts)
            ngram_counts += counts
        return make_struct_array(
            **compute_base_counts(texts, words, word_hashes),
            log_ratio=log_ratio_sums / np.maximum(ngram_counts, 1),
        )

    schema = ", ".join(
        [*(f"{name} bigint" for name in _COUNT_COLUMNS), "log_ratio double"]
    )
    metrics = F.col("found")
    is_repetitive = (
        100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words
    )
    base_failed = (metrics.n_words < MIN_WORDS) | is_repetitive
    return unwrap_rows(
        wrap_rows(documents, found=map_texts(compute_metrics, schema, "text")),
        **{name: metrics[name] for name in _COUNT_COLUMNS},
        base_failed=base_failed,
        kept=~base_failed & (metrics.log_ratio >= min_log_ratio),
        log_ratio=metrics.log_ratio,
    )


def _fit_log_ratios(documents: DataFrame, trusted: DataFrame, bits: int) -> np.ndarray:
    """Compute the log ratio of trusted to full-corpus n-gram probability for each bucket."""
    trusted_ids = materialize_to_parquet(
        trusted.select("doc_id", F.lit(1).alias("trusted")).distinct()
    )
    flagged_docs = documents.select("doc_id", "text").join(
        broadcast_if_small(trusted_ids), "doc_id", "left"
    )
    partial_counts = flagged_docs.mapInArrow(
        partial(_count_ngrams_by_bucket, bits),
        "bucket bigint, raw bigint, target bigint",
    )
    bucket_counts = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in bucket_counts.columns
    )
    log_ratios = np.zeros(1 << bits)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios[buckets] = np.log(
        (target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT)
    )
    return log_ratios


def _count_ngrams_by_bucket(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts so that each partition shuffles at most one row per bucket."""
    bucket_counts = np.zeros(2 << bits, np.int64)
    for batch in rebatch_by_text_size(batches):
        texts = Texts.of(batch["text"])
        is_trusted = batch["trusted"].fill_null(0).to_numpy()
        words = texts.words()
        for buckets, counts in _hashed_ngrams(texts, words, texts.hashes(words), bits):
            np.add.at(bucket_counts, buckets + np.repeat(is_trusted << bits, counts), 1)
    other_counts, target_counts = bucket_counts.reshape(2, -1)
    nonzero = np.flatnonzero(other_counts + target_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": (other_counts + target_counts)[nonzero],
            "target": target_counts[nonzero],
        }
    )


def _hashed_ngrams(
    texts: Texts, words: Spans, word_hashes: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket indices and per-text n-gram counts for each n-gram type."""
    ngrams_by_type = (
        (word_hashes, words.counts),
        hash_ngrams(word_hashes, words.counts, 2),
        hash_ngrams(texts.data * HASH_MULTIPLIER, texts.lengths, 3),
    )
    return (
        ((hashes >> 64 - bits).view(np.int64), counts)
        for hashes, counts in ngrams_by_type
    )
