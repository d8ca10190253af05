"""Per-task memory usage and token lookup when summing word vectors."""

import tracemalloc

import numpy as np

from reviewlens.functions.vectors import segment_sum
from reviewlens.operators.word_vectors import WordVectors


def test_segment_sum_does_not_materialize_all_vectors_at_once():
    rng = np.random.default_rng(0)
    matrix = rng.random((50, 100), np.float32)
    indices = rng.integers(50, size=(1000, 100))
    tracemalloc.start()
    try:
        sums = segment_sum(matrix, indices.ravel(), np.r_[0, np.full(1000, 100)])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert not sums[0].any() and np.array_equal(
        sums[1:], matrix[indices].sum(axis=1, dtype=float)
    )
    assert peak_bytes < 0.1 * matrix[indices].nbytes


def test_vectorize_looks_up_tokens_in_large_vocabulary(spark):
    table = spark.range(70_000).selectExpr(
        "string(id) AS token", "array(float(id)) AS vector"
    )
    texts = spark.createDataFrame(
        [(["1", "x", "69999"],), ([],)], "tokens array<string>"
    )
    assert [row.vector for row in WordVectors(table).vectorize(texts).collect()] == [
        [35000],
        [0],
    ]
