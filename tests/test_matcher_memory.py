"""Per-task memory usage of the vector matchers."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reviewlens.functions import matchers
from reviewlens.functions.batches import matrix_to_lists


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def query_matcher(matcher, vectors):
    queries = pa.table({"vector": matrix_to_lists(vectors)})
    (matches,) = matcher.match(queries, matchers.get_initial_thresholds(queries))
    return matches


def make_unit_vectors(n_rows, dim):
    vectors = np.random.default_rng(n_rows).normal(size=(n_rows, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_farthest_matcher_does_not_materialize_all_pairs():
    vectors = make_unit_vectors(10_000, 4)
    queries = make_unit_vectors(64, 4)
    ids = np.arange(10_000)
    reviews = pa.table(
        {"review_id": ids, "overall": ids % 5.0, "vector": matrix_to_lists(vectors)}
    )
    matcher = matchers.FarthestCosineMatcher(reviews, k=3)
    matches, peak_bytes = measure_peak_memory(lambda: query_matcher(matcher, queries))
    scores = queries @ vectors.T
    farthest = np.argsort(scores[:, 4::5].round(6), kind="stable")[:, :3] * 5 + 4
    assert matches.items.tolist() == farthest.ravel().tolist()
    assert np.allclose(matches.scores, scores[matches.queries, matches.items])
    assert peak_bytes < 2 * scores.nbytes


def test_grouping_copies_item_vectors_only_once():
    vectors = make_unit_vectors(60_000, 50)
    items = pa.table(
        {"item": -np.arange(len(vectors)), "vector": matrix_to_lists(vectors)}
    )
    matcher, peak_bytes = measure_peak_memory(
        lambda: matchers.NearestNeighborMatcher(items, 3, "item", cosine=True)
    )
    nearest = np.argsort(-vectors[:20] @ vectors.T)[:, :3]
    assert (
        query_matcher(matcher, vectors[:20]).items.tolist() == nearest.ravel().tolist()
    )
    assert peak_bytes < 1.5 * vectors.nbytes


def test_groups_with_only_null_vectors_score_zero():
    items = pa.table(
        {"item": range(9002), "vector": [None] * 9000 + [[1.0, 0.0], [-1.0, 0.0]]}
    )
    matches = query_matcher(
        matchers.NearestNeighborMatcher(items, 3, "item", cosine=False),
        np.array([[2.0, 1.0]]),
    )
    assert matches.items.tolist() == [9000, 0, 1] and matches.scores.tolist() == [
        2,
        0,
        0,
    ]
