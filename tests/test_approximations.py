"""Tests that approximate queries match the exact results within their error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.operators.profiling import estimate_top_terms
from reviewlens.operators.recommender import top_products
from reviewlens.plans.corpus import approx_corpus_sizes
from reviewlens.plans.embeddings_sql import ENCODED_SENTENCES
from reviewlens.plans.keywords_sql import PRODUCT_TERM_WEIGHTS
from reviewlens.plans.search import approx_search_sentences
from reviewlens.plans.shared_sql import CORPUS, tokens
from reviewlens.plans.streams_sql import TERM_STATISTICS
from tests.support import group_ranked_rows, run_sql, unit


@pytest.fixture(params=["odd_folder", "large_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_top_k_precision(rankings, get_exact_scores, item_col):
    """Validate each ranking's length, order and scores; return precision@10, allowing ties."""
    hits = []
    for key, ranked_rows in rankings.items():
        scores = get_exact_scores(key)
        sort_keys = [(-row.score, row[item_col]) for row in ranked_rows]
        assert sort_keys == sorted(set(sort_keys)) and len(sort_keys) == min(
            10, len(scores)
        )
        assert all(abs(row.score - scores[row[item_col]]) < 1e-6 for row in ranked_rows)
        cutoff_score = scores.nlargest(10).min()
        hits += [row.score >= cutoff_score - 1e-6 for row in ranked_rows]
    return np.mean(hits)


def test_corpus_sizes_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"""WITH {CORPUS}
            SELECT coalesce('category:' || category, 'all'), count(DISTINCT review_id),
                   count(DISTINCT reviewer_id), count(DISTINCT asin), count(DISTINCT token)
            FROM (SELECT *, unnest({tokens("text")} || [NULL]) AS token FROM corpus)
            GROUP BY ROLLUP (category)""",
    )
    estimated = approx_corpus_sizes(spark, folder).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


@pytest.mark.parametrize("k", [10, 200])
def test_sketch_smaller_than_vocabulary_meets_error_bound(spark, k):
    word = F.floor(F.pow(F.lit(50_000), F.rand(seed=1))).cast("string")
    documents_df = spark.range(100_000, numPartitions=4).select(
        F.array(word).alias("tokens")
    )
    counts = Counter(row.tokens[0] for row in documents_df.collect())
    empty_stop_words_df = spark.createDataFrame([], "word string")
    top_terms = estimate_top_terms(
        documents_df, empty_stop_words_df, k, error=0.005
    ).collect()
    assert len({row.term for row in top_terms}) == len(top_terms) == k
    assert all(abs(row.occurrences - counts[row.term]) <= 500 for row in top_terms)
    assert min(counts.pop(row.term) for row in top_terms) + 1000 >= max(counts.values())


def assert_neighbour_precision(neighbours_df, folder):
    weights = pd.DataFrame([row[:3] for row in run_sql(folder, PRODUCT_TERM_WEIGHTS)])
    profiles = weights.pivot(index=0, columns=1, values=2).fillna(0)
    similarities = pd.DataFrame(
        unit(profiles) @ unit(profiles).T, profiles.index, profiles.index
    )
    rankings = group_ranked_rows(neighbours_df.collect(), "asin")
    assert rankings.keys() == set(profiles.index)
    assert (
        compute_top_k_precision(
            rankings, lambda asin: similarities[asin].drop(asin), "neighbour"
        )
        >= 0.8
    )


@pytest.mark.parametrize("recall", [0.9, 0.0001])
def test_approximate_recommendations_are_complete_and_meet_target_recall(spark, recall):
    rng = np.random.default_rng(4)
    reviewer_factors = rng.uniform(-1, 1, (500, 10))
    product_factors = rng.uniform(-1, 1, (6000, 10))
    recommendations_df = top_products(
        spark.createDataFrame(
            enumerate(reviewer_factors.tolist()), ["reviewer_id", "factors"]
        ),
        spark.createDataFrame(enumerate(product_factors.tolist()), ["asin", "factors"]),
        recall=recall,
    )
    rankings = group_ranked_rows(recommendations_df.collect(), "reviewer_id")
    scores = pd.DataFrame(product_factors @ reviewer_factors.T)
    assert len(rankings) == len(reviewer_factors)
    assert (
        recall
        <= compute_top_k_precision(rankings, lambda reviewer: scores[reviewer], "asin")
        < 1
    )


def test_approximate_sentence_search_meets_precision_threshold(spark, folder):
    requests_sql = (
        "SELECT DISTINCT request_id AS question_id, question FROM search_requests"
    )
    query_rows, review_rows = (
        run_sql(
            folder,
            f"""WITH questions AS ({requests_sql}), {ENCODED_SENTENCES}
                FROM {cte_name} WHERE sentence_no = 0 AND known_runs > 0""",
        )
        for cte_name in ("asked", "offered")
    )
    query_vectors = {row.question_id: unit(row.vector) for row in query_rows}
    review_vectors = pd.DataFrame(
        unit([r.vector for r in review_rows]), [r.review_id for r in review_rows]
    )
    rankings = group_ranked_rows(
        approx_search_sentences(spark, folder).collect(), "request_id"
    )
    assert rankings.keys() == query_vectors.keys()
    assert (
        compute_top_k_precision(
            rankings, lambda key: review_vectors @ query_vectors[key], "review_id"
        )
        >= 0.9
    )


def test_corpus_sizes_are_zero_for_empty_input(spark, empty_folder):
    assert approx_corpus_sizes(spark, empty_folder).collect() == [("all", 0, 0, 0, 0)]
