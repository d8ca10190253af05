"""Recommender training, persistence and serving, checked against brute-force factor scoring."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from reviewlens.operators.dictionaries import IdDictionaries
from reviewlens.operators.recommender import (
    AlsSettings,
    Recommender,
    recommend_per_group,
)
from reviewlens.plans import recommend, search, search_sql
from reviewlens.plans.inputs import read_review_ratings
from tests.support import (
    assert_top_unseen_products,
    assert_scores_near_ratings,
    assert_same_rows,
    collect_factors,
    group_ranked_rows,
    run_sql,
    query_ratings,
    unit,
)

RATING_COLUMNS = ["reviewer_id", "asin", "overall"]


@pytest.fixture(scope="module")
def model(spark, odd_folder):
    """Fit a model on the edge-case tables. The seed is fixed, so every query fits the same one."""
    return Recommender.fit(read_review_ratings(spark, odd_folder))


@pytest.fixture(scope="module")
def factors(model):
    return collect_factors(model.reviewers), collect_factors(model.products)


def query_top_hits(data_dir, method, sql):
    predicate = f"rank = 1 AND search_method = '{method}'"
    return run_sql(data_dir, f"FROM ({sql}) NATURAL JOIN questions WHERE {predicate}")


def test_large_data_plan_fits_same_model(spark, odd_folder, factors, low_limits):
    model = Recommender.fit(read_review_ratings(spark, odd_folder))
    assert_top_unseen_products(model.recommend().collect(), *factors)


@pytest.mark.parametrize("stars", [1.5e12, 1e31, -1e300])
def test_training_handles_extreme_finite_ratings(spark, stars):
    rows = [(f"u{u}", f"p{p}", 1.0 + u * p % 5) for u in range(6) for p in range(u + 1)]
    ratings_df = spark.createDataFrame([*rows, ("u3", "p0", stars)], RATING_COLUMNS)
    recs = Recommender.fit(ratings_df, AlsSettings(iterations=4)).recommend().collect()
    assert len(recs) == 36 and np.isfinite([row.score for row in recs]).all()


@pytest.mark.parametrize("stars", [float("inf"), float("nan")])
def test_non_finite_rating_raises(spark, stars):
    with pytest.raises(ValueError, match="cannot be factorized"):
        Recommender.fit(
            spark.createDataFrame([("u", "p", 5.0), ("u", "q", stars)], RATING_COLUMNS)
        )


def test_id_indexes_match_mllib_string_indexer(spark, sample_folder):
    ratings_df = read_review_ratings(spark, sample_folder)
    indexer = StringIndexer(
        inputCols=["reviewer_id", "asin"], outputCols=["user", "item"]
    )
    indexed_df = IdDictionaries.fit(ratings_df).encode(
        indexer.fit(ratings_df).transform(ratings_df)
    )
    assert (
        indexed_df.where("user = reviewer_index AND item = asin_index").count()
        == ratings_df.count()
    )


def test_recommend_all_users_returns_top_products_with_factors(
    spark, odd_folder, factors
):
    recs = recommend.recommend_all_users(spark, odd_folder).collect()
    assert_top_unseen_products(recs, *factors)
    for row in recs:
        assert row.score == pytest.approx(
            np.dot(row.reviewer_factors, row.product_factors)
        )


def test_recommendation_scores_are_close_to_known_ratings(spark, sample_folder):
    recs = recommend.recommend_all_users(spark, sample_folder).collect()
    assert_scores_near_ratings(recs, (row[2:5] for row in query_ratings(sample_folder)))


def test_recommend_unseen_excludes_reviewed_products(spark, odd_folder, factors):
    seen = run_sql(odd_folder, "SELECT reviewer_id, asin FROM reviews")
    assert_top_unseen_products(
        recommend.recommend_unseen(spark, odd_folder).collect(), *factors, seen
    )


def test_exposure_counts_recommendations_per_product(spark, odd_folder, factors):
    reviewers, products = factors
    scores = {asin: [] for asin in products}
    for reviewer_vector in reviewers.values():
        for asin in sorted(
            products, key=lambda asin: (-reviewer_vector @ products[asin], asin)
        )[:10]:
            scores[asin].append(reviewer_vector @ products[asin])
    rating_counts = Counter(row.asin for row in query_ratings(odd_folder))
    expected = [
        (
            asin,
            rating_counts[asin],
            len(product_scores),
            np.mean(product_scores) if product_scores else None,
        )
        for asin, product_scores in scores.items()
    ]
    assert_same_rows(
        recommend.recommendation_exposure(spark, odd_folder).collect(), expected
    )


def test_similar_products_are_ranked_by_cosine_similarity(spark, odd_folder):
    rows = recommend.similar_products_by_factors(spark, odd_folder).collect()
    assert {r.asin: r.n_ratings for r in rows} == Counter(
        r.asin for r in query_ratings(odd_folder)
    )
    unit_vectors = {row.asin: unit(row.factors) for row in rows if any(row.factors)}
    for row in rows:
        candidates = (
            unit_vectors.keys() - {row.asin} if row.asin in unit_vectors else ()
        )
        similarities = {
            other: unit_vectors[row.asin] @ unit_vectors[other] for other in candidates
        }
        assert row.scores == pytest.approx(sorted(similarities.values())[::-1][:10])
        assert row.scores == pytest.approx(
            [similarities[other] for other in row.neighbours]
        )


def test_category_recommendations_use_only_in_category_products_and_reviewers(
    spark, odd_folder, tmp_path
):
    ratings = query_ratings(odd_folder)
    products_by_category = defaultdict(set)
    for row in ratings:
        products_by_category[row.category].add(row.asin)
    recs_df = recommend.recommend_in_category(
        spark, odd_folder, str(tmp_path / "lists")
    )
    grouped_recs = group_ranked_rows(recs_df.collect(), "category", "reviewer_id")
    assert grouped_recs.keys() == {(row.category, row.reviewer_id) for row in ratings}
    for (category, _), recs in grouped_recs.items():
        assert len({row.asin for row in recs} & products_by_category[category]) == len(
            recs
        )
        assert len(recs) == min(10, len(products_by_category[category]))
    assert len(list(tmp_path.glob("lists/category=*"))) == len(products_by_category)

    ratings_df = read_review_ratings(spark, odd_folder, "category")
    category_model = Recommender.fit(
        ratings_df.where(ratings_df.category == max(products_by_category))
    )
    recs = [
        row
        for (category, _), rows in grouped_recs.items()
        if category == max(products_by_category)
        for row in rows
    ]
    assert_top_unseen_products(
        recs,
        collect_factors(category_model.reviewers),
        collect_factors(category_model.products),
    )


def test_ratings_in_one_group_do_not_affect_other_groups(spark):
    def recommend_for_first_group(second_group_rating: float) -> list:
        base_ratings = [
            (f"u{u}", f"p{p}", 1.0 + u * p % 5) for u in range(5) for p in range(4)
        ]
        rows = [("first", *row) for row in base_ratings]
        rows += [("second", *row[:2], second_group_rating) for row in base_ratings]
        ratings_df = spark.createDataFrame(
            rows, ["shelf", "reviewer_id", "asin", "overall"]
        )
        recs_df = recommend_per_group(ratings_df, "shelf", AlsSettings(iterations=3))
        return recs_df.where("shelf = 'first'").collect()

    assert_same_rows(recommend_for_first_group(1.0), recommend_for_first_group(2e6))


def test_personalized_search_reranks_hits_by_predicted_rating(
    spark, odd_folder, factors
):
    reviewers, products = factors
    hits = search.personalize_search(spark, odd_folder).collect()
    assert_same_rows(
        [(row.question_id, row.search_rank, row.review_id, row.asin) for row in hits],
        [row[:4] for row in run_sql(odd_folder, search_sql.KEYWORD_HITS)],
    )
    for row in hits:
        if row.asker_id in reviewers and row.asin in products:
            assert row.prediction == pytest.approx(
                reviewers[row.asker_id] @ products[row.asin]
            )
        else:
            assert row.prediction is None
    for question_hits in group_ranked_rows(hits, "question_id").values():
        sort_keys = [
            (r.prediction is None, -(r.prediction or 0), r.search_rank)
            for r in question_hits
        ]
        assert sort_keys == sorted(sort_keys)


def test_recommends_for_author_of_saved_top_hit(spark, odd_folder, factors, tmp_path):
    reviewers, products = factors
    output = str(tmp_path / "run")
    recs = search.search_then_recommend(spark, odd_folder, output).collect()
    grouped_recs = group_ranked_rows(recs, "question_id")
    top_hits = {
        hit.question_id: hit
        for hit in spark.read.json(f"{output}/hits").collect()[::-1]
    }
    assert grouped_recs.keys() == {
        key for key, hit in top_hits.items() if hit.reviewer_id in reviewers
    }
    for question_id, question_recs in grouped_recs.items():
        top_hit = top_hits[question_id]
        assert top_hit["rank"] == 1 and {
            row.top_review_id for row in question_recs
        } == {top_hit.review_id}
        assert_top_unseen_products(
            question_recs,
            {top_hit.reviewer_id: reviewers[top_hit.reviewer_id]},
            products,
        )

    assert {row.search_method for row in recs} == {"TFIDF", "WORD2VEC", "BERT"}
    for method, sql in (
        ("TFIDF", search_sql.KEYWORD_HITS),
        ("BERT", search_sql.SENTENCE_HITS),
    ):
        for hit in query_top_hits(odd_folder, method, sql):
            assert top_hits[hit.question_id].review_id == hit.review_id
    skipped = spark.read.parquet(f"{output}/unknown_methods").collect()
    assert {row.search_method for row in skipped} == {"tfidf", None}


def test_compat_search_selects_top_hits_by_legacy_ranking(spark, odd_folder, factors):
    recs = (
        search.search_then_recommend_compat(spark, odd_folder)
        .where("rank = 1")
        .collect()
    )
    for method, sql in (
        ("TFIDF", search_sql.COMPAT_KEYWORD_HITS),
        ("BERT", search_sql.COMPAT_SENTENCE_HITS),
    ):
        top_hits = [
            hit
            for hit in query_top_hits(odd_folder, method, sql)
            if hit.reviewer_id in factors[0]
        ]
        expected = {
            (hit.question_id, method, hit.review_id, hit.reviewer_id)
            for hit in top_hits
        }
        assert (
            expected
            and {row[:4] for row in recs if row.search_method == method} == expected
        )


@pytest.mark.parametrize(
    "lost", ["model.json", "factors/*.parquet", "dictionaries/*.parquet"]
)
def test_loading_incomplete_model_raises(spark, model, tmp_path, lost):
    model.save(str(tmp_path / "model"))
    assert Recommender.load(spark, str(tmp_path / "model")).settings == model.settings
    max((tmp_path / "model").glob(lost), key=lambda path: path.stat().st_size).unlink()
    with pytest.raises(FileNotFoundError, match="not a complete model"):
        Recommender.load(spark, str(tmp_path / "model"))


@pytest.mark.parametrize("setting", ["rank", "iterations", "regularisation"])
def test_settings_must_be_positive(setting):
    with pytest.raises(ValueError):
        AlsSettings(**{setting: 0})
