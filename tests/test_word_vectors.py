"""Property checks and brute-force comparisons for trained word vectors."""

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from reviewlens.operators.corpus import prepare_corpus, tokenize
from reviewlens.operators.ranking import CompatRanking
from reviewlens.operators.search import word_vector_search
from reviewlens.operators.word_vectors import WordVectors
from reviewlens.plans import embeddings, search
from reviewlens.plans.corpus_sql import LOWEST_RATED_REVIEWS
from reviewlens.plans.shared_sql import CORPUS, tokens
from reviewlens.sources.tables import TableReader
from tests.support import assert_same_rows, group_ranked_rows, run_sql, unit

TOKEN_OCCURRENCES = (
    f"WITH {CORPUS} SELECT category, unnest({tokens('text')}) AS token FROM corpus"
)
TOKEN_COUNTS = f"SELECT token, count(*) FROM ({TOKEN_OCCURRENCES}) GROUP BY token"
QUESTION_TOKENS = f"SELECT question_id, {tokens('question')} AS tokens FROM questions WHERE question NOT NULL"


def test_every_token_gets_a_vector(spark, odd_folder, tmp_path):
    vector_rows = embeddings.word2vec_fit(
        spark, odd_folder, str(tmp_path / "saved")
    ).collect()
    assert_same_rows(
        [row[:2] for row in vector_rows], run_sql(odd_folder, TOKEN_COUNTS)
    )
    vectors = np.array([row.vector for row in vector_rows])
    assert (
        vectors.shape[1] == 100
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )
    assert_same_rows(
        WordVectors.load(spark, str(tmp_path / "saved")).table.collect(), vector_rows
    )


def test_similar_words_are_nearest_neighbours_by_cosine_similarity(spark, odd_folder):
    vector_rows = embeddings.word2vec_fit(spark, odd_folder).collect()
    vectors = {row.token: unit(row.vector) for row in vector_rows}
    rankings = group_ranked_rows(
        embeddings.word2vec_similar_words(spark, odd_folder).collect(), "token"
    )
    question_tokens = {
        token for row in run_sql(odd_folder, QUESTION_TOKENS) for token in row.tokens
    }
    assert rankings.keys() == question_tokens & vectors.keys()
    for token, hits in rankings.items():
        cosines = {
            other: vectors[token] @ v for other, v in vectors.items() if other != token
        }
        assert np.allclose(
            [row.score for row in hits], sorted(cosines.values())[::-1][:10]
        )
        assert np.allclose(
            [row.score for row in hits], [cosines[r.neighbour] for r in hits]
        )


def test_search_ranks_by_cosine_similarity_of_mean_vectors(spark, odd_folder):
    table = embeddings.word2vec_fit(spark, odd_folder)
    vectors = {row.token: row.vector for row in table.collect()}

    def compute_unit_embeddings(sql: str) -> list[tuple]:
        rows = run_sql(odd_folder, sql)
        row_vectors = (
            (row, [vectors[t] for t in row.tokens if t in vectors]) for row in rows
        )
        return [(row, unit(np.mean(vecs, axis=0))) for row, vecs in row_vectors if vecs]

    expected = []
    reviews = compute_unit_embeddings(
        f"WITH {CORPUS} SELECT *, {tokens('text')} AS tokens FROM corpus"
    )
    for question, question_vec in compute_unit_embeddings(QUESTION_TOKENS):
        scored = [
            (round(float(question_vec @ review_vec), 6), review)
            for review, review_vec in reviews
        ]
        scored.sort(
            key=lambda s: (-s[0], s[1].overall is None, -(s[1].overall or 0), s[1][0])
        )
        best_by_reviewer = {}
        for score, review in scored:
            best_by_reviewer.setdefault(review.reviewer_id, (review.review_id, score))
        hits = [hit for hit in best_by_reviewer.values() if hit[1] > 0][:10]
        expected += [
            (question.question_id, rank, *hit) for rank, hit in enumerate(hits, 1)
        ]

    tables = TableReader(spark, odd_folder)
    corpus = prepare_corpus(tables.read("reviews"))
    questions = tables.read("questions")
    actual = word_vector_search(corpus, questions, vectors=WordVectors(table))
    assert_same_rows(
        actual.select("question_id", "rank", "review_id", "score").collect(), expected
    )


def test_review_identical_to_question_scores_one(spark, odd_folder):
    rankings = group_ranked_rows(
        search.search_word2vec(spark, odd_folder).collect(), "question_id"
    )
    ids = {
        row.question: row.question_id for row in run_sql(odd_folder, "FROM questions")
    }
    for question in ("jazz piano", "Top Marks Lovely jazz"):
        assert (question, 1.0) in [
            (hit.text, hit.score) for hit in rankings[ids[question]]
        ]
    assert not rankings.keys() & {ids["xqzzv"], ids[""], ids[None]}


def test_hits_overlap_question_tokens_more_often_than_other_reviews(
    spark, sample_folder
):
    reviews = run_sql(
        sample_folder, f"WITH {CORPUS} SELECT review_id, {tokens('text')} FROM corpus"
    )
    hits = {
        (row.question_id, row.review_id)
        for row in search.search_word2vec(spark, sample_folder).collect()
    }
    overlaps = {True: [], False: []}
    for question_id, question_tokens in run_sql(sample_folder, QUESTION_TOKENS):
        for review_id, review_tokens in reviews:
            overlaps[(question_id, review_id) in hits].append(
                not set(question_tokens).isdisjoint(review_tokens)
            )
    assert np.mean(overlaps[True]) > 2 * np.mean(overlaps[False])


def test_compat_distance_is_cosine_distance_of_mean_vectors(spark):
    table = spark.createDataFrame(
        [("jazz", [1.0, 0.0]), ("rock", [0.0, 1.0])], ["token", "vector"]
    )
    rows = [
        (n, "p", f"u{n}", 5.0, text)
        for n, text in enumerate(["jazz", "jazz rock", "rock", "new"])
    ]
    corpus = spark.createDataFrame(
        rows, ["review_id", "asin", "reviewer_id", "overall", "text"]
    )
    questions = spark.createDataFrame([(1, "jazz")], ["question_id", "question"])
    hits = word_vector_search(
        corpus.coalesce(1), questions, CompatRanking(k=3), WordVectors(table)
    )
    expected = [(1, 2, 1.0), (2, 1, 0.292893), (3, 0, 0.0)]
    assert_same_rows(hits.select("rank", "review_id", "distance").collect(), expected)


def test_compat_search_sorts_lowest_rated_reviews_by_rating_then_distance(
    spark, odd_folder
):
    lowest_ratings = {
        row.review_id: row.overall for row in run_sql(odd_folder, LOWEST_RATED_REVIEWS)
    }
    sorted_ratings = sorted(
        (r for r in lowest_ratings.values() if r is not None), reverse=True
    )
    rankings = group_ranked_rows(
        search.search_word2vec_compat(spark, odd_folder).collect(), "question_id"
    )
    assert rankings.keys() == {
        row.question_id for row in run_sql(odd_folder, QUESTION_TOKENS)
    }
    for hits in rankings.values():
        assert [lowest_ratings[hit.review_id] for hit in hits] == sorted_ratings[:10]
        sort_keys = [
            (-h.overall, h.distance is None, -(h.distance or 0), h.review_id)
            for h in hits
        ]
        assert sort_keys == sorted(sort_keys)


def test_mean_vectors_counting_unknown_tokens_match_mllib(spark):
    rows = [(["a", "b", "a"],), (["b", "once"],), ([],)]
    documents = spark.createDataFrame(rows, "tokens array<string>")
    model = Word2Vec(vectorSize=4, minCount=2, inputCol="tokens", outputCol="mean").fit(
        documents
    )
    table = model.getVectors().select(
        F.col("word").alias("token"), vector_to_array(F.col("vector")).alias("vector")
    )
    for row in WordVectors(table).embed(model.transform(documents)).collect():
        assert np.allclose(row.vector, row.mean.toArray())


@pytest.mark.parametrize(
    "query",
    [
        embeddings.word2vec_similar_words,
        search.search_word2vec,
        search.search_word2vec_compat,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
