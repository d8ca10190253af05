"""TF-IDF keyword search and ranking, on examples small enough to verify by hand."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover
from reviewlens.operators.corpus import prepare_corpus, tokenize
from reviewlens.operators.keyword_index import KeywordIndex
from reviewlens.operators.ranking import RelevanceRanking, top_hit_authors
from reviewlens.operators.search import keyword_search
from reviewlens.operators.tfidf import Vocabulary
from reviewlens.plans import search
from reviewlens.sources.tables import TableReader
from tests.support import assert_same_rows


@pytest.fixture
def reviews(spark):
    return spark.createDataFrame(
        [
            (1, "u1", "i1", 5.0, "Warm jazz", "smooth piano"),
            (2, "u1", "i2", 2.0, "Loud rock", "harsh drums"),
            (3, "u2", "i1", 5.0, "Jazz piano", "jazz trio"),
            (4, "u3", "i3", 5.0, "Folk songs", "gentle guitar"),
            (5, "u4", "i2", 4.0, "Rock piano", "loud solo"),
            (6, "u5", "i3", 3.0, None, "jazz piano"),
        ],
        ["review_id", "reviewer_id", "asin", "overall", "summary", "review_text"],
    )


@pytest.fixture
def questions(spark):
    return spark.createDataFrame([(1, "jazz piano")], ["question_id", "question"])


@pytest.fixture
def stop_words(spark):
    return spark.createDataFrame([("the",)], ["word"])


def test_most_relevant_review_ranks_first(reviews, questions, stop_words):
    hits_df = keyword_search(prepare_corpus(reviews), questions, stop_words)
    expected = [(1, 3, 0.772207), (2, 1, 0.459154), (3, 5, 0.134056)]
    assert_same_rows(hits_df.select("rank", "review_id", "score").collect(), expected)
    assert top_hit_authors(hits_df).collect() == [(1, 3, "u2")]


def test_hits_can_be_deduplicated_by_product(reviews, questions, stop_words):
    hits_df = keyword_search(
        prepare_corpus(reviews), questions, stop_words, RelevanceRanking(one_per="asin")
    )
    assert_same_rows(hits_df.select("rank", "review_id").collect(), [(1, 3), (2, 5)])


@pytest.mark.parametrize("form", ["", "_compat"])
@pytest.mark.parametrize(
    "method, extra",
    [("tfidf", ["stop_words"]), ("word2vec", []), ("sentences", ["encoder_tokens"])],
)
def test_search_reads_only_required_tables(
    spark, odd_folder, tmp_path, method, extra, form
):
    for table in ("reviews", "questions", *extra):
        (tmp_path / f"{table}.parquet").symlink_to(Path(odd_folder, f"{table}.parquet"))
    assert getattr(search, f"search_{method}{form}")(spark, str(tmp_path)).count() > 0


def test_small_batch_pushes_down_term_filter_without_changing_hits(
    spark, sample_folder, tmp_path, capsys
):
    reader = TableReader(spark, sample_folder)
    inputs = prepare_corpus(reader.read("reviews")), reader.read("stop_words")
    index = KeywordIndex.build(*inputs, str(tmp_path / "index"), by_term=True)
    terms = [
        row.term
        for row in index.vocabulary.terms.where("term_index IN (1, 40, 900)").collect()
    ]
    requests_df = spark.createDataFrame(
        [(1, " ".join(terms)), (2, terms[0])], ["request_id", "question"]
    )
    index.reviews_for(
        index.vocabulary.vectorize(tokenize(requests_df, "question"))
    ).explain("formatted")
    assert "PushedFilters: [In(term_index" in capsys.readouterr().out
    hits = index.answer(requests_df).collect()
    assert len(hits) == 20
    assert_same_rows(hits, replace(index, by_term=None).answer(requests_df).collect())


def test_vocabulary_is_truncated_by_frequency_then_term(reviews, stop_words):
    documents_df = tokenize(prepare_corpus(reviews).select("text"))
    terms_df = Vocabulary.fit(documents_df, stop_words, size=3).terms.orderBy(
        "term_index"
    )
    actual = terms_df.select("term", "occurrences", "df", "n_documents").collect()
    assert actual == [("jazz", 3, 2, 5), ("piano", 3, 3, 5), ("loud", 2, 2, 5)]


def test_tfidf_weights_match_mllib(spark, odd_folder, stop_words):
    corpus_df = prepare_corpus(TableReader(spark, odd_folder).read("reviews"))
    documents_df = tokenize(corpus_df.select("review_id", "text"))
    stages = [
        StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=["the"]),
        CountVectorizer(inputCol="kept", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weights"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(documents_df)
    terms = pipeline_model.stages[1].vocabulary
    expected = [
        (row.review_id, terms[index], weight)
        for row in pipeline_model.transform(documents_df).collect()
        for index, weight in zip(row.weights.indices, row.weights.values)
    ]
    postings_df = Vocabulary.fit(documents_df, stop_words).postings(documents_df)
    assert_same_rows(
        postings_df.select("review_id", "term", "weight").collect(), expected
    )


def read_json_lines(directory: Path) -> list[dict]:
    part_files = sorted(directory.glob("*.json"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
