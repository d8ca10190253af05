"""Search plans that retrieve reviews for the saved questions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import unicode_tokens
from reviewlens.jobs import search as jobs
from reviewlens.jobs.search import BERT, TFIDF, WORD2VEC, Searcher
from reviewlens.operators import search
from reviewlens.operators.corpus import prepare_corpus, tokenize
from reviewlens.operators.encoders import SentenceEncoder
from reviewlens.operators.ranking import CompatRanking, Ranking, RelevanceRanking
from reviewlens.operators.recommender import Recommender
from reviewlens.operators.search import RELEVANCE_RANKING
from reviewlens.operators.tfidf import VOCABULARY_SIZE, Vocabulary
from reviewlens.operators.word_vectors import WordVectors
from reviewlens.plans.inputs import (
    read_distinct_requests,
    read_review_ratings,
    load_default_encoder,
)
from reviewlens.sources.dumps import records
from reviewlens.sources.tables import TableReader
from reviewlens.workspace import materialize, run_concurrently, scratch_path

_BRIEF_HIT_COLUMNS = (
    "question_id",
    "rank",
    "review_id",
    "asin",
    "overall",
    "reviewer_id",
    "score",
)


def search_tfidf(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the top ten TF-IDF hits for each question, deduplicated by reviewer."""
    return _search_and_save(TableReader(spark, folder), output, TFIDF)


def search_word2vec(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the ten most similar reviews for each question, using Word2Vec trained on the corpus."""
    return _search_and_save(TableReader(spark, folder), output, WORD2VEC)


def search_sentences(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    encoder: SentenceEncoder | None = None,
) -> DataFrame:
    """Save the top ten reviews for each question by first-sentence embedding similarity."""
    return _search_and_save(TableReader(spark, folder), output, BERT, encoder=encoder)


def search_tfidf_compat(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run keyword search with the legacy tokenization, ranking and file format."""
    return _search_and_save(TableReader(spark, folder), output, TFIDF, CompatRanking())


def search_word2vec_compat(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run word-vector search with the legacy tokenization, ranking and file format."""
    return _search_and_save(
        TableReader(spark, folder), output, WORD2VEC, CompatRanking()
    )


def search_sentences_compat(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run sentence search with the legacy ranking and file format."""
    return _search_and_save(TableReader(spark, folder), output, BERT, CompatRanking())


def search_tfidf_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """Run keyword search with a Unicode-aware tokenizer that ignores punctuation."""
    tables = TableReader(spark, folder)
    corpus, questions = _read_corpus_and_questions(tables)
    raw_corpus = corpus.withColumn("text", F.col("review"))
    stop_words = tables.read("stop_words")
    hits = search.keyword_search(
        raw_corpus, questions, stop_words, tokenizer=unicode_tokens
    )
    return hits.select(*_BRIEF_HIT_COLUMNS)


def explain_keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each keyword hit's score into per-term contributions."""
    tables = TableReader(spark, folder)
    term_scores = search.explain_keyword_search(
        *_read_corpus_and_questions(tables), tables.read("stop_words")
    )
    return term_scores.select(
        "question_id", "rank", "review_id", "term", "term_count", "contribution"
    )


def search_saved_word_vectors(
    spark: SparkSession, folder: str, vectors: WordVectors | None = None
) -> DataFrame:
    """Search with pretrained word vectors, defaulting to the `encoder_tokens` table."""
    tables = TableReader(spark, folder)
    vectors = vectors or WordVectors(tables.read("encoder_tokens"))
    hits = search.word_vector_search(
        *_read_corpus_and_questions(tables), vectors=vectors
    )
    return hits.select(*_BRIEF_HIT_COLUMNS)


def search_products_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """For each question and category, find ten products with highly rated matching reviews."""
    tables = TableReader(spark, folder)
    hits = search.product_search(
        *_read_corpus_and_questions(tables), tables.read("stop_words")
    )
    return hits.select(
        "question_id",
        "category",
        "rank",
        "asin",
        "product_url",
        "review_id",
        "overall",
        "score",
    )


def search_sentences_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Run sentence search with mean pooling over all sentences instead of using only the first."""
    tables = TableReader(spark, folder)
    encoder = load_default_encoder(tables)
    hits = search.sentence_search(
        *_read_corpus_and_questions(tables), encoder, pooling="mean"
    )
    return hits.select(*_BRIEF_HIT_COLUMNS)


def search_best_sentence(spark: SparkSession, folder: str) -> DataFrame:
    """Rank reviews by their best-matching sentence and include that sentence in the result."""
    tables = TableReader(spark, folder)
    hits = search.passage_search(
        *_read_corpus_and_questions(tables), load_default_encoder(tables)
    )
    review_columns = ("review_id", "asin", "reviewer_id")
    return hits.select(
        "question_id", "rank", *review_columns, "sentence_no", "sentence", "score"
    )


def approx_search_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Run approximate nearest-neighbour search on first sentences for every logged request."""
    tables = TableReader(spark, folder)
    requests = read_distinct_requests(tables)
    corpus = prepare_corpus(tables.read_spread("reviews"))
    hits = search.approximate_sentence_search(
        corpus, requests, load_default_encoder(tables)
    )
    return hits.select("request_id", "rank", "review_id", "score")


def search_dump_with_saved_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save the corpus vocabulary, then reload it to search the review dumps."""
    tables = TableReader(spark, folder)
    corpus, questions = _read_corpus_and_questions(tables)
    output = output or scratch_path(spark, "vocabulary")
    Vocabulary.fit(tokenize(corpus.select("text")), tables.read("stop_words")).save(
        output
    )

    record_columns = ("file_name", "line_no", "asin", "overall", "reviewer_id")
    dump_corpus = tokenize(
        prepare_corpus(records(tables.read_spread("dump_lines"))).select(
            *record_columns, "text"
        )
    )
    vocabulary = Vocabulary.load(spark, output)
    query_vectors = vocabulary.vectorize(tokenize(search.question_texts(questions)))
    hits = RelevanceRanking(key=("file_name", "line_no")).rank_vectors(
        query_vectors, vocabulary.vectorize(dump_corpus)
    )
    return hits.select("question_id", "rank", *record_columns, "score")


def compare_search_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Compare keyword hits with sentence hits to show where the two methods overlap."""
    tables = TableReader(spark, folder)
    inputs = _read_corpus_and_questions(tables)
    return search.compare_hit_lists(
        tfidf=search.keyword_search(*inputs, tables.read("stop_words")),
        sentence=search.sentence_search(*inputs, load_default_encoder(tables)),
    )


def personalize_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank each question's keyword hits by the asker's predicted rating of each product."""
    tables = TableReader(spark, folder)
    corpus, questions = _read_corpus_and_questions(tables)

    def retrieve_hits() -> DataFrame:
        hits = search.keyword_search(corpus, questions, tables.read("stop_words"))
        return materialize(
            hits.join(questions.select("question_id", "asker_id"), "question_id")
        )

    fit_model = partial(Recommender.fit, read_review_ratings(spark, folder))
    hits, model = run_concurrently(spark, [retrieve_hits, fit_model])
    return model.rerank(hits).select(
        "question_id",
        "review_id",
        "asker_id",
        "asin",
        "score",
        "search_rank",
        "prediction",
        "rank",
    )


def search_then_recommend(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    fraction: float = 1.0,
    ranking: Ranking = RELEVANCE_RANKING,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Search by each question's own method, then recommend products to the top hit's author."""
    tables = TableReader(spark, folder)
    search_resources = tables.read("stop_words"), load_default_encoder(tables)
    return jobs.search_then_recommend(
        tables.read_spread("reviews"),
        tables.read("questions"),
        output or scratch_path(spark, "search"),
        Searcher(*search_resources, ranking, vocabulary_size=vocabulary_size),
        fraction,
    )


def search_then_recommend_compat(
    spark: SparkSession, folder: str, output: str | None = None, fraction: float = 1.0
) -> DataFrame:
    """Recommend products to the top hit's author, using the legacy ranking."""
    return search_then_recommend(spark, folder, output, fraction, CompatRanking())


def _read_corpus_and_questions(tables: TableReader) -> tuple[DataFrame, DataFrame]:
    return prepare_corpus(tables.read_spread("reviews")), tables.read("questions")


def _search_and_save(
    tables: TableReader,
    output: str | None,
    method: str,
    ranking: Ranking = RELEVANCE_RANKING,
    encoder: SentenceEncoder | None = None,
) -> DataFrame:
    stop_words = tables.read("stop_words") if method == TFIDF else None
    if method == BERT:
        encoder = encoder or load_default_encoder(tables)
    return jobs.search_to_folder(
        tables.read_spread("reviews"),
        tables.read("questions"),
        output or scratch_path(tables.spark, "hits"),
        method,
        Searcher(stop_words, encoder, ranking),
    )
