"""Keyword, word vector and sentence vector search over a prepared corpus.

Each search takes a table of `question_id` and `question`, processes all questions in one pass over
the corpus, and returns `question_id`, `rank`, the review's ids and rating, and the `score`
(`distance` with `CompatRanking`). Short words are not filtered out of questions.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.sentences import first_sentence
from reviewlens.functions.text import Tokenizer, compat_tokens, white_space_tokens
from reviewlens.functions.vectors import is_nonzero, round_score
from reviewlens.operators import sentences
from reviewlens.operators.corpus import REVIEW_FIELDS, tokenize
from reviewlens.operators.encoders import SentenceEncoder
from reviewlens.operators.joins import lookup
from reviewlens.operators.neighbours import find_approximate_nearest
from reviewlens.operators.ordering import top_per_group
from reviewlens.operators.ranking import (
    CompatRanking,
    Ranking,
    RelevanceRanking,
    best_rated_products,
)
from reviewlens.operators.tfidf import (
    VOCABULARY_SIZE,
    Vocabulary,
    match_scores,
    shared_terms,
)
from reviewlens.operators.word2vec import learn_word_vectors
from reviewlens.operators.word_vectors import WordVectors
from reviewlens.workspace import materialize

RELEVANCE_RANKING = RelevanceRanking()


def keyword_search(
    corpus: DataFrame,
    questions: DataFrame,
    stop_words: DataFrame,
    ranking: Ranking = RELEVANCE_RANKING,
    tokenizer: Tokenizer | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Rank reviews by cosine similarity of TF-IDF vectors."""
    documents, queries = _tokenize_inputs(
        corpus, questions, tokenizer or _tokenizer_for(ranking)
    )
    vocabulary = Vocabulary.fit(documents, stop_words, vocabulary_size)
    candidates = ranking.candidates(documents)
    return ranking.rank_vectors(
        vocabulary.vectorize(queries), vocabulary.vectorize(candidates)
    )


def explain_keyword_search(
    corpus: DataFrame,
    questions: DataFrame,
    stop_words: DataFrame,
    ranking: RelevanceRanking = RELEVANCE_RANKING,
) -> DataFrame:
    """Return one row per keyword hit and shared `term`; `contribution` sums to the hit's score."""
    documents, queries = _tokenize_inputs(corpus, questions, white_space_tokens)
    vocabulary = Vocabulary.fit(documents, stop_words)
    hits = ranking.rank_vectors(
        vocabulary.vectorize(queries), vocabulary.vectorize(documents)
    )
    hits = materialize(hits.select("question_id", "rank", "review_id"))
    hits_with_tokens = lookup(
        documents.select("review_id", "tokens"), hits, "review_id"
    )
    return shared_terms(hits_with_tokens, queries, vocabulary)


def word_vector_search(
    corpus: DataFrame,
    questions: DataFrame,
    ranking: Ranking = RELEVANCE_RANKING,
    vectors: WordVectors | None = None,
) -> DataFrame:
    """Rank by cosine similarity of mean word vectors, trained on the corpus if not provided."""
    documents, queries = _tokenize_inputs(
        corpus, questions, _tokenizer_for(ranking), keep=vectors is None
    )
    vectors = vectors or learn_word_vectors(documents)
    candidates = ranking.candidates(documents)
    return ranking.rank_vectors(
        vectors.vectorize(queries), vectors.vectorize(candidates)
    )


def sentence_search(
    corpus: DataFrame,
    questions: DataFrame,
    encoder: SentenceEncoder,
    ranking: Ranking = RELEVANCE_RANKING,
    pooling: sentences.Pooling = "first",
) -> DataFrame:
    """Rank by cosine similarity of sentence vectors, using first-sentence or mean pooling."""
    reviews = ranking.candidates(corpus).select(*REVIEW_FIELDS, "text")
    return ranking.rank_vectors(
        sentences.pool_sentence_vectors(question_texts(questions), encoder, pooling),
        sentences.pool_sentence_vectors(reviews, encoder, pooling),
    )


def passage_search(
    corpus: DataFrame,
    questions: DataFrame,
    encoder: SentenceEncoder,
    ranking: RelevanceRanking = RELEVANCE_RANKING,
) -> DataFrame:
    """Rank reviews by their most similar sentence and add it as `sentence` (earliest on ties)."""
    passages = sentences.encode_passages(corpus.select(*REVIEW_FIELDS, "text"), encoder)
    passage_ranking = replace(ranking, key=(*ranking.key, "sentence_no"))
    return passage_ranking.rank_vectors(
        sentences.pool_sentence_vectors(question_texts(questions), encoder), passages
    )


def product_search(
    corpus: DataFrame, questions: DataFrame, stop_words: DataFrame, k: int = 10
) -> DataFrame:
    """Find the best-rated matching products, treating each `category` as a separate corpus."""
    reviews = corpus.select("category", "review_id", "asin", "overall", "text")
    documents = materialize(tokenize(reviews))
    vocabulary = Vocabulary.fit(documents, stop_words, by=["category"])
    scores = match_scores(documents, tokenize(question_texts(questions)), vocabulary)
    return best_rated_products(scores, ["category"], k)


def approximate_sentence_search(
    corpus: DataFrame, questions: DataFrame, encoder: SentenceEncoder, k: int = 10
) -> DataFrame:
    """Run approximate nearest-neighbour search on first sentences, for very large question sets.

    Each distinct question text is searched once, and the most frequent ones use exact search.
    Reviews with the same first sentence tie, so only the `k` lowest ids among them can be
    returned. Results are not deduplicated by reviewer.
    """
    question_counts = questions.groupBy("question").agg(
        F.count("*").alias("times_asked")
    )
    first_sentences = corpus.select(
        "review_id", F.get(first_sentence(F.col("text")), 0).alias("text")
    )
    queries, items = (
        materialize(
            sentences.pool_sentence_vectors(texts, encoder).where(
                is_nonzero(F.col("vector"))
            )
        )
        for texts in (
            question_counts.dropna().withColumn("text", F.col("question")),
            top_per_group(first_sentences, ["text"], ["review_id"], k).drop("rank"),
        )
    )
    matches = find_approximate_nearest(
        queries, items, k, cosine=True, weight="times_asked"
    )
    scores = matches.withColumn("score", round_score(F.col("score")))
    hits = top_per_group(scores, ["question"], [F.desc("score"), "review_id"], k)
    return lookup(questions, materialize(hits), "question").drop("question")


def compare_hit_lists(**hits: DataFrame) -> DataFrame:
    """Align two or more named hit lists by question and review.

    Each list contributes `<name>_rank` and `<name>_score` columns. `shared_hits` is the number of
    reviews per question that appear in every list.
    """
    key_cols = ["question_id", "review_id"]
    combined, *remaining = (
        df.select(*key_cols, "asin", F.lit(name).alias("method"), "rank", "score")
        for name, df in hits.items()
    )
    for other in remaining:
        combined = combined.union(other)
    pivot_exprs = {
        f"{name}_{metric}": F.max(F.when(F.col("method") == name, F.col(metric)))
        for name in hits
        for metric in ("rank", "score")
    }
    pivoted = combined.groupBy(*key_cols, "asin").agg(
        *(expr.alias(name) for name, expr in pivot_exprs.items()),
        F.count("*").alias("found_by"),
    )
    shared_count = F.count_if(F.col("found_by") == len(hits)).over(
        Window.partitionBy("question_id")
    )
    return pivoted.withColumn("shared_hits", shared_count.cast("int")).drop("found_by")


def question_texts(questions: DataFrame) -> DataFrame:
    """Return the non-null questions as `question_id` and `text`."""
    return questions.select("question_id", F.col("question").alias("text")).dropna(
        subset="text"
    )


def with_tokens(corpus: DataFrame, ranking: Ranking) -> DataFrame:
    """Add `tokens` using the ranking's tokenizer, to be stored and reused across searches."""
    return corpus.withColumn("tokens", _tokenizer_for(ranking)(F.col("text")))


def _tokenizer_for(ranking: Ranking) -> Tokenizer:
    return compat_tokens if isinstance(ranking, CompatRanking) else white_space_tokens


def _tokenize_inputs(
    corpus: DataFrame, questions: DataFrame, tokenizer: Tokenizer, keep: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Tokenize the corpus and the questions.

    `keep` materializes the tokenized corpus, which is cheaper than re-tokenizing on a second read.
    """
    queries = tokenize(question_texts(questions), tokenizer=tokenizer)
    if "tokens" in corpus.columns:
        return corpus.select(*REVIEW_FIELDS, "tokens"), queries
    documents = tokenize(corpus.select(*REVIEW_FIELDS, "text"), tokenizer=tokenizer)
    return materialize(documents) if keep else documents, queries
