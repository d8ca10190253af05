"""A keyword index that is built once and reused across search requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.vectors import norm
from reviewlens.operators.corpus import REVIEW_FIELDS, tokenize
from reviewlens.operators.joins import lookup
from reviewlens.operators.ranking import RelevanceRanking
from reviewlens.operators.tfidf import Vocabulary
from reviewlens.sources import files
from reviewlens.workspace import materialize, materialize_to_parquet

# Regrouping postings by review costs about ten times as much as scanning them as full vectors.
_MAX_LOOKUP_FRACTION = 0.1
_MAX_PUSHDOWN_TERMS = 2000


@dataclass(frozen=True)
class KeywordIndex:
    """A vocabulary and the indexed `reviews`: ids, ratings, TF-IDF `vector` and term `counts`.

    `by_term` is an optional inverted index of normalised weights, sorted by term, for serving
    small query batches.
    """

    vocabulary: Vocabulary
    reviews: DataFrame
    by_term: DataFrame | None = None

    @classmethod
    def build(
        cls, corpus: DataFrame, stop_words: DataFrame, path: str, by_term: bool = False
    ) -> "KeywordIndex":
        """Index a prepared corpus and write the result to the new directory `path`."""
        spark = corpus.sparkSession
        with files.publishing(spark, path) as staging_path:
            documents = materialize(tokenize(corpus.select(*REVIEW_FIELDS, "text")))
            vocabulary = Vocabulary.fit(documents, stop_words)
            vocabulary.save(f"{staging_path}/vocabulary")
            reviews = materialize_to_parquet(
                vocabulary.vectorize(documents, with_counts=True),
                f"{staging_path}/reviews",
            )
            if by_term:
                _sort_by_term(reviews).write.parquet(f"{staging_path}/by_term")
        return cls._open(spark, path, vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeywordIndex":
        """Load an index written by `build`."""
        return cls._open(spark, path, Vocabulary.load(spark, f"{path}/vocabulary"))

    @classmethod
    def _open(
        cls, spark: SparkSession, path: str, vocabulary: Vocabulary
    ) -> "KeywordIndex":
        tables = (
            ["reviews", "by_term"]
            if files.exists(spark, f"{path}/by_term")
            else ["reviews"]
        )
        return cls(
            vocabulary, *(spark.read.parquet(f"{path}/{name}") for name in tables)
        )

    def postings(self) -> DataFrame:
        """Return the index as one row per review and term."""
        return self.vocabulary.unpack_vectors(self.reviews)

    def answer(self, requests: DataFrame, k: int = 10) -> DataFrame:
        """Replace each request's `question` with its top `k` search hits.

        Popular questions make up most of a request log, so they are deduplicated before searching.
        """
        questions = requests.select(F.col("question").alias("question_id")).distinct()
        queries = self.vocabulary.vectorize(
            tokenize(questions.withColumn("text", F.col("question_id")))
        )
        hits = RelevanceRanking(k).rank_vectors(queries, self.reviews_for(queries))
        results = materialize(hits.withColumnRenamed("question_id", "question"))
        return lookup(requests, results, "question").drop("question")

    def reviews_for(self, queries: DataFrame) -> DataFrame:
        """Return candidate reviews whose `vector` preserves cosine similarity with every query.

        If the query terms cover a small fraction of the postings, only those postings are read.
        Common terms match too many reviews for that, so the full vectors are scanned instead.
        """
        terms = self._terms_to_look_up(queries) if self.by_term is not None else None
        if terms is None:
            return self.reviews.drop("counts")
        entries = F.sort_array(F.collect_list(F.struct("term_index", "weight")))
        # Preserve the norm by collapsing the review's other terms into a component no query uses.
        unused_index = min(set(range(len(terms) + 1)) - set(terms))
        residual_norm = F.sqrt(F.greatest(1 - F.sum(F.col("weight") ** 2), F.lit(0.0)))
        vector = F.struct(
            F.lit(self.vocabulary.size.rows).alias("width"),
            F.array_append(entries["term_index"], unused_index).alias("indices"),
            F.array_append(entries["weight"], residual_norm).alias("values"),
        )
        matching_postings = self.by_term.where(F.col("term_index").isin(terms))
        return matching_postings.groupBy(*REVIEW_FIELDS).agg(vector.alias("vector"))

    def _terms_to_look_up(self, queries: DataFrame) -> list[int] | None:
        query_terms = queries.select(F.explode("vector.indices").alias("term_index"))
        matched_terms = self.vocabulary.terms.join(
            query_terms, "term_index", "left_semi"
        )
        terms = matched_terms.take(_MAX_PUSHDOWN_TERMS + 1)
        total_postings = self.vocabulary.terms.agg(F.sum("df")).first()[0] or 0
        is_selective = (
            sum(term.df for term in terms) < _MAX_LOOKUP_FRACTION * total_postings
        )
        if is_selective and len(terms) <= _MAX_PUSHDOWN_TERMS:
            return [term.term_index for term in terms]
        return None


def _sort_by_term(reviews: DataFrame) -> DataFrame:
    """Explode review vectors into normalised postings sorted by term.

    The sort key includes the review id so that a common term is spread across many files.
    """
    pairs = F.arrays_zip("vector.indices", "vector.values")
    entries = F.inline(pairs).alias("term_index", "weight")
    reviews_with_norm = reviews.withColumn("norm", norm(F.col("vector.values")))
    weights = reviews_with_norm.select(*REVIEW_FIELDS, "norm", entries).where(
        "weight > 0"
    )
    normalised = weights.withColumn("weight", F.col("weight") / F.col("norm")).drop(
        "norm"
    )
    return normalised.orderBy("term_index", "review_id")
