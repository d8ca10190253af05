"""Queries that clean, deduplicate, sample and profile the review corpus."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import corpus, profiling
from reviewlens.operators.corpus import REVIEW_FIELDS, prepare_corpus, tokenize
from reviewlens.operators.sampling import sample
from reviewlens.sources.tables import TableReader
from reviewlens.workspace import materialize_to_parquet


def prepare_reviews(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned corpus to Parquet for reuse by downstream jobs."""
    prepared = prepare_corpus(TableReader(spark, folder).read_spread("reviews"))
    return materialize_to_parquet(
        prepared.select(*REVIEW_FIELDS, "review", "text"), output
    )


def audit_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, count the reviews that cleaning drops and those that would bias training."""
    return profiling.audit(TableReader(spark, folder).read("reviews"))


def distinct_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate reviews that would appear as identical search results."""
    deduplicated = corpus.deduplicate_reviews(
        prepare_corpus(TableReader(spark, folder).read_spread("reviews"))
    )
    return deduplicated.select(
        "review_id", "asin", "overall", "reviewer_id", "text", "copies"
    )


def one_review_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each reviewer's lowest-rated review."""
    lowest_rated = corpus.lowest_rated_per_reviewer(
        prepare_corpus(TableReader(spark, folder).read("reviews"))
    )
    return lowest_rated.select(
        "review_id", "reviewer_id", "asin", "overall", "n_reviews"
    )


def sample_reviews(
    spark: SparkSession, folder: str, fraction: float = 0.02, seed: int = 3
) -> DataFrame:
    """Draw a deterministic sample of the corpus."""
    prepared = prepare_corpus(TableReader(spark, folder).read("reviews"))
    return sample(prepared, fraction, seed).select(*REVIEW_FIELDS)


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's tokens, with and without stop words."""
    tables = TableReader(spark, folder)
    documents = tokenize(
        prepare_corpus(tables.read_spread("reviews")).select("review_id", "text")
    )
    return corpus.remove_stop_words(documents, tables.read("stop_words"))


def approx_corpus_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate reviewer, product and token cardinalities to size the models before training."""
    prepared = prepare_corpus(TableReader(spark, folder).read_spread("reviews"))
    return profiling.estimate_sizes(tokenize(prepared))
