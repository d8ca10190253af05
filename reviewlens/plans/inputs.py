"""Input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.corpus import prepare_corpus, extract_ratings
from reviewlens.operators.encoders import SentenceEncoder, TokenTableEncoder
from reviewlens.sources.tables import TableReader


def read_review_ratings(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DataFrame:
    """Read ratings from the reviews that have text, reviewer and product ids, and a rating."""
    return extract_ratings(
        prepare_corpus(TableReader(spark, folder).read("reviews")), *extra_columns
    )


def load_default_encoder(tables: TableReader) -> SentenceEncoder:
    """Load the sentence encoder backed by the `encoder_tokens` table."""
    return TokenTableEncoder(tables.read("encoder_tokens"))


def read_distinct_requests(tables: TableReader) -> DataFrame:
    """Read the search requests, deduplicated on `request_id` and `question`."""
    return tables.read("search_requests").select("request_id", "question").distinct()
