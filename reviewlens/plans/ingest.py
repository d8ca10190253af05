"""Queries that validate incoming files and merge them into the existing data."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.jobs.refresh import ReviewStore
from reviewlens.operators.merging import combine_ratings
from reviewlens.operators.profiling import validate_dump_files, profile_fields
from reviewlens.sources.dumps import parse_lines, type_lines
from reviewlens.sources.ratings import rejected_lines, valid_ratings
from reviewlens.sources.tables import TableReader
from reviewlens.workspace import scratch_path, materialize_to_parquet


def validate_review_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Report which dump files conversion would reject, and the first malformed line in each."""
    return validate_dump_files(
        type_lines(TableReader(spark, folder).read_spread("dump_lines"))
    )


def infer_dump_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types in the dumps to reveal rare fields and schema drift."""
    return profile_fields(
        parse_lines(TableReader(spark, folder).read_spread("dump_lines"))
    )


def reject_rating_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the rating lines that fail validation, each with its rejection reason."""
    return materialize_to_parquet(
        rejected_lines(TableReader(spark, folder).read_spread("rating_lines")), output
    )


def merge_review_dump(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the incoming dumps into the reviews, keeping the latest per reviewer and product."""
    tables = TableReader(spark, folder)
    store = ReviewStore(spark, output or scratch_path(spark, "reviews"))
    store.create(tables.read("reviews"))
    store.upsert(tables.read_spread("dump_lines"))
    return store.read()


def combine_rating_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Merge review and file ratings for training, keeping the latest per reviewer and product."""
    tables = TableReader(spark, folder)
    ratings = valid_ratings(tables.read_spread("rating_lines"))
    return combine_ratings(tables.read("reviews"), ratings)
