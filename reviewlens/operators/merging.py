"""Deduplicate reviews and ratings by reviewer and product.

Each rule is an associative, commutative aggregate. Duplicates are therefore reduced before the
shuffle, and the result does not depend on input order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.corpus import has_ids

PAIR_KEY = ("reviewer_id", "asin")

_CONTENT_COLUMNS = ("overall", "summary", "review_text")
# The latest timestamp wins. Ties go to incoming records, as existing reviews have no file name.
_PRECEDENCE_COLUMNS = ("unix_review_time", "file_name", "position")

# Review columns retained in the merged table.
REVIEW_COLUMNS = (*PAIR_KEY, *_CONTENT_COLUMNS, "unix_review_time")


def existing_versions(reviews: DataFrame) -> DataFrame:
    """Prepare previously loaded reviews as input for `latest_reviews`."""
    source_columns = {
        "file_name": F.lit(None).cast("string"),
        "position": F.col("review_id"),
    }
    return _select_versions(reviews.withColumns(source_columns), was_loaded=True)


def incoming_versions(records: DataFrame) -> DataFrame:
    """Prepare a delivery's typed records as input for `latest_reviews`."""
    return _select_versions(
        records.withColumn("position", F.col("line_no")), was_loaded=False
    )


def _select_versions(df: DataFrame, was_loaded: bool) -> DataFrame:
    loaded_flag = F.lit(was_loaded).alias("was_loaded")
    return df.where(has_ids()).select(
        *PAIR_KEY, *_PRECEDENCE_COLUMNS, *_CONTENT_COLUMNS, loaded_flag
    )


def latest_reviews(versions: DataFrame) -> DataFrame:
    """Return the full latest record for each pair, and whether any version `was_loaded`."""
    latest = F.max(F.struct(*_PRECEDENCE_COLUMNS, *_CONTENT_COLUMNS)).alias("latest")
    merged = versions.groupBy(*PAIR_KEY).agg(
        latest, F.bool_or("was_loaded").alias("was_loaded")
    )
    return merged.select(*PAIR_KEY, "latest.*", "was_loaded")


def with_merge_outcome(merged: DataFrame) -> DataFrame:
    """Add each pair's upsert `outcome`: 'kept', 'updated' or 'inserted'."""
    outcome = (
        F.when(F.col("file_name").isNull(), "kept")
        .when(F.col("was_loaded"), "updated")
        .otherwise("inserted")
    )
    return merged.select(*REVIEW_COLUMNS, outcome.alias("outcome"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest rating by `unix_time`, breaking ties by the highest `rating`."""
    latest = ratings.groupBy(*PAIR_KEY).agg(
        F.max(F.struct("unix_time", "rating")).alias("latest")
    )
    return latest.select(*PAIR_KEY, "latest.rating", "latest.unix_time")


def combine_ratings(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each pair's latest rating across reviews and rating files.

    Timestamp ties go to a review, then to the higher rating. `origin` is the source of the
    selected rating, and `candidates` is the pair's rating count before deduplication.
    """
    review_ratings = reviews.where(has_ids() & F.col("overall").isNotNull()).select(
        *PAIR_KEY,
        F.col("overall").alias("rating"),
        F.col("unix_review_time").alias("unix_time")
    )
    candidates = review_ratings.withColumn("is_review", F.lit(True)).unionByName(
        ratings.select(*review_ratings.columns).withColumn("is_review", F.lit(False))
    )
    merged = candidates.groupBy(*PAIR_KEY).agg(
        F.max(F.struct("unix_time", "is_review", "rating")).alias("latest"),
        F.count("*").alias("candidates"),
    )
    origin = (
        F.when(F.col("latest.is_review"), "review").otherwise("file").alias("origin")
    )
    return merged.select(
        *PAIR_KEY, "latest.rating", "latest.unix_time", origin, "candidates"
    )
