"""Transform loaded reviews into the cleaned corpus and ratings used by search and training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import Tokenizer, strip_short_words, white_space_tokens
from reviewlens.operators.joins import lookup

REVIEW_FIELDS = ("review_id", "asin", "reviewer_id", "overall")

# Stop word lists up to this size are inlined in the query plan; larger ones are joined.
_MAX_INLINE_STOP_WORDS = 10_000


def has_text() -> Column:
    """Check that a review's title and body are both non-null. Empty strings are valid."""
    return F.col("summary").isNotNull() & F.col("review_text").isNotNull()


def has_ids() -> Column:
    """Check that the reviewer and product ids are both non-null. Empty strings are valid."""
    return F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull()


def with_text(reviews: DataFrame) -> DataFrame:
    """Add `review` (title and body concatenated) and `text` (`review` without short words)."""
    df = reviews.withColumn("review", F.concat_ws(" ", "summary", "review_text"))
    return df.withColumn("text", strip_short_words(F.col("review")))


def prepare_corpus(reviews: DataFrame, keep_partial: bool = False) -> DataFrame:
    """Filter to reviews with both a title and a body, then apply `with_text`.

    With `keep_partial`, only one of the two is required.
    """
    has_either = F.coalesce("summary", "review_text").isNotNull()
    return with_text(reviews.where(has_either if keep_partial else has_text()))


def extract_ratings(corpus: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the prepared reviews usable for recommender training, with any `extra_cols`.

    Checking that a review has text scans the text columns, so persist the result if it is reused.
    """
    return corpus.where(has_ids() & F.col("overall").isNotNull()).select(
        *REVIEW_FIELDS, *extra_cols
    )


def tokenize(
    df: DataFrame, input_col: str = "text", tokenizer: Tokenizer = white_space_tokens
) -> DataFrame:
    """Replace `input_col` with `tokens`, dropping rows where the input is null."""
    non_null_df = df.where(F.col(input_col).isNotNull())
    return non_null_df.withColumn("tokens", tokenizer(F.col(input_col))).drop(input_col)


def remove_stop_words(
    documents: DataFrame, stop_words: DataFrame, key: str = "review_id"
) -> DataFrame:
    """Add `filtered`: the tokens not in `stop_words.word`, preserving order and duplicates."""
    words = [
        row.word for row in stop_words.select("word").take(_MAX_INLINE_STOP_WORDS + 1)
    ]
    if len(words) <= _MAX_INLINE_STOP_WORDS:
        return documents.withColumn(
            "filtered", F.filter("tokens", lambda t: ~t.isin(words))
        )

    doc_words = documents.select(
        key, F.explode(F.array_distinct("tokens")).alias("word")
    )
    matches = lookup(doc_words, stop_words, "word", "left_semi")
    doc_stop_words = matches.groupBy(key).agg(F.collect_list("word").alias("_stopped"))
    filtered = F.filter(
        "tokens", lambda t: ~F.array_contains("_stopped", t).eqNullSafe(True)
    )
    return (
        documents.join(doc_stop_words, key, "left")
        .withColumn("filtered", filtered)
        .drop("_stopped")
    )


def deduplicate_reviews(corpus: DataFrame) -> DataFrame:
    """Deduplicate reviews that would be identical search hits, keeping the lowest `review_id`."""
    return corpus.groupBy("asin", "overall", "reviewer_id", "text").agg(
        F.min("review_id").alias("review_id"), F.count("*").alias("copies")
    )


def lowest_rated_per_reviewer(corpus: DataFrame) -> DataFrame:
    """Return each reviewer's lowest-rated review and their review count, `n_reviews`.

    Null ratings sort first, ties are broken by the lowest `review_id`, and all reviews with a
    null `reviewer_id` form a single group.
    """
    lowest = F.min(F.struct("overall", "review_id", "asin")).alias("lowest")
    per_reviewer = corpus.groupBy("reviewer_id").agg(
        lowest, F.count("*").alias("n_reviews")
    )
    return per_reviewer.select("reviewer_id", "lowest.*", "n_reviews")
