"""Parse rating files: lines of `asin,reviewer_id,rating,unix_time`, with no header or quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.strict_json import evaluate_once
from reviewlens.sources.lines import read_lines

# A cast alone would also accept 'NaN', '0x1p3' and '5d'.
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_BLANK_FIELD_PATTERN = r"(?:\A|,)\s*+(?:,|\z)"


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add the four typed fields and `reason`, the first validation rule `line` fails, if any."""
    asin, reviewer_id, rating, unix_time = (F.get("fields", i) for i in range(4))
    typed_df = lines_df.withColumn("fields", F.split("line", ",")).withColumns(
        {
            "rating": F.when(rating.rlike(_DECIMAL_PATTERN), rating.try_cast("double")),
            "unix_time": F.when(
                unix_time.rlike(_INTEGER_PATTERN), unix_time.try_cast("long")
            ),
        }
    )
    reason = (
        F.when(F.array_size("fields") != 4, "field_count")
        .when(F.col("line").rlike(_BLANK_FIELD_PATTERN), "blank_field")
        .when(F.col("unix_time").isNull(), "bad_time")
        .when(
            F.col("rating").isNull() | (F.abs("rating") == float("inf")), "bad_rating"
        )
    )
    parsed = F.struct(
        asin.alias("asin"),
        reviewer_id.alias("reviewer_id"),
        "rating",
        "unix_time",
        reason.alias("reason"),
    )
    return typed_df.withColumn("verdict", evaluate_once(parsed)).select(
        *lines_df.columns, "verdict.*"
    )


def valid_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse the four fields of each valid line, without trimming IDs or range-checking ratings."""
    valid_df = classify_lines(lines_df).where(F.col("reason").isNull())
    return valid_df.select("asin", "reviewer_id", "rating", "unix_time")


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the distinct invalid lines per file, with their `reason` and count (`copies`)."""
    invalid_df = classify_lines(lines_df).where(F.col("reason").isNotNull())
    return invalid_df.groupBy("file_name", "line", "reason").agg(
        F.count("*").alias("copies")
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the rating files at `path`, dropping malformed lines instead of failing the job."""
    return valid_ratings(read_lines(spark, path))
