"""Ingest raw review dumps into Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.joins import lookup, measure_size
from reviewlens.operators.ordering import with_exclusive_prefix_sum
from reviewlens.operators.profiling import validate_dump_files
from reviewlens.sources import dumps, files
from reviewlens.sources.lines import Listing, read_lines, read_numbered_lines
from reviewlens.workspace import materialize_to_parquet

LAYOUTS = ("parquet", "lines", "arrays")


@dataclass(frozen=True)
class IngestResult:
    """The `reviews` written by a job, and the files or lines it rejected (`refused`)."""

    reviews: DataFrame
    refused: DataFrame


def convert_dumps(spark: SparkSession, source: str, output: str) -> IngestResult:
    """Convert JSON Lines dumps to Parquet losslessly.

    `output/reviews` holds the typed columns, a sequential `review_id` assigned in file name order,
    and the full JSON text in `record`. A file with any malformed line is rejected entirely;
    `output/report` holds the validation result for each file. Rerunning an interrupted job
    writes only the missing outputs.
    """
    if files.contains(spark, source, output) or files.contains(spark, output, source):
        raise ValueError(f"the output {output} and the input {source} must lie apart")
    files.claim_folder(
        spark, output, {"converts": Listing.of(spark, source).fingerprint}
    )
    report_path = f"{output}/report"
    reviews_path = f"{output}/reviews"

    if not files.exists(spark, reviews_path):
        lines = read_numbered_lines(spark, source, dumps.type_lines)
        if not files.exists(spark, report_path):
            files.publish_table(validate_dump_files(lines), report_path)
        accepted = _number_accepted_lines(lines, spark.read.parquet(report_path))
        files.publish_table(
            accepted.drop("is_record").withColumnRenamed("line", "record"), reviews_path
        )
    return IngestResult(
        spark.read.parquet(reviews_path),
        spark.read.parquet(report_path).where("NOT accepted"),
    )


def _number_accepted_lines(lines: DataFrame, report: DataFrame) -> DataFrame:
    """Keep lines from accepted files and assign IDs using a prefix sum of per-file line counts."""
    offsets = with_exclusive_prefix_sum(
        report.where("accepted"), "file_name", "n_lines", "review_id"
    )
    accepted = lookup(
        lines,
        offsets.select("file_name", "review_id"),
        "file_name",
        size=measure_size(report),
    )
    return accepted.withColumn("review_id", F.col("review_id") + F.col("line_no"))


def load_dumps(spark: SparkSession, source: str, output: str) -> IngestResult:
    """Parse all records in JSON Lines dumps, even from corrupt files, and quarantine bad lines.

    Both are written in a single pass, to `output/is_record=true` and `output/is_record=false`.
    """
    parsed = dumps.type_lines(read_lines(spark, source))
    output_df = parsed.withColumn("line", F.when(~F.col("is_record"), F.col("line")))
    with files.publishing(spark, output) as staging_path:
        output_df.write.partitionBy("is_record").parquet(staging_path)
    written_df = spark.read.schema(output_df.schema).parquet(output)
    return IngestResult(
        written_df.where("is_record").select("file_name", *dumps.COLUMNS),
        written_df.where("NOT is_record").select("file_name", "line"),
    )


def load_reviews(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read reviews for search or training from any of the `LAYOUTS`.

    Raw records have no key, so a missing `review_id` is generated and is valid for this run only.
    """
    if layout == "parquet":
        reviews = spark.read.parquet(path)
    elif layout == "lines":
        reviews = dumps.records(read_lines(spark, path))
    elif layout == "arrays":
        reviews = dumps.read_arrays(spark, path)
    else:
        raise ValueError(f"the layout must be one of {LAYOUTS}, not {layout!r}")
    if "review_id" in reviews.columns:
        return reviews.select("review_id", *dumps.CORE_COLUMNS)
    review_id = F.monotonically_increasing_id().alias("review_id")
    return materialize_to_parquet(reviews.select(review_id, *dumps.CORE_COLUMNS))
