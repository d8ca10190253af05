"""Plans that run the streaming jobs over a table's currently available files.

Runs are incremental: a later call with the same `output` reads only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.corpus import prepare_corpus
from reviewlens.operators.keyword_index import KeywordIndex
from reviewlens.plans.inputs import read_review_ratings, load_default_encoder
from reviewlens.sources import files
from reviewlens.sources.tables import TableReader
from reviewlens.streaming.ingest import DumpIngestJob, LatestRatingsJob
from reviewlens.streaming.monitor import ErrorMonitor
from reviewlens.streaming.search import (
    SearchRequestJob,
    StandingQueryJob,
    TermStatisticsJob,
)
from reviewlens.workspace import scratch_path


def stream_ingest_dump(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean incoming dump lines and append each record to the prepared table exactly once."""
    job = DumpIngestJob(spark, output or scratch_path(spark, "ingest"))
    return job.catch_up(TableReader(spark, folder).stream("dump_lines"))


def stream_latest_ratings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest rating per reviewer and product as rating lines arrive."""
    job = LatestRatingsJob(spark, output or scratch_path(spark, "ratings"))
    return job.catch_up(TableReader(spark, folder).stream("rating_lines"))


def stream_term_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each token's counts and IDF weight as reviews arrive."""
    tables = TableReader(spark, folder)
    job = TermStatisticsJob(
        spark, output or scratch_path(spark, "terms"), tables.read("stop_words")
    )
    return job.catch_up(tables.stream("reviews"))


def stream_standing_questions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the top ten reviews for each saved question as reviews arrive."""
    tables = TableReader(spark, folder)
    output = output or scratch_path(spark, "standing")
    job = StandingQueryJob(
        spark, output, tables.read("questions"), load_default_encoder(tables)
    )
    return job.catch_up(tables.stream("reviews")).select(
        "question_id", "rank", "review_id", "asin", "overall", "reviewer_id", "score"
    )


def stream_answer_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build or load the review index, then process each incoming search request exactly once."""
    tables = TableReader(spark, folder)
    output = output or scratch_path(spark, "answers")
    if files.exists(spark, f"{output}/index"):
        index = KeywordIndex.load(spark, f"{output}/index")
    else:
        corpus = prepare_corpus(tables.read_spread("reviews"))
        stop_words = tables.read("stop_words")
        index = KeywordIndex.build(corpus, stop_words, f"{output}/index", by_term=True)
    return SearchRequestJob(spark, output, index).catch_up(
        tables.stream("search_requests")
    )


def stream_rmse_by_month(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a model on the reviews once, then track its monthly RMSE on incoming ratings."""
    output = output or scratch_path(spark, "errors")
    job = ErrorMonitor.set_up(read_review_ratings(spark, folder), output)
    return job.catch_up(TableReader(spark, folder).stream("rating_lines"))
