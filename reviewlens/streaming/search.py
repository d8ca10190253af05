"""Streaming search jobs for incoming reviews and search requests."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reviewlens.operators.corpus import REVIEW_FIELDS, prepare_corpus, tokenize
from reviewlens.operators.encoders import SentenceEncoder
from reviewlens.operators.keyword_index import KeywordIndex
from reviewlens.operators.search import RELEVANCE_RANKING, sentence_search
from reviewlens.operators.tfidf import (
    add_statistics,
    inverse_document_frequency,
    term_statistics,
    without_stop_words,
)
from reviewlens.sources import files
from reviewlens.streaming.base import MergingStreamJob, StreamJob
from reviewlens.workspace import materialize

_REQUEST_HITS_SCHEMA = (
    "request_id bigint, rank int, review_id bigint, asin string, overall double,"
    " reviewer_id string, score double"
)


class TermStatisticsJob(MergingStreamJob):
    """Incrementally updates each token's `occurrences`, `df` and `idf` as reviews arrive.

    Each review changes every weight, so only counts are stored and `idf` is computed at read time.
    """

    def __init__(self, spark: SparkSession, folder: str, stop_words: DataFrame):
        super().__init__(spark, folder)
        self._stop_words = stop_words

    def result(self) -> DataFrame:
        stats_df = super().result()
        n_documents = stats_df.where(F.col("term").isNull()).agg(F.sum("df")).scalar()
        return without_stop_words(
            stats_df.dropna(subset="term"), self._stop_words
        ).select(
            F.col("term").alias("token"),
            "occurrences",
            "df",
            inverse_document_frequency(n_documents).alias("idf"),
        )

    def _reduce(self, batch_df: DataFrame) -> DataFrame:
        return term_statistics(tokenize(prepare_corpus(batch_df).select("text")))

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        return add_statistics(partials_df)


class StandingQueryJob(MergingStreamJob):
    """Maintains the top-k sentence search results for saved questions as reviews arrive.

    A review outside its own batch's top k can never be in the global top k, so only each
    batch's hits are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        questions: DataFrame,
        encoder: SentenceEncoder,
    ):
        super().__init__(spark, folder)
        self._questions = questions
        self._encoder = encoder

    def _reduce(self, batch_df: DataFrame) -> DataFrame:
        return sentence_search(prepare_corpus(batch_df), self._questions, self._encoder)

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        return RELEVANCE_RANKING.rank_scores(
            partials_df.select("question_id", *REVIEW_FIELDS, "score")
        )


class SearchRequestJob(StreamJob):
    """Queries a saved keyword index once per `request_id`, appending hits as JSON Lines.

    A request may be redelivered at any time, so seen IDs stay in Spark's state store.
    """

    def __init__(self, spark: SparkSession, folder: str, index: KeywordIndex):
        super().__init__(spark, folder)
        self._index = index

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(_REQUEST_HITS_SCHEMA)
            .json(f"{self.folder}/hits")
            .drop("batch")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        requests_df = stream_df.select("request_id", "question")
        pre_deduped_df = requests_df.mapInArrow(
            _deduplicate_batches, requests_df.schema
        )
        return pre_deduped_df.dropDuplicates(["request_id"]).writeStream.foreachBatch(
            self._answer
        )

    def _answer(self, batch_df: DataFrame, batch_id: int) -> None:
        # Fully consume the batch, even on replay, or the state store will not commit.
        requests_df = materialize(batch_df)
        path = f"{self.folder}/hits/batch={batch_id}"
        if not files.exists(self.spark, path):
            with files.publishing(self.spark, path) as staging_path:
                self._index.answer(requests_df).write.json(
                    staging_path, ignoreNullFields=False
                )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side, as streaming `dropDuplicates` sends all copies of a key to one task."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()
