"""Streaming ingestion of dump lines and rating lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reviewlens.operators.corpus import has_text, with_text
from reviewlens.operators.merging import PAIR_KEY, latest_ratings
from reviewlens.sources.dumps import type_lines
from reviewlens.sources.ratings import valid_ratings
from reviewlens.streaming.base import MergingStreamJob, StreamJob

_PREPARED_COLUMNS = ("file_name", "line_no", "asin", "reviewer_id", "overall", "text")
_SINK_SCHEMA = (
    "file_name string, line_no bigint, asin string, reviewer_id string, overall double,"
    " text string, line string, is_record boolean"
)


class DumpIngestJob(StreamJob):
    """Appends incoming records with text to the prepared table, and quarantines malformed lines.

    Both are partitions of one file sink, so its log commits them atomically and exactly once.
    """

    def result(self) -> DataFrame:
        return self._written().where("is_record").select(*_PREPARED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the lines that could not be parsed as records."""
        return (
            self._written()
            .where("NOT is_record")
            .select("file_name", "line_no", "line")
        )

    def _written(self) -> DataFrame:
        return self.spark.read.schema(_SINK_SCHEMA).parquet(f"{self.folder}/table")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_malformed = ~F.col("is_record")
        filtered_df = with_text(type_lines(stream_df).where(is_malformed | has_text()))
        output_df = filtered_df.select(
            *_PREPARED_COLUMNS,
            F.when(is_malformed, F.col("line")).alias("line"),
            "is_record",
        )
        writer = output_df.writeStream.format("parquet").partitionBy("is_record")
        return writer.option("path", f"{self.folder}/table")


class LatestRatingsJob(MergingStreamJob):
    """Upserts the latest rating per reviewer and product; an older rating never overwrites it."""

    key = PAIR_KEY

    def _reduce(self, batch_df: DataFrame) -> DataFrame:
        return valid_ratings(batch_df)

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        return latest_ratings(partials_df)
