"""Base classes for streaming jobs.

Late data is never dropped, so there are no watermarks. Results do not depend on micro-batch
boundaries, and a job restarted on the same folder resumes from its checkpoint.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewlens.sources.increments import IncrementalTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, for example with `processingTime="1 minute"`."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that connects the input stream to the job's sink."""


class MergingStreamJob(StreamJob):
    """A job that reduces each micro-batch independently and appends it to an `IncrementalTable`.

    The table is the only state, so a batch's cost depends on its size rather than on the history.
    Writes are idempotent: a batch replayed after a failure has the same name and is skipped.
    """

    key: tuple[str, ...] = ()

    def result(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> IncrementalTable:
        return IncrementalTable(
            self.spark, f"{self.folder}/table", self._merge, self.key
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        add_increment = self._table.writer()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            add_increment(self._reduce(batch_df), f"batch{batch_id}")

        return stream_df.writeStream.foreachBatch(write_batch)

    @abstractmethod
    def _reduce(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial result for one micro-batch."""

    @abstractmethod
    def _merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge a union of partial results into one result with the same columns."""
