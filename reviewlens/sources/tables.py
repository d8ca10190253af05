"""Read the Parquet tables in a data folder using their declared schemas."""

import math
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources import files

SCHEMAS = {
    "reviews": (
        "review_id bigint, category string, asin string, reviewer_id string, overall double,"
        " summary string, review_text string, unix_review_time bigint, review_time string,"
        " reviewer_name string, verified boolean, vote string,"
        " style struct<media_format:string,color:string>, image array<string>"
    ),
    "dump_lines": "file_name string, line_no bigint, line string",
    "rating_lines": "file_name string, line string",
    "search_requests": "request_id bigint, requested_at timestamp, question string",
    "questions": "question_id bigint, question string, search_method string, asker_id string",
    "stop_words": "word string",
    "encoder_tokens": "token string, vector array<float>",
    "reviewer_factors": "reviewer_id string, factors array<float>",
    "product_factors": "asin string, factors array<float>",
}

# Approximate input split size per task, and the usual size of a Parquet row group.
SPLIT_BYTES = 128 << 20
# At this many tasks per core, an underutilized final wave costs less than a shuffle.
_TASK_WAVE_THRESHOLD = 16


@dataclass(frozen=True)
class TableReader:
    """Reads `<folder>/<name>.parquet`, which may be one file or a folder of files."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning if needed so costly work like tokenizing uses every core."""
        return self._spread(self.read(name), name)

    def read_balanced(self, name: str) -> DataFrame:
        """Read and rebalance a table for work far costlier than a shuffle, such as writing vectors.

        The split count is rarely a multiple of the core count, which leaves most cores idle in the
        final task wave. Unless there are many waves, repartition evenly to the next multiple.
        """
        df = self.read(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_waves = max(1, math.ceil(df.rdd.getNumPartitions() / num_cores))
        return (
            df.repartition(num_waves * num_cores)
            if num_waves < _TASK_WAVE_THRESHOLD
            else df
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a table's files as they arrive, about four splits per core in each micro-batch."""
        batch_bytes = 4 * SPLIT_BYTES * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The file source accepts only folders and globs, so use a glob to also match a single file.
        path = f"{self.folder}/{{{name}}}.parquet"
        return self._spread(
            reader.option("maxBytesPerTrigger", batch_bytes).parquet(path), name
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition a table only if its file sizes suggest fewer row groups than cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        file_sizes = list(
            islice(files.iter_file_sizes(self.spark, self._path(name)), num_cores)
        )
        if len(file_sizes) < num_cores and sum(file_sizes) < num_cores * SPLIT_BYTES:
            return df.repartition(num_cores)
        return df
