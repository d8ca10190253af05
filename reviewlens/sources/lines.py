"""Read plain or gzipped text files as a DataFrame of lines tagged with their source file.

An input too large for one file may arrive as a `file_name=<name>/` partition folder of part
files, as written by Spark. The parts are treated as one file of that name, ordered by path.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.joins import lookup
from reviewlens.sources.tables import SPLIT_BYTES
from reviewlens.workspace import materialize, materialize_to_parquet

# Approximate gzip compression ratio for JSON text.
_GZIP_RATIO = 4


@dataclass(frozen=True)
class Listing:
    """Input file statistics computed from paths and sizes, without reading file contents."""

    total_bytes: int
    gzip_bytes: int
    huge_gzip_bytes: int
    fingerprint: int

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Listing":
        files_df = reader(spark).format("binaryFile").load(path)
        stats_df = files_df.agg(
            F.sum("length"),
            F.sum(F.when(F.col("path").endswith(".gz"), F.col("length"))),
            F.sum(F.when(_is_huge_gzip("path", "length"), F.col("length"))),
            F.bit_xor(F.xxhash64("path", "length")),
        )
        return cls(*(value or 0 for value in stats_df.first()))


def reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that loads a single file, a glob, or a folder recursively."""
    return spark.read.option("recursiveFileLookup", True)


def file_name() -> Column:
    """Return a column with the name of each row's source file."""

    def unescape(encoded: Column) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    path = F.col("_metadata.file_path")
    partition_value = F.regexp_extract(path, r"/file_name=([^/]+)/", 1)
    return (
        F.when(
            ~path.contains("/file_name="), unescape(F.substring_index(path, "/", -1))
        )
        .when(path.contains("/file_name=__HIVE_DEFAULT_PARTITION__/"), "")
        .otherwise(unescape(unescape(partition_value)))
        .alias("file_name")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `file_name` and `line` columns."""
    return _scan(spark, path)


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read `file_name`, 1-based `line_no`, `line`, and the columns added by one pass of `parse`.

    Lines are numbered within each file split, then offset by the line count of preceding splits.
    """
    split_key = ["file_name", "part", "start"]
    lines_df = materialize_to_parquet(parse(_scan(spark, path, *position())))
    stats_df = lines_df.groupBy(*split_key).agg(
        F.count("*").alias("n"), F.max("serial").alias("last")
    )
    running_total = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("part", "start")
    )
    offsets_df = materialize(
        stats_df.select(*split_key, (running_total - F.col("last")).alias("shift"))
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    data_columns = lines_df.drop(*split_key, "serial").columns
    return lookup(lines_df, offsets_df, split_key).select(
        "file_name", line_no, *data_columns
    )


def position() -> list[Column]:
    """Return the `part`, `start` and `serial` columns, which sort scanned rows in file order."""
    return [
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("serial"),
    ]


def _is_huge_gzip(path_col: str, size_col: str) -> Column:
    return F.col(path_col).endswith(".gz") & (F.col(size_col) > SPLIT_BYTES)


def _scan(spark: SparkSession, path: str, *extra_cols: Column) -> DataFrame:
    """Scan lines. Gzip is not splittable, so repartition few or huge gzip files for parallelism."""
    text_df = reader(spark).text(path)
    columns = [file_name(), F.col("value").alias("line"), *extra_cols]
    listing = Listing.of(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    if listing.huge_gzip_bytes:
        is_huge = _is_huge_gzip("_metadata.file_path", "_metadata.file_size")
        num_partitions = max(
            num_cores, _GZIP_RATIO * listing.huge_gzip_bytes // SPLIT_BYTES
        )
        repartitioned_df = (
            text_df.where(is_huge).select(columns).repartition(num_partitions)
        )
        return repartitioned_df.union(text_df.where(~is_huge).select(columns))
    if listing.gzip_bytes and listing.total_bytes < num_cores * SPLIT_BYTES:
        return text_df.select(columns).repartition(num_cores)
    return text_df.select(columns)
