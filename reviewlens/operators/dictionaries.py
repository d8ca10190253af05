"""Dense integer indexes for reviewer and product ids, stored as a table to scale to any size."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.joins import TableSize, lookup, measure_size
from reviewlens.sources import files
from reviewlens.workspace import materialize

REVIEWER, PRODUCT = "reviewer", "product"
ID_COLUMN = {REVIEWER: "reviewer_id", PRODUCT: "asin"}
INDEX_COLUMN = {REVIEWER: "reviewer_index", PRODUCT: "asin_index"}


def count_ids(ratings: DataFrame) -> DataFrame:
    """Compute `n_ratings` per `kind` and `id`, covering reviewers and products in one pass."""
    id_structs = [
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
        for kind, column in ID_COLUMN.items()
    ]
    exploded_ids = ratings.select(F.inline(F.array(*id_structs)))
    return exploded_ids.groupBy("kind", "id").agg(F.count("*").alias("n_ratings"))


@dataclass(frozen=True)
class IdDictionaries:
    """Id-to-index mappings. `entries` has `kind`, `id`, `n_ratings` and `idx` (from 0 per kind)."""

    entries: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> "IdDictionaries":
        """Index each kind's ids by descending rating count, breaking ties in code-point order."""
        return cls(_assign_indices(count_ids(ratings)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IdDictionaries":
        """Read dictionaries written by `save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write both dictionaries to a new directory."""
        files.publish_table(self.entries, path)

    @cached_property
    def size(self) -> TableSize:
        return measure_size(self.entries)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `reviewer_index` and `asin_index`. Rows with an unknown id are dropped."""
        for kind, column in ID_COLUMN.items():
            df = lookup(df, self._side(kind), column, size=self.size)
        return df

    def decode(self, df: DataFrame) -> DataFrame:
        """Add `reviewer_id` and `asin` to rows that have only the two indexes."""
        for kind, column in INDEX_COLUMN.items():
            df = lookup(df, self._side(kind), column, size=self.size)
        return df

    def additions(self, ratings: DataFrame) -> DataFrame:
        """Return entries for the new ids in `ratings`, indexed after the existing ones."""
        new_ids = count_ids(ratings).join(self.entries, ["kind", "id"], "left_anti")
        # Safe to broadcast: one row per kind.
        offsets = F.broadcast(
            self.entries.groupBy("kind").agg(F.count("*").alias("taken"))
        )
        indexed = _assign_indices(materialize(new_ids)).join(offsets, "kind", "left")
        global_index = F.col("idx") + F.coalesce("taken", F.lit(0))
        return indexed.withColumn("idx", global_index).drop("taken")

    def _side(self, kind: str) -> DataFrame:
        return self.entries.where(F.col("kind") == kind).select(
            F.col("id").alias(ID_COLUMN[kind]), F.col("idx").alias(INDEX_COLUMN[kind])
        )


def _assign_indices(counts: DataFrame) -> DataFrame:
    """Assign indexes with a distributed sort: number rows per partition, then add an offset."""
    sorted_df = materialize(
        counts.orderBy("kind", F.desc("n_ratings"), "id").withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    # At most one row per kind and partition, so both the window and the broadcast are small.
    partition_stats = sorted_df.groupBy("kind", "part").agg(
        F.count("*").alias("n"), F.max("serial").alias("last")
    )
    running_count = F.sum("n").over(Window.partitionBy("kind").orderBy("part"))
    offsets = partition_stats.select(
        "kind", "part", (running_count - 1 - F.col("last")).alias("shift")
    )
    return materialize(
        sorted_df.join(F.broadcast(offsets), ["kind", "part"]).select(
            "kind", "id", "n_ratings", (F.col("serial") + F.col("shift")).alias("idx")
        )
    )
