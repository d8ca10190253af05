"""Word embedding lookup and mean pooling over documents."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.functions.batches import (
    BatchFunction,
    get_list_lengths,
    map_lists,
    matrix_to_lists,
    get_parent_indices,
)
from reviewlens.functions.string_index import StringIndex
from reviewlens.functions.vectors import segment_sum
from reviewlens.operators.joins import TableSize, lookup, measure_size, row_bytes
from reviewlens.operators.neighbours import find_nearest, drop_self_matches
from reviewlens.session import BROADCAST_BYTES, limit
from reviewlens.sources import files
from reviewlens.workspace import materialize, materialize_to_parquet


class BagSums(NamedTuple):
    """Token counts and vector sums for each bag of tokens in a batch, plus bag counts per row."""

    bags_per_row: np.ndarray
    n_tokens: np.ndarray
    known_tokens: np.ndarray
    sums: np.ndarray

    def means(self) -> np.ndarray:
        """Return the mean vector of each bag's in-vocabulary tokens."""
        return self.sums / np.maximum(self.known_tokens, 1)[:, None]


@dataclass(frozen=True)
class WordVectors:
    """An embedding `table` with one `vector` per `token`, trained on a corpus or pretrained."""

    table: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordVectors":
        """Read vectors written by `save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the table to a new folder."""
        files.publish_table(self.table, path)

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Replace `tokens` with the mean `vector` of the in-vocabulary tokens."""
        return self.add_up(
            _as_one_bag(documents),
            "vector array<double>",
            lambda bags: {"vector": matrix_to_lists(bags.means())},
        )

    def embed(self, documents: DataFrame) -> DataFrame:
        """Replace `tokens` with `n_tokens`, `known_tokens` and the mean `vector` of all tokens.

        Out-of-vocabulary tokens count as zero vectors, as they do in MLlib.
        """

        def build_columns(bags: BagSums) -> dict[str, pa.Array]:
            vectors = matrix_to_lists(bags.sums / np.maximum(bags.n_tokens, 1)[:, None])
            return {
                "n_tokens": bags.n_tokens,
                "known_tokens": bags.known_tokens,
                "vector": vectors,
            }

        output_schema = "n_tokens int, known_tokens int, vector array<double>"
        return self.add_up(_as_one_bag(documents), output_schema, build_columns)

    def add_up(
        self,
        df: DataFrame,
        output_schema: str | StructType,
        build_columns: Callable[[BagSums], Mapping[str, pa.Array]],
    ) -> DataFrame:
        """Sum the vectors of each token list in `bags`, replacing it with `build_columns`' output.

        The embedding table is broadcast if it fits. Otherwise only the tokens most frequent in
        `df` are broadcast, and the remaining vectors are joined to each row.
        """
        if self._size.fits_broadcast(df.sparkSession):
            broadcast_vectors = self._whole
        else:
            df, broadcast_vectors = self._fetch_rare(df)

        def make_batch_function() -> BatchFunction:
            tokens, matrix = broadcast_vectors.value
            index = StringIndex(tokens)
            return lambda batch: build_columns(_sum_bags(batch, index, matrix))

        return map_lists(df, ["bags", "_rare"], output_schema, make_batch_function)

    def similar_words(self, words: DataFrame, k: int = 10) -> DataFrame:
        """Return the `k` most cosine-similar other tokens for each known `token` in `words`."""
        queries = materialize(
            self._vectors.join(words.select("token").distinct(), "token")
        )
        candidates = self._vectors.withColumnRenamed("token", "neighbour")
        neighbours = drop_self_matches(
            find_nearest(queries, candidates, k + 1, cosine=True), k
        )
        return neighbours.withColumn(
            "score", F.greatest(F.least("score", F.lit(1.0)), F.lit(-1.0))
        )

    @property
    def _vectors(self) -> DataFrame:
        return self.table.select("token", "vector")

    @cached_property
    def _size(self) -> TableSize:
        return measure_size(self._vectors)

    @cached_property
    def _whole(self) -> Broadcast:
        return self.table.sparkSession.sparkContext.broadcast(
            _to_embedding_matrix(self._vectors.toArrow())
        )

    def _fetch_rare(self, df: DataFrame) -> tuple[DataFrame, Broadcast]:
        rows = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        row_tokens = rows.select(
            "_row", F.explode(F.array_distinct(F.flatten("bags"))).alias("token")
        )
        # Parquet gives the planner size statistics, so a small token list can be joined without
        # shuffling the vectors.
        token_counts = materialize_to_parquet(
            row_tokens.groupBy("token").agg(F.count("*").alias("occurrences"))
        )
        used_vectors = materialize(token_counts.join(self._vectors, "token"))
        is_common = _is_common(used_vectors)

        rare_vectors = used_vectors.where(~is_common).drop("occurrences")
        if not (size := measure_size(rare_vectors)).fits_broadcast(df.sparkSession):
            # Filter out common tokens first: they make up nearly all rows, and the join would
            # shuffle them only to drop them.
            common_tokens = F.broadcast(used_vectors.where(is_common).select("token"))
            row_tokens = row_tokens.join(common_tokens, "token", "left_anti")
        row_vectors = lookup(row_tokens, rare_vectors, "token", size=size)
        entries = F.collect_list(F.struct("token", "vector")).alias("_rare")
        enriched = rows.join(
            row_vectors.groupBy("_row").agg(entries), "_row", "left"
        ).drop("_row")
        width = self._vectors.select(F.array_size("vector")).first()[0]
        common_vectors = _to_embedding_matrix(
            used_vectors.where(is_common).toArrow(), width
        )
        return enriched, df.sparkSession.sparkContext.broadcast(common_vectors)


def _is_common(tokens: DataFrame) -> Column:
    """Return a predicate for the most frequent tokens that together fit the broadcast limit.

    The cutoff comes from a log-scale histogram of `occurrences` with at most 512 buckets.
    """
    bucket = F.floor(8 * F.log2("occurrences"))
    histogram = sorted(
        tokens.groupBy(bucket).agg(F.sum(row_bytes(tokens.schema))).collect(),
        reverse=True,
    )
    remaining_bytes = limit(tokens.sparkSession, BROADCAST_BYTES)
    for bucket_id, bucket_bytes in histogram:
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return bucket > bucket_id
    return F.lit(True)


def _as_one_bag(documents: DataFrame) -> DataFrame:
    return documents.withColumn("bags", F.array("tokens")).drop("tokens")


def _to_embedding_matrix(
    table: pa.Table, width: int = 0
) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of `table` and an embedding matrix with one row per token."""
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["token"].combine_chunks(), values.reshape(
        len(table), -1 if len(table) else width
    )


def _sum_bags(
    batch: pa.RecordBatch, token_index: StringIndex, matrix: np.ndarray
) -> BagSums:
    sources = [(token_index, matrix)]
    if "_rare" in batch.column_names:
        rare_table = pa.Table.from_struct_array(batch["_rare"].flatten())
        rare_tokens, vectors = _to_embedding_matrix(rare_table, matrix.shape[1])
        sources.append((StringIndex(rare_tokens), vectors))

    bags = batch["bags"].flatten()
    lengths = get_list_lengths(bags)
    known_counts, sums = 0, 0
    for index, vectors in sources:
        positions = index.places(bags.flatten())
        match_counts = np.bincount(
            get_parent_indices(lengths)[positions >= 0], minlength=len(bags)
        )
        subtotals = segment_sum(vectors, positions[positions >= 0], match_counts)
        known_counts = known_counts + match_counts
        sums = np.add(sums, subtotals, out=subtotals)
    return BagSums(
        get_list_lengths(batch["bags"]), np.int32(lengths), np.int32(known_counts), sums
    )
