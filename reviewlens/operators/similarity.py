"""Block-wise similarity join of query and item vectors that avoids a cross join.

Both tables have a `vector` column. Their other columns identify a row and are returned alongside
the `score`, so their names must not overlap, except for the join keys in `on`.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from reviewlens.functions.batches import map_batches
from reviewlens.functions.matchers import Matcher, Matches, get_initial_thresholds
from reviewlens.operators.joins import TableSize, explode_salts, lookup, measure_size
from reviewlens.session import (
    BLOCK_BYTES,
    limit,
    get_shuffle_partitions,
    choose_task_count,
)
from reviewlens.workspace import materialize

_MATCHER_INPUTS = ("vector", "floor", "excluded", "route")
_MIN_QUERIES_PER_TASK = 1024


def similarity_join(
    queries: DataFrame,
    items: DataFrame,
    matcher: Callable[[pa.Table], Matcher],
    query_size: TableSize,
    item_size: TableSize | None = None,
    on: Sequence[str] = (),
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the query-item pairs that share the join keys in `on` and are selected by `matcher`.

    If one side is small, it is broadcast and the other is scanned in place. Otherwise both are
    split into bounded-size blocks, and each task gets one block from each side. Omit `item_size`
    when the items are expensive to compute: they are then only measured if the query side is large.
    `excluded` has one id column from each side; its pairs are passed to the matcher as lists.

    If the items are broadcast, each query is scored against all of them at once. Its matches are
    then final and include their `rank` in the matcher's order.
    """
    spark = queries.sparkSession
    block_matcher = _BlockMatcher(
        matcher,
        [field for field in queries.schema if field.name not in _MATCHER_INPUTS],
        [field for field in items.schema if field.name not in (*_MATCHER_INPUTS, *on)],
    )
    if not on:
        can_broadcast_queries = excluded is None and query_size.fits_broadcast(spark)
        prefer_item_broadcast = (
            not can_broadcast_queries or query_size.rows >= _MIN_QUERIES_PER_TASK
        )
        if (
            prefer_item_broadcast
            and item_size is not None
            and item_size.fits_broadcast(spark)
        ):
            if excluded is not None:
                queries = _with_excluded(queries, items, excluded, [])
            num_partitions = choose_task_count(
                spark, query_size.rows, _MIN_QUERIES_PER_TASK
            )
            return block_matcher.scan_queries(
                queries.repartition(num_partitions), items
            )
        if can_broadcast_queries:
            return block_matcher.scan_items(queries, items)
    if item_size is None:
        items = materialize(items)
        item_size = measure_size(items)
    return block_matcher.scan_tiles(
        *_with_block_counts(queries, items, query_size, item_size, on), on, excluded
    )


def _with_block_counts(
    queries: DataFrame,
    items: DataFrame,
    query_size: TableSize,
    item_size: TableSize,
    on: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add the number of query blocks and item blocks per join key to both DataFrames."""
    spark = queries.sparkSession
    block_bytes = limit(spark, BLOCK_BYTES)
    queries_per_task = math.ceil(
        query_size.rows / (2 * spark.sparkContext.defaultParallelism)
    )
    queries_per_block = max(
        1,
        min(
            block_bytes // query_size.row_bytes,
            max(queries_per_task, _MIN_QUERIES_PER_TASK),
        ),
    )
    items_per_block = max(1, block_bytes // item_size.row_bytes)
    if not on:
        count_cols = {
            "_query_parts": F.lit(math.ceil(query_size.rows / queries_per_block) or 1),
            "_item_parts": F.lit(math.ceil(item_size.rows / items_per_block) or 1),
        }
        return queries.withColumns(count_cols), items.withColumns(count_cols)

    is_query = F.col("_is_query")
    block_counts = materialize(
        queries.select(*on, F.lit(True).alias("_is_query"))
        .union(items.select(*on, F.lit(False)))
        .groupBy(*on)
        .agg(
            F.ceil(F.count_if(is_query) / queries_per_block).alias("_query_parts"),
            F.ceil(F.count_if(~is_query) / items_per_block).alias("_item_parts"),
        )
        .where("_query_parts > 0 AND _item_parts > 0")
    )
    size = measure_size(block_counts)
    return lookup(queries, block_counts, on, size=size), lookup(
        items, block_counts, on, size=size
    )


@dataclass(frozen=True)
class _BlockMatcher:
    """Runs a matcher over blocks and converts the matched indices back into rows."""

    matcher: Callable[[pa.Table], Matcher]
    query_fields: list[StructField]
    item_fields: list[StructField]

    @property
    def schema(self) -> StructType:
        fields = [
            *self.query_fields,
            *self.item_fields,
            StructField("score", DoubleType()),
        ]
        return StructType(fields).toNullable()

    def scan_items(self, small_queries: DataFrame, items: DataFrame) -> DataFrame:
        broadcast_queries = _broadcast_table(small_queries)

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            thresholds = get_initial_thresholds(broadcast_queries.value)
            for block in map(pa.table, batches):
                matches = self.matcher(block).match(broadcast_queries.value, thresholds)
                yield from self._rows(matches, broadcast_queries.value, block)

        return map_batches(items, match_partition, self.schema)

    def scan_queries(self, queries: DataFrame, small_items: DataFrame) -> DataFrame:
        broadcast_items = _broadcast_table(small_items)

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = self.matcher(broadcast_items.value)
            for block in map(pa.table, batches):
                matches = matcher.match(block, get_initial_thresholds(block))
                yield from self._rows(
                    matches, block, broadcast_items.value, ranked=True
                )

        return queries.mapInArrow(
            match_partition, self.schema.add("rank", IntegerType())
        )

    def scan_tiles(
        self,
        queries: DataFrame,
        items: DataFrame,
        on: Sequence[str],
        excluded: DataFrame | None,
    ) -> DataFrame:
        query_block_id = F.pmod(
            F.xxhash64(*_field_names(self.query_fields)), "_query_parts"
        )
        item_block_id = F.pmod(
            F.xxhash64(*_field_names(self.item_fields)), "_item_parts"
        )
        items = items.withColumn("_item_part", item_block_id)
        queries = queries.withColumn("_query_part", query_block_id)
        queries = queries.withColumn("_item_part", explode_salts(F.col("_item_parts")))
        if excluded is not None:
            queries = _with_excluded(queries, items, excluded, [*on, "_item_part"])
        items = items.withColumn("_query_part", explode_salts(F.col("_query_parts")))

        def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches).combine_chunks()
            query_block = tile.filter(tile["_asks"])
            item_block = tile.filter(pc.invert(tile["_asks"]))
            if len(query_block) and len(item_block):
                matches = self.matcher(item_block).match(
                    query_block, get_initial_thresholds(query_block)
                )
                yield from self._rows(matches, query_block, item_block)

        tile_keys = [*on, "_query_part", "_item_part"]
        # Tiles are small but compute-heavy, so pin the partition count to prevent AQE coalescing.
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        return (
            queries.withColumn("_asks", F.lit(True))
            .unionByName(
                items.withColumn("_asks", F.lit(False)), allowMissingColumns=True
            )
            .drop("_query_parts", "_item_parts")
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(match_tile, self.schema)
        )

    def _rows(
        self,
        matches: Iterator[Matches],
        queries: pa.Table,
        items: pa.Table,
        ranked: bool = False,
    ) -> Iterator[pa.RecordBatch]:
        for batch in matches:
            yield from pa.table(
                {
                    name: queries[name].take(batch.queries)
                    for name in _field_names(self.query_fields)
                }
                | {
                    name: items[name].take(batch.items)
                    for name in _field_names(self.item_fields)
                }
                | {"score": pa.array(batch.scores, from_pandas=True)}
                | ({"rank": batch.ranks()} if ranked else {})
            ).to_batches()


def _broadcast_table(df: DataFrame) -> Broadcast:
    """Broadcast a table that `similarity_join` has already checked against the size limit."""
    return df.sparkSession.sparkContext.broadcast(df.toArrow().combine_chunks())


def _with_excluded(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, block_keys: list[str]
) -> DataFrame:
    """Add each query's `excluded` item ids, collected per item block to bound the list size."""
    (item_id_col,) = set(excluded.columns) & set(items.columns)
    (query_id_col,) = set(excluded.columns) - {item_id_col}
    pairs_with_block = lookup(
        excluded, items.select(item_id_col, *block_keys), item_id_col
    )
    exclusions = pairs_with_block.groupBy(query_id_col, *block_keys).agg(
        F.collect_set(item_id_col).alias("excluded")
    )
    return queries.join(exclusions, [query_id_col, *block_keys], "left")


def _field_names(fields: Sequence[StructField]) -> list[str]:
    return [field.name for field in fields]
