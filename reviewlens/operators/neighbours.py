"""Exact and approximate nearest neighbour search by dot product or cosine similarity.

Each input has its id in the first column and a dense or sparse `vector`. Both are scanned more
than once, so they should be cheap to read. Results contain the two ids, `score` and `rank`.

Tasks skip items that cannot enter a query's top k. When the items are too many for one task, they
are partitioned into `Cells`, and each query probes only the cells that could improve its results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.matchers import NearestNeighborMatcher
from reviewlens.functions.vectors import norm
from reviewlens.operators.cells import LARGEST_NORM_CELL, Cells
from reviewlens.operators.joins import TableSize, measure_size
from reviewlens.operators.ordering import top_per_group
from reviewlens.operators.similarity import similarity_join
from reviewlens.workspace import materialize

# Routing a query to a cell costs about as much as scoring this many 10-dimensional vectors.
_CELL_ROWS = 32_768
_PILOT_QUERIES = 128


def find_nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    cosine: bool = False,
    within: Sequence[str] = (),
    excluded: DataFrame | None = None,
    cell_rows: int = _CELL_ROWS,
) -> DataFrame:
    """Find the exact top `k` items for each query, breaking ties by item id.

    Candidates must match the query on the `within` columns, and id pairs in `excluded` are
    skipped. When both tables are large, a query probes the largest-norm items, then its own cell,
    then the rest. Cells whose upper bound is below the current k-th score are pruned.
    """
    search = _Search.between(queries, items, k, cosine, within, excluded)
    spark = queries.sparkSession
    if within and search.item_size.fits_broadcast(spark):
        group_key = F.to_json(F.struct(*within))
        routed_queries = queries.dropna(subset=within).withColumn(
            "route", F.array(group_key)
        )
        cell_items = items.withColumn("cell", group_key).drop(*within)
        return search.best(replace(search, within=()).visit(routed_queries, cell_items))
    if search.query_size.fits_broadcast(spark) or search.item_size.fits_broadcast(
        spark
    ):
        return search.best(search.candidates(queries, items))

    largest_norm_count = 0 if cosine else cell_rows
    cells = Cells.build(
        items, search.item_size, search.cell_count(cell_rows), largest_norm_count
    )
    probe_rounds = [
        cells.within_reach(cosine, only_closest=True),
        cells.within_reach(cosine),
    ]
    if largest_norm_count:
        probe_rounds.insert(0, F.lit([LARGEST_NORM_CELL]))

    initial_state = {
        "floor": F.lit(None).cast("double"),
        "visited": F.array().cast("array<int>"),
    }
    query_state = queries.withColumns(initial_state)
    top_k = None
    for probe_cells in probe_rounds:
        routed_queries = materialize(
            query_state.withColumn("route", F.array_except(probe_cells, "visited"))
        )
        candidates = search.visit(routed_queries.drop("visited"), cells.members)
        top_k = materialize(
            search.best(
                candidates if top_k is None else candidates.union(top_k.drop("rank"))
            )
        )
        kth_results = top_k.where(F.col("rank") == k)
        thresholds = kth_results.select(
            *search.query_key, F.col("score").alias("floor")
        )
        query_state = routed_queries.select(
            *queries.columns, F.concat("visited", "route").alias("visited")
        )
        query_state = query_state.join(thresholds, search.query_key, "left")
    return top_k


def find_approximate_nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    cosine: bool = False,
    recall: float = 0.97,
    weight: str | None = None,
    cell_rows: int | None = None,
) -> DataFrame:
    """Find the approximate top `k` items for each query at roughly the target `recall`.

    Scores are exact. A pilot sample of queries, optionally weighted by the `weight` column, is
    scored against all items to estimate how many of the closest cells must be probed to reach
    `recall` on this data. All other queries probe that many. By default the cell count is about
    the square root of the item count, so the fraction of pairs scored falls as the data grows.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"the recall must be above 0 and at most 1, not {recall}")
    sampled_queries = _sample_pilot_queries(queries, weight)
    queries = queries.select(queries.columns[0], "vector")
    search = _Search.between(queries, items, k, cosine)
    cell_count = search.cell_count(cell_rows or math.isqrt(search.item_size.rows) + 1)
    if not cell_count:
        return search.best(search.candidates(queries, items))

    cells = Cells.build(items, search.item_size, cell_count, count_zeros=not cosine)
    pilot = materialize(sampled_queries.select(*queries.columns))
    pilot_search = replace(search, query_size=measure_size(pilot))
    pilot_results = materialize(
        pilot_search.best(pilot_search.candidates(pilot, cells.members))
    )
    pilot_routes = pilot.select(
        search.query_id, cells.closest(cell_count).alias("route")
    )
    cell_rank = F.array_position("route", F.col("cell"))
    required_probes = pilot_results.join(pilot_routes, search.query_id).agg(
        F.percentile_approx(cell_rank, recall)
    )
    route = cells.closest(required_probes.first()[0] or cell_count, at_least=k)

    remaining_queries = queries.join(
        F.broadcast(pilot.select(search.query_id)), search.query_id, "left_anti"
    )
    candidates = search.visit(
        materialize(remaining_queries.withColumn("route", route)), cells.members
    )
    return search.best(candidates).unionByName(pilot_results.drop("cell"))


def prune_items_by_norm(
    queries: DataFrame, items: DataFrame, k: int, recall: float
) -> DataFrame:
    """Drop low-norm items while retaining roughly the target `recall` of top-`k` dot products.

    The norm threshold is estimated by scoring a pilot sample of queries against all items.
    """
    pilot = materialize(_sample_pilot_queries(queries))
    pilot_search = _Search.between(pilot, items, k, False)
    items_with_norm = items.withColumn(
        "length", norm(F.col("vector").cast("array<double>"))
    )
    pilot_results = pilot_search.best(pilot_search.candidates(pilot, items_with_norm))
    # Retain one query's full top k regardless of recall, so enough items remain for every query.
    min_norm_per_query = F.min("length").over(Window.partitionBy(pilot_search.query_id))
    threshold_expr = F.least(
        F.percentile_approx("length", 1 - recall), F.max("shortest")
    )
    threshold = (
        pilot_results.withColumn("shortest", min_norm_per_query)
        .agg(threshold_expr)
        .first()[0]
    )
    return materialize(
        items_with_norm.where(F.col("length") >= (threshold or 0)).drop("length")
    )


def drop_self_matches(neighbours: DataFrame, k: int) -> DataFrame:
    """Remove self-matches from the top `k + 1` results of a self-join and keep the top `k`."""
    query_id, item_id = neighbours.columns[:2]
    non_self_matches = neighbours.where(F.col(query_id) != F.col(item_id))
    return top_per_group(non_self_matches, [query_id], [F.desc("score"), item_id], k)


def _sample_pilot_queries(queries: DataFrame, weight: str | None = None) -> DataFrame:
    """Return a deterministic hash-based sample, optionally weighted by the `weight` column."""
    uniform_draw = (F.pmod(F.xxhash64(queries.columns[0]), 1 << 40) + 1) / (1 << 40)
    return queries.orderBy(
        -F.log(uniform_draw) / (F.col(weight) if weight else 1)
    ).limit(_PILOT_QUERIES)


@dataclass(frozen=True)
class _Search:
    """Configuration shared by all passes of one search."""

    query_id: str
    item_id: str
    query_size: TableSize
    item_size: TableSize
    k: int
    cosine: bool
    within: Sequence[str] = ()
    excluded: DataFrame | None = None

    @classmethod
    def between(cls, queries: DataFrame, items: DataFrame, *options) -> "_Search":
        return cls(
            queries.columns[0],
            items.columns[0],
            measure_size(queries),
            measure_size(items),
            *options,
        )

    @property
    def query_key(self) -> list[str]:
        return [self.query_id, *self.within]

    def cell_count(self, cell_rows: int) -> int:
        """Choose the number of cells.

        Assigning items costs as much as one query per cell, so small query sets use fewer cells.
        """
        return math.ceil(
            min(self.item_size.rows / cell_rows, 4 * math.sqrt(self.query_size.rows))
        )

    def candidates(
        self, queries: DataFrame, items: DataFrame, *join_keys: str
    ) -> DataFrame:
        matcher = partial(
            NearestNeighborMatcher, k=self.k, item_id=self.item_id, cosine=self.cosine
        )
        sizes = (self.query_size, self.item_size)
        return similarity_join(
            queries, items, matcher, *sizes, [*self.within, *join_keys], self.excluded
        )

    def visit(self, routed_queries: DataFrame, cell_items: DataFrame) -> DataFrame:
        """Return candidates from the cells listed in each query's `route`."""
        if self.item_size.fits_broadcast(routed_queries.sparkSession):
            return self.candidates(routed_queries, cell_items).drop("cell")
        probes = routed_queries.withColumn("cell", F.explode("route")).drop("route")
        return self.candidates(probes, cell_items, "cell").drop("cell")

    def best(self, candidates: DataFrame) -> DataFrame:
        if "rank" in candidates.columns:
            return candidates
        return top_per_group(
            candidates, self.query_key, [F.desc("score"), self.item_id], self.k
        )
