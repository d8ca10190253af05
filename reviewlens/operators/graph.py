"""K-core filtering and connected components on the bipartite reviewer-product graph.

Both operators iterate aggregations and joins until convergence. Neither collects a node's
adjacency list, so high-degree products need no special handling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.dictionaries import ID_COLUMN, PRODUCT, REVIEWER
from reviewlens.operators.joins import TableSize, lookup, measure_size
from reviewlens.session import TASK_ROWS, limit
from reviewlens.workspace import materialize, materialize_to_parquet

# Once contraction leaves at most this many edges, a single task is faster than further shuffles.
_MAX_LOCAL_EDGES = 20_000
# K-core peeling first prunes chains at this step, then each time the step count doubles.
_CHAIN_PRUNING_START_STEP = 3


def filter_k_core(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Keep reviews in the k-core, the largest subgraph where each node has at least `k` neighbours.

    Adds `reviewer_degree` and `product_degree`, the distinct neighbour counts in the core. Edges
    are materialized once; each step only decrements the degrees of removed nodes' neighbours.
    """
    pairs = reviews.select(_node_id(REVIEWER).alias("a"), _node_id(PRODUCT).alias("b"))
    edges = materialize(pairs.dropna().distinct())
    symmetric_edges = _symmetrize_edges(edges)
    degrees = materialize(
        symmetric_edges.groupBy("node").agg(F.count("*").alias("degree"))
    )

    next_pruning_step = _CHAIN_PRUNING_START_STEP
    for step in count(1):
        to_remove = degrees.where(F.col("degree") < k).select("node")
        if not (size := measure_size(to_remove)).rows:
            break
        if step == next_pruning_step:
            degrees = _mark_cascading_removals(degrees, edges, k)
            next_pruning_step = 2 * step
            continue
        decrements = lookup(
            symmetric_edges, to_remove, "node", "left_semi", size
        ).select("partner", F.lit(-1))
        updates = degrees.where(F.col("degree") >= k).union(decrements)
        # Previously removed nodes have only decrements, so the filter excludes them again.
        remaining = (
            updates.groupBy("node")
            .agg(F.sum("degree").alias("degree"))
            .where("degree > 0")
        )
        degrees = materialize(remaining)

    for kind in ID_COLUMN:
        kind_degrees = degrees.where(F.col("node").startswith(kind[0])).toDF(
            "node", f"{kind}_degree"
        )
        reviews = lookup(
            reviews.withColumn("node", _node_id(kind)), kind_degrees, "node"
        ).drop("node")
    return reviews


def _node_id(kind: str) -> Column:
    """Prefix the id with its kind's initial, since reviewer and product ids may collide."""
    return F.concat(F.lit(kind[0]), ID_COLUMN[kind])


def _mark_cascading_removals(degrees: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Mark in bulk the nodes that would otherwise be removed one per step.

    A node of degree exactly `k` is removed as soon as any neighbour is. Each connected component
    of nodes with degree at most `k` is therefore kept or removed as a whole, so all of its nodes
    can be assigned its minimum degree.
    """
    candidates = degrees.where(F.col("degree") <= k)
    size = measure_size(candidates)
    for endpoint in edges.columns:
        edges = lookup(
            edges,
            candidates.select(F.col("node").alias(endpoint)),
            endpoint,
            "left_semi",
            size,
        )
    with_roots = find_component_roots(edges).follow(
        candidates.withColumn("root", F.col("node")), "root"
    )
    min_degrees = materialize(
        with_roots.groupBy("root").agg(F.min("degree").alias("degree"))
    )
    marked = lookup(with_roots.drop("degree"), min_degrees, "root", size=size).drop(
        "root"
    )
    return materialize(degrees.where(F.col("degree") > k).unionByName(marked))


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Label each `review_id` with its component's `component_id`, `n_reviewers` and `n_products`.

    Each reviewer and product uses its lowest `review_id` as its node id, so a component's lowest
    node is also its lowest `review_id`, which becomes the `component_id`.
    """
    edges = ratings = materialize(ratings.select("review_id", "reviewer_id", "asin"))
    for kind, column in ID_COLUMN.items():
        node_ids = ratings.groupBy(column).agg(F.min("review_id").alias(kind))
        edges = lookup(edges, materialize(node_ids), column).drop(column)
    edges = materialize(edges)

    roots = find_component_roots(edges.select(REVIEWER, PRODUCT).toDF("a", "b"))
    with_roots = roots.follow(edges.withColumn("root", F.col(PRODUCT)), "root")
    components = with_roots.groupBy("root").agg(
        F.min("review_id").alias("component_id"),
        F.count_if(F.col(REVIEWER) == F.col("review_id")).alias("n_reviewers"),
        F.count_if(F.col(PRODUCT) == F.col("review_id")).alias("n_products"),
    )
    return lookup(with_roots, materialize(components), "root").drop(
        "root", REVIEWER, PRODUCT
    )


@dataclass(frozen=True)
class Merges:
    """A partial mapping from each `node` to the `target` it is merged into."""

    table: DataFrame
    size: TableSize

    @classmethod
    def of(cls, table: DataFrame, size: TableSize | None = None) -> "Merges":
        # A checkpoint would keep the plan's size estimate, which is cubed by every step.
        table = materialize_to_parquet(table)
        return cls(table, size or measure_size(table))

    def follow(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the nodes in `column` with their targets, leaving unmapped nodes unchanged."""
        mapping = self.table.select(
            F.col("node").alias(column), F.col("target").alias("_moved")
        )
        joined = lookup(df, mapping, column, "left", self.size)
        return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")


def find_component_roots(edges: DataFrame) -> Merges:
    """Map each node to a root that uniquely identifies its connected component.

    Uses randomized contraction: each step merges every node into the minimum of its neighbourhood
    under a new random ordering. This removes a constant fraction of the nodes, so even a long
    chain takes only O(log n) steps (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    max_local_edges = min(_MAX_LOCAL_EDGES, limit(edges.sparkSession, TASK_ROWS))
    merge_history = []
    while edges.count() > max_local_edges:
        step = len(merge_history)
        # Order by id in the first step: low ids tend to have high degree and merge the most nodes.
        rank_a, rank_b = (
            F.xxhash64(F.lit(step), endpoint) if step else F.col(endpoint)
            for endpoint in "ab"
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("offer"),
            F.least(rank_a, rank_b).alias("order"),
        )
        merges = Merges.of(
            candidates.groupBy("node").agg(F.min_by("offer", "order").alias("target"))
        )
        merge_history.append(merges)
        contracted = merges.follow(merges.follow(edges, "a"), "b").where("a <> b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    roots = Merges.of(
        edges.coalesce(1)
        .mapInArrow(_resolve_local_components, edges.schema)
        .toDF("node", "target")
    )
    for prior_merges in reversed(merge_history):
        roots = Merges.of(roots.follow(prior_merges.table, "target"), prior_merges.size)
    return roots


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load a small graph into memory and emit an edge from each node to its component's root."""
    if not (buffered := list(batches)):
        return
    nodes = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in buffered]
    ).dictionary_encode()
    roots = find_min_reachable_nodes(
        nodes.indices.to_numpy().reshape(2, -1), len(nodes.dictionary)
    )
    yield pa.record_batch({"a": nodes.dictionary, "b": nodes.dictionary.take(roots)})


def find_min_reachable_nodes(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return each node's lowest reachable node, given zero-based `edges` of shape (2, n_edges)."""
    roots = np.arange(n_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (
        F.struct(F.col(x).alias("node"), F.col(y).alias("partner"))
        for x, y in ("ab", "ba")
    )
    return edges.select(F.inline(F.array(*directions)))
