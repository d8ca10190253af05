"""A directed graph that is partitioned once for iterative propagation of amounts along its edges.

A regular node's adjacency list is a single row, co-partitioned with its aggregated amount, so each
iteration shuffles only sums and never edges. A *hub* has too many edges for one row, so its edges
stay distributed across tasks and the hub amounts are sent to those tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.rows import broadcast_if_small
from reviewlens.operators.joins import lookup
from reviewlens.session import TASK_ROWS, limit, choose_task_count
from reviewlens.workspace import (
    create_non_adaptive_session,
    bind_to_session,
    materialize,
    materialize_to_parquet,
)

# A node is a hub if its out-degree exceeds the per-task row limit divided by this value.
_LISTS_PER_TASK = 8


@dataclass(frozen=True)
class LinkGraph:
    """Adjacency `lists` for regular nodes, plus any `hubs` and their `hub_edges`."""

    lists: DataFrame
    hubs: DataFrame | None = None
    hub_edges: DataFrame | None = None

    @classmethod
    def of(cls, edges: DataFrame) -> "LinkGraph":
        """Build a graph from numeric `node` -> `next` edges. The input is scanned repeatedly."""
        spark = edges.sparkSession
        # Use at least two partitions: Spark would reshuffle a single one on every iteration.
        session = create_non_adaptive_session(
            spark, max(2, choose_task_count(spark, edges.count(), 50_000))
        )
        is_hub = F.col("count") > limit(spark, TASK_ROWS) / _LISTS_PER_TASK
        hubs = materialize_to_parquet(edges.groupBy("node").count().where(is_hub))
        non_hub_edges = bind_to_session(
            lookup(edges, hubs, "node", "left_anti"), session
        )
        adjacency_lists = (
            non_hub_edges.repartition("node")
            .groupBy("node")
            .agg(F.collect_list("next").alias("to"))
        )
        adjacency_lists = materialize(adjacency_lists.sortWithinPartitions("node"))
        if hubs.isEmpty():
            return cls(adjacency_lists)
        hub_edges = materialize_to_parquet(lookup(edges, hubs, "node"))
        return cls(
            adjacency_lists,
            bind_to_session(hubs, session),
            bind_to_session(hub_edges, session),
        )

    def place(self, amounts: DataFrame) -> DataFrame:
        """Sum `amount` by `node`, co-partitioning the result with the adjacency lists."""
        return _sum_amounts_by_node(bind_to_session(amounts, self.lists.sparkSession))

    def move(self, partitioned_amounts: DataFrame, fraction: float) -> DataFrame:
        """Split `fraction` of each node's amount across its out-edges and sum by destination."""
        outgoing = partitioned_amounts.withColumn(
            "amount", fraction * F.col("amount")
        ).hint("merge")
        contributions = self.lists.join(outgoing, "node").selectExpr(
            "to", "amount / size(to) AS amount"
        )
        contributions = contributions.selectExpr("explode(to) AS node", "amount")
        if self.hubs is not None:
            hub_amounts = broadcast_if_small(
                materialize(outgoing.join(self.hubs, "node", "left_semi"))
            )
            hub_contributions = self.hub_edges.join(hub_amounts, "node")
            contributions = contributions.union(
                hub_contributions.selectExpr("next", "amount / count")
            )
        return _sum_amounts_by_node(contributions)


def _sum_amounts_by_node(amounts: DataFrame) -> DataFrame:
    return materialize(amounts.groupBy("node").agg(F.sum("amount").alias("amount")))
