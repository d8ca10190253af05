"""Group near-duplicate documents using LSH over banded min-max signatures.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a bucket
are then linked without enumerating all pairs in the bucket:

1. Compare each member with the bucket's smallest node, its pivot. This resolves groups of
   near-identical texts. Buckets with the same pivot mostly overlap and are treated as one group.
2. In groups that still span several components, prune members with too many unique shingles to
   meet the similarity threshold. This resolves texts that only share a passage.
3. Compare the rest exactly, in bounded-size block pairs that each return only a spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.minmax_hashing import SKETCH_SCHEMA, SimilarityConfig
from reviewlens.llm.rows import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key,
    named,
    unwrap_rows,
    wrap_rows,
)
from reviewlens.llm.texts import Texts, map_texts, rebatch_by_text_size
from reviewlens.operators.graph import (
    Merges,
    find_component_roots,
    find_min_reachable_nodes,
)
from reviewlens.operators.ordering import first_per_group
from reviewlens.session import TASK_ROWS, limit
from reviewlens.workspace import materialize_to_parquet

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()

# Blocks are compared in pairs. Each holds up to about this many texts, or fewer if they are long.
_TEXTS_PER_BLOCK = 96
_BLOCKS_PER_TASK = 8


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return only `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size
    forms one shingle; a null or blank text has none and is never linked. Every edge is verified on
    the full shingle sets. `component_id` is the smallest `doc_id` in the connected component, and
    `kept` is true if it equals the row's id. Duplicate rows get the same result, and rows that
    share only an id are separate documents. `component_id` is null only if all its ids are null.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    with_components = _assign_components(documents, config)
    is_kept = F.col("doc_id").eqNullSafe(F.col("leader.doc_id"))
    return with_components.select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `group_near_duplicates` component.

    All columns are preserved. Texts without words are retained, but only once per id.
    """
    is_leader = (F.col("id") == F.col("leader.id")) & (
        F.col("variant") == F.col("leader.variant")
    )
    key_counts = (
        _assign_components(documents, config)
        .groupBy(*DOCUMENT_KEY, is_leader.alias("leads"))
        .count()
    )
    duplicate_keys = materialize_to_parquet(
        key_counts.where("NOT leads OR count > 1").drop("count")
    )
    wrapped = wrap_rows(documents, **document_key())
    unique_leaders = unwrap_rows(
        wrapped.join(broadcast_if_small(duplicate_keys), DOCUMENT_KEY, "left_anti")
    )
    if (duplicate_leader_keys := duplicate_keys.where("leads")).isEmpty():
        return unique_leaders
    duplicate_leaders = wrapped.join(
        broadcast_if_small(duplicate_leader_keys), DOCUMENT_KEY, "left_semi"
    )
    return unique_leaders.union(
        unwrap_rows(
            first_per_group(duplicate_leaders, DOCUMENT_KEY, [F.to_json("row")])
        )
    )


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, `doc_id`, `n_shingles` and component representative (`leader`)."""
    texts = documents.select("doc_id", "text", *named(document_key()))
    with_sketch = texts.withColumn(
        "sketch", map_texts(config.sketch, SKETCH_SCHEMA, "text")
    )
    sketches = materialize_to_parquet(
        with_sketch.select("doc_id", *DOCUMENT_KEY, "sketch.*")
    )
    distinct_sketches = first_per_group(
        sketches.where("n_shingles > 0"), ["digest"], DOCUMENT_KEY
    )
    nodes = materialize_to_parquet(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    key_struct = F.struct(*DOCUMENT_KEY, "doc_id")
    merged = _find_connected_components(nodes, texts, config).follow(
        nodes.drop("buckets"), "node"
    )
    leaders = materialize_to_parquet(
        merged.groupBy("node").agg(F.min(key_struct).alias("leader"))
    )
    leader_by_digest = merged.join(leaders, "node").select("digest", "leader")
    return sketches.join(leader_by_digest, "digest", "left").withColumn(
        "leader", F.coalesce("leader", key_struct)
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> Merges:
    """Find connected components over the verified edges between nodes that share a bucket."""
    pivot_groups = materialize_to_parquet(_stars(nodes))
    candidates = _with_text(nodes.join(pivot_groups, "node", "left_semi"), texts)

    pivot_edges = _verify_candidate_pairs(
        pivot_groups.withColumn("probe", F.expr("node = group")), candidates, config
    )
    roots = find_component_roots(pivot_edges)
    non_pivots = pivot_groups.where("node <> group").withColumn("root", F.col("node"))
    unresolved = materialize_to_parquet(
        _get_unresolved_members(roots.follow(non_pivots, "root"))
    )
    if unresolved.isEmpty():
        return roots
    low_overlap_nodes = _find_low_overlap_nodes(
        candidates.join(unresolved, "node", "left_semi"), config
    )
    remaining = _get_unresolved_members(
        materialize_to_parquet(unresolved.join(low_overlap_nodes, "node", "left_anti"))
    )
    extra_edges = _verify_candidate_pairs(remaining, candidates, config)
    return (
        roots
        if extra_edges.isEmpty()
        else find_component_roots(pivot_edges.union(extra_edges))
    )


def _stars(nodes: DataFrame) -> DataFrame:
    """Pair each pivot (`group`) with every `node` in the buckets where it is the pivot."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("pivot"),
        F.max("node").alias("node"),
    )
    buckets = materialize_to_parquet(buckets.where("size > 1"))
    # Most buckets have two members, already captured by min and max, so join only the larger ones.
    large_buckets = broadcast_if_small(
        buckets.where("size > 2").select("bucket", "pivot")
    )
    pairs = buckets.drop("size").unionByName(members.join(large_buckets, "bucket"))
    return pairs.selectExpr(
        "pivot AS group", "stack(2, pivot, node) AS node"
    ).distinct()


def _with_text(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `node`, `n_shingles` and one `text` for each given node."""
    node_keys = materialize_to_parquet(
        nodes.select(*DOCUMENT_KEY, "node", "n_shingles")
    )
    node_texts = texts.join(broadcast_if_small(node_keys), DOCUMENT_KEY)
    return materialize_to_parquet(
        first_per_group(node_texts, ["node"], ["id"]).select(
            "node", "n_shingles", "text"
        )
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-root groups, marking those outside the most common root as probes."""
    root_counts = members.groupBy("group", "root").count()
    most_common_root = F.max_by("root", F.struct("count", "root")).alias("commonest")
    unresolved_groups = (
        root_counts.groupBy("group")
        .agg(F.count("*").alias("roots"), most_common_root)
        .where("roots > 1")
    )
    joined = members.join(materialize_to_parquet(unresolved_groups), "group")
    return joined.withColumn("probe", F.expr("root <> commonest")).drop("commonest")


def _find_low_overlap_nodes(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return nodes that share too few shingles with the other candidates to match any of them."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, counts = config.shingles(Texts.of(batch["text"]))
            nodes = np.repeat(batch["node"].to_numpy(), counts)
            yield pa.record_batch({"node": nodes, "shingle": shingles.view(np.int64)})

    shingles = candidates.mapInArrow(explode_shingles, "node bigint, shingle bigint")
    shingle_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_frequencies.where("n = 1")
        .groupBy("node")
        .count()
        .join(candidates.drop("text"), "node")
    )
    shared_count = F.col("n_shingles") - F.col("count")
    return unique_counts.where(
        100 * shared_count < config.percent * F.col("n_shingles")
    ).select("node")


def _verify_candidate_pairs(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) that connect each `probe` to all similar nodes in its `group`."""
    block_pairs = _build_block_pairs(members.join(candidates.drop("text"), "node"))
    grouped_texts = block_pairs.join(candidates.select("node", "text"), "node").groupBy(
        "group", "low", "high"
    )
    return materialize_to_parquet(
        grouped_texts.applyInArrow(_make_edge_builder(config), "a bigint, b bigint")
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Hash each group into blocks, probes first, and pair each probe block with all others."""
    shingles_per_block = limit(members.sparkSession, TASK_ROWS) / _BLOCKS_PER_TASK
    block_fraction = F.greatest(
        F.col("n_shingles") / shingles_per_block, F.lit(1 / _TEXTS_PER_BLOCK)
    )
    block_fraction = F.least(block_fraction, F.lit(1))
    is_probe = F.col("probe")
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_probe, block_fraction).otherwise(0))).alias("probing"),
        F.ceil(F.sum(F.when(~is_probe, block_fraction).otherwise(0))).alias("resting"),
    )
    num_probe_blocks = F.col("probing")
    num_other_blocks = F.col("resting")
    hash_to_block = partial(F.pmod, F.xxhash64("node"))
    block_id = F.when(is_probe, hash_to_block(num_probe_blocks)).otherwise(
        num_probe_blocks + hash_to_block(num_other_blocks)
    )
    num_partners = F.when(is_probe, num_probe_blocks + num_other_blocks).otherwise(
        num_probe_blocks
    )
    return (
        members.join(materialize_to_parquet(block_counts), "group")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .where(
            (block_id != F.col("partner")) | (num_probe_blocks + num_other_blocks == 1)
        )
        .withColumns(
            {
                "low": F.least(block_id, "partner"),
                "high": F.greatest(block_id, "partner"),
            }
        )
        .select("group", "low", "high", "node", "probe")
    )


def _make_edge_builder(config: SimilarityConfig) -> Callable[[pa.Table], pa.Table]:
    def build_edges(block_pair: pa.Table) -> pa.Table:
        nodes = block_pair["node"].to_numpy()
        probes = np.flatnonzero(block_pair["probe"].to_numpy())
        edges = config.links(Texts.of(block_pair["text"].combine_chunks()), probes)
        roots = nodes[find_min_reachable_nodes(edges, len(nodes))]
        return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})

    return build_edges
