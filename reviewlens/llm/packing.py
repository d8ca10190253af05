"""Pack tokenized documents into as few fixed-size training sequences as possible.

Texts are tokenized once. The packing plan is built from the histogram of chunk lengths and defines
one *slot* per chunk, ordered by length. Each chunk is assigned a slot by its rank among chunks of
the same length, so no task has to hold all chunks of one length.
"""

import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.batches import get_parent_indices
from reviewlens.llm.packing_plan import Pattern, plan_sequences
from reviewlens.llm.rows import broadcast_if_small
from reviewlens.llm.texts import (
    Texts,
    lengths_to_offsets,
    places,
    rebatch_by_text_size,
    make_struct_array,
)
from reviewlens.llm.tokenizing import WordwiseTokenizer
from reviewlens.workspace import materialize_to_parquet

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKENIZE_BATCH_BYTES = 2 << 20
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, rank bigint"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Return the rows of `split_into_chunks` with their assigned `sequence_id` and `offset`."""
    return assign_chunks_to_sequences(
        split_into_chunks(documents, tokenizer_file, capacity, end_id), capacity
    )


def split_into_chunks(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Only documents over `capacity` are split: the first chunk holds the remainder and the rest are
    full. Returns one row per chunk with only `doc_id`, `piece` (zero-based), `start` in the
    document, `length`, `ids` (little-endian 32-bit), and the `task` and `rank` columns used by
    `assign_chunks_to_sequences`.

    `tokenizer_file` defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. A null or empty text
    yields just `end_id`. All rows are processed, including duplicates and those with null `doc_id`.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_tokenize_and_chunk, tokenizer_broadcast, capacity, end_id),
        _CHUNK_SCHEMA,
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Replace `task` and `rank` with a zero-based `sequence_id` and the `offset` in that sequence.

    Expects all rows from one `split_into_chunks` call. They are materialized once during planning,
    so drop `ids` first if only the layout is needed. Chunks of equal length are assigned to slots
    in input order.
    """
    chunks = materialize_to_parquet(chunks)
    counts = materialize_to_parquet(chunks.groupBy("length", "task").count())
    histogram = dict(counts.groupBy("length").sum("count").collect())
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    rank_offsets = materialize_to_parquet(
        counts.select(
            "length", "task", (cumulative_count - F.col("count")).alias("ahead")
        )
    )
    ranked = chunks.join(broadcast_if_small(rank_offsets), ["length", "task"])

    plan = plan_sequences(histogram, capacity)
    slot = _place(plan, F.col("length"), F.col("ahead") + F.col("rank"))
    return ranked.withColumn("place", slot).select(
        *chunks.drop("task", "rank").columns, "place.*"
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into rows of `sequence_id`, `ids`, `doc_ids` and `lengths`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _get_worker_tokenizer(shared: Broadcast) -> WordwiseTokenizer:
    """Return the worker's tokenizer, kept in the broadcast to reuse its word cache across tasks."""
    if "tokenizer" not in shared.value:
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shared.value["tokenizer"] = WordwiseTokenizer(shared.value["definition"])
    return shared.value["tokenizer"]


def _tokenize_and_chunk(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's chunks, each with its `rank` among equal-length chunks in this `task`."""
    tokenizer = _get_worker_tokenizer(shared)
    running_counts = np.zeros(capacity + 1, np.int64)
    for batch in rebatch_by_text_size(batches, _TOKENIZE_BATCH_BYTES):
        token_ids, token_counts = tokenizer.encode(Texts.of(batch["text"]))
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
            "<u4", copy=False
        )
        doc_indices = get_parent_indices(token_counts // capacity + 1)
        chunk_indices = places(token_counts // capacity + 1)
        first_chunk_lengths = (token_counts % capacity + 1)[doc_indices]
        lengths = np.where(chunk_indices == 0, first_chunk_lengths, capacity)

        counts_by_length = np.bincount(lengths, minlength=capacity + 1)
        ranks = running_counts[lengths]
        ranks[np.argsort(lengths, kind="stable")] += places(counts_by_length)
        running_counts += counts_by_length
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": first_chunk_lengths + chunk_indices * capacity - lengths,
                "length": lengths,
                "ids": Texts(
                    token_ids.view(np.uint8), lengths_to_offsets(4 * lengths)
                ).to_arrow(),
                "task": np.full(
                    len(chunk_indices), TaskContext.get().partitionId(), np.int32
                ),
                "rank": ranks,
            }
        )


def _place(plan: Counter[Pattern], length: Column, rank: Column) -> Column:
    """Return the `sequence_id` and `offset` of the slot at `rank` among slots of this `length`."""
    lengths, first_sequence_ids, offsets, repeats, sequence_counts = _build_slot_groups(
        plan
    ).T
    first_slots = lengths_to_offsets(repeats * sequence_counts)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def locate_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        slot = (
            first_slots[np.searchsorted(lengths, length.to_numpy())] + rank.to_numpy()
        )
        group = np.searchsorted(first_slots, slot, "right") - 1
        sequence_index, repeat_index = np.divmod(
            slot - first_slots[group], repeats[group]
        )
        offset = offsets[group] + repeat_index * lengths[group]
        return make_struct_array(
            sequence_id=first_sequence_ids[group] + sequence_index, offset=offset
        )

    return locate_slot(length, rank)


def _build_slot_groups(plan: Counter[Pattern]) -> np.ndarray:
    """Return sorted rows, one per chunk length in each pattern: the length, the pattern's first
    sequence id, the offset in the sequence, the consecutive repeats, and the sequence count.
    """
    groups, first_sequence_id = [], 0
    for pattern, sequence_count in sorted(plan.items()):
        offset = 0
        for length, run in groupby(pattern):
            repeats = len(list(run))
            groups.append((length, first_sequence_id, offset, repeats, sequence_count))
            offset += length * repeats
        first_sequence_id += sequence_count
    return np.array(sorted(groups), np.int64).reshape(-1, 5)
