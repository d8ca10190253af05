"""Removing every passage that occurred earlier in the corpus, by a depth-limited suffix sort.

Suffixes are ordered only through their first `window` bytes, most significant digit first, so the
groups that remain are exactly the repeated windows. Only equal windows need to meet, which lets
the sort be dealt out by any function of a window's bytes. Here a window's *bucket* is the lowest
hash among its inner substrings. Neighbouring windows mostly share it, so they travel as one *run*
and not as one row per byte.

1. Count the runs of each bucket. A run that is alone in its bucket repeats nothing.
2. Send the bytes of the other runs to their buckets, and radix-sort their suffixes there.
3. Report the earliest window of each group. Whatever no bucket reports is a repeat.

As only the earliest are reported, copies can be dropped wherever they meet, and a passage in a
third of all documents costs one row per task. Hashes only route; bytes decide.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.batches import (
    iter_chunks,
    get_list_lengths,
    get_parent_indices,
    to_lists,
)
from reviewlens.llm.rows import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from reviewlens.llm.texts import (
    HASH_BATCH_SIZE,
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    Texts,
    lengths_to_offsets,
    mix64,
    places,
    concat_ranges,
    rebatch_by_text_size,
    iter_text_slices,
    sliding_minimum,
    make_struct_array,
    reduce_segments,
)
from reviewlens.operators.ordering import first_per_group
from reviewlens.session import get_shuffle_partitions
from reviewlens.workspace import materialize_to_parquet

Batches = Iterator[pa.RecordBatch]

# With longer windows, a full bucket could have more groups than a sort key has room for.
MAX_WINDOW = 1000

# A run is one number: its first window's offset, and below that this many bits for its length.
_RUN_BITS = 16
# A pass sorts 64-bit keys: a digit of five bytes below the number of the suffix's group.
_DIGIT_BYTES = 5
# A bucket with more runs than a share of one task's load, within these limits, is divided.
_BUCKET_RUNS = (64, 20_000)
_BUCKETS_PER_TASK = 16
_RUNS_PER_BATCH = 1 << 12
_COMBINED_BYTES = 16 << 20

_CORPUS_ORDER = [*DOCUMENT_KEY, "run"]
_RUN_SCHEMA = "id bigint, variant bigint, run bigint"


def remove_repeats(documents: DataFrame, window: int = 100) -> DataFrame:
    """Cut out each byte of `text` that lies in `window` bytes which also start somewhere earlier.

    Earlier means in a smaller `doc_id`, or further left in the same text. Adds `removed`, the
    maximal cut ranges as `start` and `end` offsets into the UTF-8 bytes, and `kept`, the remaining
    bytes. `kept` is binary because a cut may fall inside a character.

    A null text is empty. A null `doc_id` comes last. Rows equal in `doc_id` and `text` are one
    document and all get its result; different texts under one id are ordered by their hash.
    Long texts are searched whole, no rows give no rows, and same-named columns are replaced.
    """
    if not 0 < window <= MAX_WINDOW:
        raise ValueError(f"the window must be between 1 and {MAX_WINDOW} bytes")
    texts = _with_document_key(documents)
    runs = texts.select(*DOCUMENT_KEY, "row.text").mapInArrow(
        partial(_list_runs, window), f"{_RUN_SCHEMA}, bucket bigint"
    )
    buckets = materialize_to_parquet(_count_runs_by_bucket(runs))
    texts = texts.join(
        _collect_runs_by_document(buckets.where("runs = 1"), "lone"),
        DOCUMENT_KEY,
        "left",
    )

    # Both uses of `texts` take the same columns, so that they share one shuffle.
    pieces = texts.mapInArrow(
        partial(_extract_run_bytes, window),
        f"{_RUN_SCHEMA}, bucket bigint, piece binary",
    )
    earliest = _find_earliest_windows(pieces, _find_skewed_buckets(buckets), window)
    texts = texts.join(
        _collect_runs_by_document(earliest, "earliest"), DOCUMENT_KEY, "left"
    )

    @F.arrow_udf("removed array<struct<start: bigint, end: bigint>>, kept binary")
    def cut(text: pa.Array, firsts: pa.Array) -> pa.Array:
        parts = [
            _remove_duplicate_spans(Texts.of(text[rows]), firsts[rows], window)
            for rows in iter_text_slices(text)
        ]
        return pa.concat_arrays(parts)

    firsts = F.concat(F.coalesce("lone", F.array()), F.coalesce("earliest", F.array()))
    result = texts.select("row", cut("row.text", firsts).alias("cut"))
    return unwrap_rows(result, removed=F.col("cut.removed"), kept=F.col("cut.kept"))


def _with_document_key(documents: DataFrame) -> DataFrame:
    """Wrap the rows. `variant` travels with every run, so it is 0 wherever the id suffices."""
    key = document_key()
    reused = materialize_to_parquet(
        documents.groupBy(key["id"].alias("id")).count().where("count > 1")
    )
    rows = wrap_rows(documents, **key).join(broadcast_if_small(reused), "id", "left")
    variant = F.when(F.col("count").isNull(), 0).otherwise(F.col("variant"))
    return rows.select("row", "id", variant.alias("variant"))


def _count_runs_by_bucket(runs: DataFrame) -> DataFrame:
    """Each bucket's number of `runs`, with the run if it is the only one and else the `bucket`."""
    counted = runs.groupBy("bucket").agg(
        F.count("*").alias("runs"), *(F.min(name).alias(name) for name in _CORPUS_ORDER)
    )
    alone = F.col("runs") == 1
    return counted.select(
        "runs",
        F.when(~alone, F.col("bucket")).alias("bucket"),
        *(F.when(alone, F.col(name)).alias(name) for name in _CORPUS_ORDER),
    )


def _find_skewed_buckets(buckets: DataFrame) -> DataFrame:
    """The buckets that are too full for one task."""
    total = buckets.agg(F.sum("runs")).first()[0] or 0
    share = total // (_BUCKETS_PER_TASK * get_shuffle_partitions(buckets.sparkSession))
    full = buckets.where(F.col("runs") > int(np.clip(share, *_BUCKET_RUNS)))
    return broadcast_if_small(full.select("bucket", F.lit(True).alias("crowded")))


def _collect_runs_by_document(runs: DataFrame, name: str) -> DataFrame:
    grouped = runs.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY)
    return grouped.agg(F.collect_list("run").alias(name))


def _find_earliest_windows(
    pieces: DataFrame, crowded: DataFrame, window: int
) -> DataFrame:
    """The runs of those windows in `pieces` that equal no earlier one.

    A crowded bucket holds a common phrase in ever different surroundings. Its pieces are spread by
    their own bytes, and the distinct ones fall into single windows, which a shuffle sorts.
    """
    spread = F.when(F.col("crowded"), F.xxhash64("piece")).otherwise(F.col("bucket"))
    dealt = pieces.join(crowded, "bucket", "left").withColumn("bucket", spread)
    distinct = first_per_group(
        dealt.repartition("bucket"), ["bucket", "piece"], _CORPUS_ORDER
    )
    ordinary = (
        distinct.where("crowded IS NULL").drop("crowded").sortWithinPartitions("bucket")
    )

    offsets = F.explode(F.sequence(F.lit(0), F.length("piece") - window))
    start = F.shiftright("run", _RUN_BITS) + F.col("offset")
    singles = (
        distinct.where("crowded")
        .withColumn("offset", offsets)
        .withColumn("run", F.shiftleft(start, _RUN_BITS) + 1)
        .withColumn("piece", F.substring("piece", F.col("offset") + 1, window))
    )
    return ordinary.mapInArrow(partial(_sort_buckets, window), _RUN_SCHEMA).union(
        first_per_group(singles, ["piece"], _CORPUS_ORDER).select(*_CORPUS_ORDER)
    )


def mark_duplicate_suffixes(
    texts: Texts, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Mark the suffixes that agree for `depth` bytes with one listed earlier in their group.

    Each pass divides the groups by their next digit. It is stable, so the earliest suffix stays in
    front, and a suffix that is left alone takes no part in further passes.
    """
    octets = texts.octets()
    tied = np.arange(len(suffixes))
    for done in range(0, depth, _DIGIT_BYTES):
        width = min(_DIGIT_BYTES, depth - done)
        digits = octets[suffixes[tied] + done].byteswap() >> 8 * (8 - width)
        keys = groups.astype(np.uint64) << 8 * width | digits
        order = np.argsort(keys, kind="stable")
        leads = np.ones(len(keys) + 1, bool)
        leads[1:-1] = np.diff(keys[order]) != 0
        has_company = ~(leads[:-1] & leads[1:])
        tied = tied[order[has_company]]
        leads = leads[:-1][has_company]
        groups = np.cumsum(leads)
    later = np.zeros(len(suffixes), bool)
    later[tied[~leads]] = True
    return later


def _sort_buckets(window: int, batches: Batches) -> Batches:
    for pieces in _align_batches_to_buckets(batches):
        pieces = _sort_in_corpus_order(pieces)
        texts = Texts.of(pieces["piece"])
        windows = texts.lengths - window + 1
        piece = get_parent_indices(windows)
        offset = places(windows)
        buckets = pieces["bucket"].dictionary_encode().indices.to_numpy()
        later = mark_duplicate_suffixes(
            texts, texts.bounds[piece] + offset, buckets[piece], window
        )

        is_first = np.zeros(len(texts.data), bool)
        is_first[(texts.bounds[piece] + offset)[~later]] = True
        firsts = texts.runs(is_first)
        piece = get_parent_indices(firsts.counts)
        origins = (pieces["run"].to_numpy() >> _RUN_BITS) - texts.bounds[:-1]
        yield _build_run_batch(
            pieces, piece, origins[piece] + firsts.starts, firsts.lengths
        )


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Recut batches that are sorted by `bucket` so that none ends in the middle of one."""
    held: list[pa.RecordBatch] = []
    for batch in (
        part for whole in batches for part in iter_chunks(whole, _RUNS_PER_BATCH)
    ):
        buckets = batch["bucket"].to_numpy()
        if last := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.concat_batches([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pa.concat_batches(held)


def _find_runs(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, number of windows and bucket of every run in a batch.

    A run ends where its lowest substring changes or drops out, so its windows all differ.
    """
    octets = texts.octets()
    found = [np.zeros((3, 0), np.int64)]
    for first in range(0, len(texts.data) - window + 1, HASH_BATCH_SIZE):
        last = min(first + HASH_BATCH_SIZE, len(texts.data) - window + 1)
        width = min(8, window)
        hashes = mix64(
            (octets[first : last + window - width] & LOW_BYTE_MASKS[width])
            + HASH_MULTIPLIER
        )
        while 6 * width <= window:
            hashes = mix64(hashes[:-width] * HASH_MULTIPLIER + hashes[width:])
            width = 2 * width
        lowest = sliding_minimum(hashes, window - width + 1)

        opens = np.ones(len(lowest), bool)
        opens[1:] = (lowest[1:] != lowest[:-1]) | (
            hashes[: len(lowest) - 1] == lowest[:-1]
        )
        opens[texts.bounds[(texts.bounds >= first) & (texts.bounds < last)] - first] = (
            True
        )
        starts = np.flatnonzero(opens) + first
        text_ends = texts.bounds[texts.owner(starts) + 1]
        lengths = np.minimum(np.r_[starts[1:], last], text_ends - window + 1) - starts
        found.append(
            np.stack([starts, lengths, lowest[opens].view(np.int64)])[:, lengths > 0]
        )
    return tuple(np.concatenate(found, axis=1))


def _list_runs(window: int, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        texts = Texts.of(batch["text"])
        starts, lengths, buckets = _find_runs(texts, window)
        text = texts.owner(starts)
        yield _build_run_batch(
            batch, text, starts - texts.bounds[text], lengths, bucket=buckets
        )


def _extract_run_bytes(window: int, batches: Batches) -> Batches:
    """The bytes of the runs that are not alone, less the copies that this task sees of them."""
    held, size = [], 0
    for batch in rebatch_by_text_size(
        rows.append_column("text", rows["row"].field("text")) for rows in batches
    ):
        texts = Texts.of(batch["text"])
        starts, lengths, buckets = _find_runs(texts, window)
        open_starts, open_ends = _find_uncovered_windows(texts, batch["lone"], window)
        opened, closed = (
            np.searchsorted(at, starts, "right") for at in (open_starts, open_ends)
        )
        for run in iter_chunks(np.flatnonzero(opened > closed), _RUNS_PER_BATCH):
            sizes = lengths[run] + window - 1
            text = texts.owner(starts[run])
            piece = Texts(
                texts.data[concat_ranges(starts[run], sizes)], lengths_to_offsets(sizes)
            ).to_arrow()
            offsets = starts[run] - texts.bounds[text]
            held.append(
                _build_run_batch(
                    batch, text, offsets, lengths[run], bucket=buckets[run], piece=piece
                )
            )
            if (size := size + piece.nbytes) > _COMBINED_BYTES:
                yield _deduplicate_segments(held)
                held, size = [], 0
    if held:
        yield _deduplicate_segments(held)


def _deduplicate_segments(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    pieces = _sort_in_corpus_order(pa.concat_batches(batches))
    codes = pieces["piece"].dictionary_encode().indices.to_numpy()
    return pieces.take(np.unique(codes, return_index=True)[1])


def _sort_in_corpus_order(runs: pa.RecordBatch) -> pa.RecordBatch:
    return runs.sort_by([(name, "ascending") for name in _CORPUS_ORDER])


def _build_run_batch(
    source: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    **more,
) -> pa.RecordBatch:
    key = {name: source[name].take(rows) for name in DOCUMENT_KEY}
    return pa.record_batch({**key, "run": starts << _RUN_BITS | lengths, **more})


def _find_uncovered_windows(
    texts: Texts, runs: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ranges of window starts, as positions in the batch, that the texts' `runs` leave out."""
    offsets, lengths = np.divmod(runs.flatten().to_numpy(), 1 << _RUN_BITS)
    starts = np.repeat(texts.bounds[:-1], get_list_lengths(runs)) + offsets
    too_near_the_end = np.maximum(texts.bounds[:-1], texts.bounds[1:] - window + 1)
    gap_ends = np.sort(np.r_[starts, too_near_the_end])
    gap_starts = np.sort(np.r_[0, starts + lengths, texts.bounds[1:]])[:-1]
    return gap_starts[gap_starts < gap_ends], gap_ends[gap_starts < gap_ends]


def _remove_duplicate_spans(
    texts: Texts, firsts: pa.ListArray, window: int
) -> pa.StructArray:
    starts, ends = _find_uncovered_windows(texts, firsts, window)
    ends = np.minimum(ends + window - 1, np.r_[starts[1:], len(texts.data)])
    stretches = np.diff(np.r_[0, np.c_[starts, ends].ravel(), len(texts.data)])
    is_removed = np.repeat(np.arange(len(stretches)) % 2 == 1, stretches)
    removed = texts.runs(is_removed)
    origins = np.repeat(texts.bounds[:-1], removed.counts)
    spans = make_struct_array(
        start=removed.starts - origins, end=removed.ends - origins
    )
    remaining = texts.lengths - reduce_segments(removed.lengths, removed.counts)
    kept = Texts(texts.data[~is_removed], lengths_to_offsets(remaining))
    return make_struct_array(
        removed=to_lists(spans, removed.counts), kept=kept.to_arrow()
    )
