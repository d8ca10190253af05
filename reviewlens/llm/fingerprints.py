"""Document fingerprinting with closed syncmers, and positional matching of fingerprints.

A k-mer, here k bytes, is a closed syncmer if its s-byte substring with the lowest hash is the first
or the last one (Edgar, "Syncmers are more sensitive than minimizers", 2021). This depends only on
the k-mer, so a passage has the same anchors in any context. Anchors are at most k - s bytes
apart, so two texts with a common substring of 2k - s - 1 bytes share an anchor.

A fingerprint is Base64 with six bytes per anchor: five hash bytes and a delta-encoded offset.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.batches import get_parent_indices, to_lists
from reviewlens.llm.texts import (
    HASH_BATCH_SIZE,
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    Spans,
    Texts,
    lengths_to_offsets,
    mix64,
    map_texts,
    iter_text_slices,
    sliding_minimum,
    make_struct_array,
)

_HASH_BITS = 40
_ANCHOR_BYTES = 6
_ANCHOR_CHARACTERS = 8
_MATCH_SCHEMA = "likeness double, passages array<struct<start: bigint, other_start: bigint, length: bigint>>"


@dataclass(frozen=True)
class Syncmers:
    """Fingerprint column functions for a given `k` and `s`. None of them requires a shuffle."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not (1 <= self.s <= 8 and 0 < self.k - self.s < 256):
            raise ValueError(f"s must be 1 to 8, and k larger by 1 to 255: {self}")

    def fingerprint(self, text: Column | str) -> Column:
        """Encode all anchors of a text as a deterministic fingerprint.

        Null or empty text yields an empty string. Text too short for a syncmer is a single anchor.
        """
        return map_texts(self._encode, "string", text)

    def match(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Match the n-th occurrence of each anchor to its n-th occurrence in the other fingerprint.

        Returns `likeness`, the multiset Jaccard similarity of the anchors, and `passages`, the runs
        of matched anchors with the same spacing, as byte offsets into both texts. Null is treated
        as empty, and two empty fingerprints have `likeness` 1. Passage lengths are at least `k`.
        """

        @F.arrow_udf(_MATCH_SCHEMA)
        def match(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._match(left[rows], right[rows])
                    for rows in iter_text_slices(left)
                ]
            )

        return match(fingerprint, other)

    def compare(self, text: Column | str, **others: Column | str) -> Column:
        """Return the text's `fingerprint`, plus a `fingerprint` and `match` per name in `others`.

        Unlike nested calls to the two functions, this needs only one Python worker per task.
        """
        names = list(others)
        fields = [
            f"{name} struct<fingerprint: string, match: struct<{_MATCH_SCHEMA}>>"
            for name in names
        ]

        def compare_slice(*texts: pa.Array) -> pa.StructArray:
            base_fp, *other_fps = (self._encode(Texts.of(column)) for column in texts)
            comparisons = (
                make_struct_array(fingerprint=fp, match=self._match(base_fp, fp))
                for fp in other_fps
            )
            return make_struct_array(
                fingerprint=base_fp, **dict(zip(names, comparisons))
            )

        @F.arrow_udf(", ".join(["fingerprint string", *fields]))
        def compare(*texts: pa.Array) -> pa.Array:
            batches = (
                [column[rows] for column in texts]
                for rows in iter_text_slices(texts[0])
            )
            return pa.concat_arrays([compare_slice(*batch) for batch in batches])

        return compare(text, *others.values())

    def anchors(self, texts: Texts) -> Spans:
        """Find the closed syncmers in a batch of texts."""
        octets = texts.octets()
        max_offset = self.k - self.s
        is_closed = np.zeros(max(0, len(texts.data) - self.k + 1), bool)
        for start in range(0, len(is_closed), HASH_BATCH_SIZE):
            end = min(start + HASH_BATCH_SIZE, len(is_closed))
            hashes = mix64(
                (octets[start : end + max_offset] & LOW_BYTE_MASKS[self.s])
                + HASH_MULTIPLIER
            )
            edge_minima = np.minimum(hashes[:-max_offset], hashes[max_offset:])
            is_closed[start:end] = edge_minima == sliding_minimum(
                hashes, max_offset + 1
            )
        starts = np.flatnonzero(is_closed)
        starts = starts[starts + self.k <= texts.bounds[texts.owner(starts) + 1]]

        counts = np.diff(np.searchsorted(starts, texts.bounds))
        needs_fallback = (counts == 0) & (texts.lengths > 0)
        insert_at = lengths_to_offsets(counts)[:-1][needs_fallback]
        ends = np.insert(starts + self.k, insert_at, texts.bounds[1:][needs_fallback])
        return Spans(
            np.insert(starts, insert_at, texts.bounds[:-1][needs_fallback]),
            ends,
            counts + needs_fallback,
        )

    def _encode(self, texts: Texts) -> pa.StringArray:
        anchors = self.anchors(texts)
        text_starts = np.repeat(texts.bounds[:-1], anchors.counts)
        deltas = anchors.starts - np.maximum(text_starts, np.r_[0, anchors.starts][:-1])
        records = (
            texts.hashes(anchors) >> 64 - _HASH_BITS
            | deltas.astype(np.uint64) << _HASH_BITS
        )
        packed = records.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_ANCHOR_BYTES]
        base64_bytes = np.frombuffer(base64.b64encode(packed.tobytes()), np.uint8)
        encoded = Texts(
            base64_bytes, _ANCHOR_CHARACTERS * lengths_to_offsets(anchors.counts)
        )
        return encoded.to_arrow().view(pa.string())

    def _match(self, left: pa.Array, right: pa.Array) -> pa.StructArray:
        keys, starts, counts = _decode_fingerprints(left)
        other_keys, other_starts, other_counts = _decode_fingerprints(right)
        indices, other_indices = _pair_occurrences(keys, other_keys)
        rows = get_parent_indices(counts)[indices]
        starts = starts[indices]
        other_starts = other_starts[other_indices]
        intersection = np.bincount(rows, minlength=len(left))
        union = counts + other_counts - intersection

        is_boundary = np.ones(len(indices) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(indices) > 1)
            | (np.diff(rows) > 0)
            | (np.diff(starts - other_starts) != 0)
        )
        first = np.flatnonzero(is_boundary[:-1])
        last = np.flatnonzero(is_boundary[1:])
        lengths = starts[last] - starts[first] + self.k
        passages = make_struct_array(
            start=starts[first], other_start=other_starts[first], length=lengths
        )
        return make_struct_array(
            likeness=np.divide(
                intersection, union, out=np.ones(len(left)), where=union > 0
            ),
            passages=to_lists(passages, np.bincount(rows[first], minlength=len(left))),
        )


def _decode_fingerprints(
    fingerprints: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return anchor keys (hashes prefixed with the row index), offsets and per-row counts."""
    encoded = Texts.of(fingerprints)
    counts = encoded.lengths // _ANCHOR_CHARACTERS
    packed = base64.b64decode(encoded.data.tobytes()) + bytes(8)
    records = np.ndarray(counts.sum(), "<i8", packed, strides=(_ANCHOR_BYTES,)).copy()
    prefix_sums = lengths_to_offsets(records >> _HASH_BITS & 0xFF)
    offsets = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(counts)[:-1]], counts
    )
    return (
        get_parent_indices(counts) << _HASH_BITS | records & (1 << _HASH_BITS) - 1,
        offsets,
        counts,
    )


def _pair_occurrences(
    keys: np.ndarray, other_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that pair each value's n-th occurrence in both arrays, in `keys` order."""
    order, other_order = (
        np.argsort(values, kind="stable") for values in (keys, other_keys)
    )
    keys, other_keys = keys[order], np.r_[other_keys[other_order], -1]
    occurrence = np.arange(len(keys)) - np.searchsorted(keys, keys)
    candidates = np.minimum(
        np.searchsorted(other_keys[:-1], keys) + occurrence, len(other_order)
    )
    is_found = other_keys[candidates] == keys
    match_indices = np.full(len(keys), -1)
    match_indices[order[is_found]] = other_order[candidates[is_found]]
    return np.flatnonzero(match_indices >= 0), match_indices[match_indices >= 0]
