"""Vectorized operations on text batches stored as flat UTF-8 arrays, with no per-byte or per-word loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are about 30x the size of the text. Small slices keep them in the CPU cache.
SLICE_BYTES = 1 << 19
# Equivalent limit for operations that store one hash per byte. These batches can split a long text.
HASH_BATCH_SIZE = 1 << 15

# The increment and the two multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a batch, in text order, with the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def where(self, mask: np.ndarray) -> "Spans":
        return Spans(
            self.starts[mask], self.ends[mask], reduce_segments(mask, self.counts)
        )


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous buffer: text i is `data[bounds[i]:bounds[i + 1]]`. Nulls become empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        bounds = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of bytes between `low` and `high`, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of bytes that match any of the given ASCII characters."""
        lookup_table = bytes(chr(code) in characters for code in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def blanks(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def character_starts(self) -> np.ndarray:
        """Return a mask of bytes that start a code point."""
        return self.data & 0xC0 != 0x80

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return reduce_segments(mask, self.lengths)

    def owner(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset."""
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal contiguous spans selected by `mask`, split at text boundaries."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        non_empty = self.lengths > 0
        first = self.bounds[:-1][non_empty]
        last = self.bounds[1:][non_empty] - 1
        is_start[first], is_end[last] = mask[first], mask[last]
        starts = np.flatnonzero(is_start)
        ends = np.flatnonzero(is_end) + 1
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.bounds)))

    def words(self) -> Spans:
        """Tokenize on ASCII whitespace and return the word spans."""
        return self.runs(~self.blanks())

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        octets, lengths = self.octets(), spans.lengths
        sums = mix64(octets[spans.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * (places(tail_counts) + 1)
        tail_blocks = octets[spans.starts[span_idx] + offsets]
        tail_blocks &= LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        sums[long_idx] += np.add.reduceat(
            combine_hashes(mix64(tail_blocks), offsets),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return combine_hashes(sums, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer into a new hash."""
    return mix64(hashes + values.astype(np.uint64) * HASH_MULTIPLIER)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram and the number of n-grams per text."""
    ngram_counts = np.maximum(word_counts - n + 1, 0)
    ngram_hashes = word_hashes
    for step in range(1, n):
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + word_hashes[step:]
    return (
        mix64(
            ngram_hashes[
                concat_ranges(lengths_to_offsets(word_counts)[:-1], ngram_counts)
            ]
        ),
        ngram_counts,
    )


def mark_duplicate_hashes(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of hashes repeated within a text: all but one occurrence, and all occurrences."""
    keys = hashes + np.repeat(
        np.arange(len(counts), dtype=np.uint64) * HASH_MULTIPLIER, counts
    )
    order = np.argsort(keys)
    tie_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[tie_idx + 1]] = True
    is_repeated = is_duplicate.copy()
    is_repeated[order[tie_idx]] = True
    return is_duplicate, is_repeated


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its own list, for flattened lists of the given lengths."""
    return concat_ranges(0, lengths)


def reduce_segments(
    values: np.ndarray, lengths: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce consecutive segments of the given lengths with `ufunc`. Empty segments yield 0."""
    result = np.zeros(len(lengths), np.int64 if values.dtype == bool else values.dtype)
    non_empty = lengths > 0
    result[non_empty] = ufunc.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=result.dtype
    )
    return result


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def iter_text_slices(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about `target_bytes` bytes each, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(column).fill_null(0).to_numpy()) // target_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(column)]
    return map(slice, boundaries, boundaries[1:])


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` bytes of `text`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], target_bytes)
    )


def map_texts(
    func: Callable[[Texts], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Compute one value per text, slice by slice, in an Arrow UDF. Only `text` is sent to Python."""

    def apply_to_slices(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(Texts.of(column[rows])) for rows in iter_text_slices(column)]
        )

    return F.arrow_udf(apply_to_slices, return_type)(text)
