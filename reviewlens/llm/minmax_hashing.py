"""Word shingling, min-max signatures, and exact Jaccard comparison for small groups of texts.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps a set's minimum and
maximum under each permutation. Each matches between two sets with probability equal to their
Jaccard similarity, so it needs half the permutations of MinHash and has slightly lower variance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reviewlens.functions.batches import matrix_to_lists, get_parent_indices
from reviewlens.llm.texts import (
    HASH_MULTIPLIER,
    Texts,
    lengths_to_offsets,
    combine_hashes,
    mix64,
    hash_ngrams,
    mark_duplicate_hashes,
    make_struct_array,
    reduce_segments,
)

SKETCH_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>"

_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`), Jaccard threshold (`percent`) and LSH settings for matching texts.

    A signature has `bands` bands, each holding the min and max of `band_permutations` permutations.
    With the defaults, about one in two million pairs at exactly 80% similarity shares no band.
    """

    words: int = 5
    percent: int = 80
    bands: int = 48
    band_permutations: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.band_permutations) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"settings must be positive, and percent at most 100: {self}"
            )

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the count per text."""
        texts = texts.lower()
        words = texts.words()
        pad_counts = np.where(
            words.counts > 0, np.maximum(self.words - words.counts, 0), 0
        )
        padded = np.insert(
            texts.hashes(words), np.repeat(np.cumsum(words.counts), pad_counts), 0
        )
        hashes, counts = hash_ngrams(padded, words.counts + pad_counts, self.words)
        is_duplicate, _ = mark_duplicate_hashes(hashes, counts)
        return hashes[~is_duplicate], counts - reduce_segments(is_duplicate, counts)

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum hashes, indexed by shingle set and permutation."""
        num_permutations = self.bands * self.band_permutations
        multipliers = (
            mix64(
                np.arange(1, num_permutations + 1, dtype=np.uint64) * HASH_MULTIPLIER
            ).astype(np.uint32)
            | 1
        )
        values = shingles.astype(np.uint32)
        nonempty_indices = np.flatnonzero(counts)
        starts = lengths_to_offsets(counts)[nonempty_indices]
        permuted = np.empty_like(values)
        signatures = np.zeros((len(counts), num_permutations, 2), np.uint32)
        for index, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            signatures[nonempty_indices, index, 0] = np.minimum.reduceat(
                permuted, starts
            )
            signatures[nonempty_indices, index, 1] = np.maximum.reduceat(
                permuted, starts
            )
        return signatures

    def sketch(self, texts: Texts) -> pa.StructArray:
        """Return each text's shingle count, 128-bit digest and band buckets (`SKETCH_SCHEMA`)."""
        shingles, counts = self.shingles(texts)
        shape = (len(texts), self.bands, self.band_permutations)
        minmax_pairs = self.signatures(shingles, counts).view(np.uint64).reshape(shape)
        buckets = mix64(np.arange(self.bands, dtype=np.uint64))
        for permutation in range(self.band_permutations):
            buckets = combine_hashes(buckets, minmax_pairs[:, :, permutation])
        hash_sums = np.stack(
            [
                reduce_segments(shingles, counts),
                reduce_segments(mix64(shingles), counts),
            ],
            axis=1,
        )
        digests = Texts(
            hash_sums.view(np.uint8).ravel(), 16 * np.arange(len(texts) + 1)
        )
        return make_struct_array(
            n_shingles=counts,
            digest=digests.to_arrow(),
            buckets=matrix_to_lists(buckets.view(np.int64)),
        )

    def links(self, texts: Texts, probes: np.ndarray) -> np.ndarray:
        """Return the (probe, text) index pairs meeting the Jaccard threshold as a 2 x N array."""
        shingles, counts = self.shingles(texts)
        order = np.argsort(shingles)
        is_boundary = np.r_[True, np.diff(shingles[order]) != 0, True]
        is_shared = ~(is_boundary[:-1] & is_boundary[1:])
        rows = get_parent_indices(counts)[order[is_shared]]
        columns = np.cumsum(is_boundary[:-1][is_shared])

        intersection_sizes = np.zeros((len(probes), len(texts)), np.int64)
        last_column = columns.max(initial=0)
        block_width = max(1, min(last_column, _MATRIX_CELLS // len(texts)))
        for first_column in range(1, last_column + 1, block_width):
            block = slice(
                *np.searchsorted(columns, [first_column, first_column + block_width])
            )
            incidence = np.zeros((len(texts), block_width), np.float32)
            incidence[rows[block], columns[block] - first_column] = 1
            intersection_sizes += (incidence[probes] @ incidence.T).astype(np.int64)
        union_sizes = counts[probes, None] + counts - intersection_sizes
        probe_indices, match_indices = np.nonzero(
            100 * intersection_sizes >= self.percent * union_sizes
        )
        return np.stack([probes[probe_indices], match_indices])
