"""Bin packing of chunks into fixed-capacity sequences. Planning uses only a histogram of chunk
lengths, so its cost depends on the sequence capacity rather than the corpus size."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# The chunk lengths in one sequence, in order.
Pattern = tuple[int, ...]

_MAX_COMPLEMENTS = 3


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per packing pattern, given a histogram of chunk lengths.

    Chunks are processed longest first. Successive passes fill a chunk's remaining space exactly
    with one, two, then three other chunks. Leftovers are packed with best-fit decreasing. A pass
    can consume short chunks that best fit would have used better, so a candidate plan is built
    after each pass and the one with the fewest sequences is returned.
    """
    pool = _ChunkPool(histogram, capacity)
    exact_fits: Counter[Pattern] = Counter()
    plans = []
    for num_complements in range(_MAX_COMPLEMENTS + 1):
        for length in sorted(histogram, reverse=True):
            while pool.counts[length] and (
                pattern := pool.complete(length, num_complements)
            ):
                exact_fits[pattern] += pool.consume(pattern)
        plans.append(exact_fits + _pack_best_fit_decreasing(pool.counts, capacity))
    return min(reversed(plans), key=Counter.total)


class _ChunkPool:
    """Counts of unassigned chunks, with an index of the sums reachable with up to three lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._sums = [np.arange(capacity + 1) == 0]

    def complete(self, length: int, num_complements: int) -> Pattern | None:
        """Find an exact-fit pattern of `length` plus `num_complements` available chunks, if any."""
        patterns = (
            (length, *rest)
            for rest in self._making(self._capacity - length, num_complements, length)
        )
        return next(filter(self._copies, patterns), None)

    def consume(self, pattern: Pattern) -> int:
        """Remove the chunks for as many sequences of `pattern` as possible and return that count."""
        num_sequences = self._copies(pattern)
        np.subtract.at(self.counts, list(pattern), num_sequences)
        del self._sums[1:]
        return num_sequences

    def _copies(self, pattern: Pattern) -> int:
        return min(
            int(self.counts[length]) // pattern.count(length) for length in pattern
        )

    def _reachable(self, num_chunks: int) -> np.ndarray:
        """Return a boolean mask of the totals that `num_chunks` available lengths can sum to."""
        while len(self._sums) <= num_chunks:
            spectra = np.fft.rfft([self._sums[-1], self.counts > 0], 4 * self._capacity)
            self._sums.append(
                np.fft.irfft(spectra[0] * spectra[1])[: self._capacity + 1] > 0.5
            )
        return self._sums[num_chunks]

    def _making(self, gap: int, num_chunks: int, max_length: int) -> Iterator[Pattern]:
        """Yield descending lengths that sum to `gap`, balanced splits first to save short chunks."""
        if not self._reachable(num_chunks)[gap]:
            return
        if num_chunks == 0:
            yield ()
            return
        candidates = np.arange(-(-gap // num_chunks), min(gap, max_length) + 1)
        is_feasible = (self.counts[candidates] > 0) & self._reachable(num_chunks - 1)[
            gap - candidates
        ]
        for first in candidates[is_feasible].tolist():
            yield from (
                (first, *rest)
                for rest in self._making(gap - first, num_chunks - 1, first)
            )


def _pack_best_fit_decreasing(counts: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Pack chunks longest first into the smallest gap that fits, batching identical sequences."""
    patterns_by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    patterns_by_gap[capacity].append(((), int(counts.sum())))
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            gap = next(
                gap for gap in range(length, capacity + 1) if patterns_by_gap.get(gap)
            )
            pattern, num_sequences = patterns_by_gap[gap].pop()
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            patterns_by_gap[gap - per_sequence * length].append(
                (pattern + (length,) * per_sequence, num_filled)
            )
            if num_filled < num_sequences:
                patterns_by_gap[gap].append((pattern, num_sequences - num_filled))
            remaining -= num_filled * per_sequence
    plan: Counter[Pattern] = Counter()
    for gap in range(capacity):
        for pattern, num_sequences in patterns_by_gap[gap]:
            plan[pattern] += num_sequences
    return plan
