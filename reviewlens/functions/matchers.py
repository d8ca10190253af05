"""Task-level scoring of a block of query vectors against a block of item vectors.

A matcher multiplies the two blocks and prunes pairs that cannot appear in the result, so they
are never materialized as Spark rows. `operators.similarity` pairs up the blocks.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlens.functions.batches import iter_chunks
from reviewlens.functions.cones import VECTOR_BATCH_SIZE, Cones, split_into_cones
from reviewlens.functions.vectors import SCORE_SCALE, Block, make_block_reader, to_block

# Batch sizes that limit a score matrix to a few megabytes.
_QUERY_ROWS = 64
_NEAREST_QUERY_ROWS = 128
_BOUNDS_PER_BATCH = 1 << 20

_NO_THRESHOLD = -np.finfo(float).max


class Matches(NamedTuple):
    """Scored pairs, as indices into the query block and the item block."""

    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray

    def ranks(self) -> np.ndarray:
        """Return the 1-based rank of each pair within its query."""
        return _rank_within_runs(self.queries).astype(np.int32) + 1


class Matcher(Protocol):
    """Matches any number of query blocks against a fixed block of items."""

    def match(self, queries: pa.Table, thresholds: np.ndarray) -> Iterator[Matches]:
        """Yield matches, given per-query score `thresholds` already reached in other blocks.

        Implementations may increase `thresholds` in place.
        """


class AllPairsCosineMatcher:
    """Scores all pairs. Cosine similarity with a zero vector is NaN, which becomes null in Spark."""

    def __init__(self, items: pa.Table):
        self._items = to_block(items["vector"]).unit()

    def match(self, queries: pa.Table, thresholds: np.ndarray) -> Iterator[Matches]:
        for rows, scores in self._cosines(queries):
            query_idx, item_idx = np.indices(scores.shape).reshape(2, -1)
            yield Matches(rows[query_idx], item_idx, scores.ravel())

    def _cosines(self, queries: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and cosine similarity matrix for each chunk of queries."""
        vectors = to_block(queries["vector"]).unit()
        for rows in iter_chunks(np.arange(len(vectors)), _QUERY_ROWS):
            block = vectors.take(rows)
            scores = block.dot(self._items)
            scores[block.norms() == 0] = np.nan
            scores[:, self._items.norms() == 0] = np.nan
            yield rows, scores


class FarthestCosineMatcher(AllPairsCosineMatcher):
    """Selects each query's top `k` items by rating, then rounded cosine distance, both descending."""

    def __init__(self, items: pa.Table, k: int):
        super().__init__(items)
        self._k = k
        self._stars = items["overall"].fill_null(-np.inf).to_numpy()
        self._ids = items["review_id"].to_numpy()

    def match(self, queries: pa.Table, thresholds: np.ndarray) -> Iterator[Matches]:
        for rows, scores in self._cosines(queries):
            items = np.array([self._farthest(row) for row in scores])
            selected_scores = np.take_along_axis(scores, items, axis=1)
            yield Matches(
                np.repeat(rows, items.shape[1]), items.ravel(), selected_scores.ravel()
            )

    def _farthest(self, scores: np.ndarray) -> np.ndarray:
        distances = np.floor((1 - scores) * SCORE_SCALE + 0.5)
        return np.lexsort((self._ids, -distances, -self._stars))[: self._k].copy()


class TopKCosineMatcher:
    """Selects each query's top `k` items by positive cosine similarity, deduplicated on `one_per`.

    Items are binned by that key, so the maxima of `k` different bins are `k` distinct hits.
    The lowest of them is a score threshold, and only the few items that meet it need sorting.
    """

    def __init__(
        self, items: pa.Table, k: int, one_per: str, ties: Sequence[tuple[str, str]]
    ):
        dedup_keys = pc.dictionary_encode(
            items[one_per].combine_chunks(), null_encoding="encode"
        )
        bins = dedup_keys.indices.to_numpy() % (8 * k)
        self._k = k
        self._order = np.argsort(bins, kind="stable")
        self._bin_starts = np.unique(bins[self._order], return_index=True)[1]
        self._items = to_block(items["vector"]).unit().take(self._order)
        self._values = dedup_keys.indices.to_numpy()[self._order]
        self._tie_places = np.argsort(pc.sort_indices(items, sort_keys=ties))[
            self._order
        ]

    def match(self, queries: pa.Table, thresholds: np.ndarray) -> Iterator[Matches]:
        vectors = to_block(queries["vector"]).unit()
        for rows in iter_chunks(np.flatnonzero(vectors.norms()), _QUERY_ROWS):
            scores = vectors.take(rows).dot(self._items)
            if len(self._bin_starts) >= self._k:
                bin_maxima = np.maximum.reduceat(scores, self._bin_starts, axis=1)
                thresholds[rows] = np.maximum(
                    thresholds[rows], _kth_largest(bin_maxima, self._k)
                )
            # A score just below the threshold may round to the same value and win the tie-break.
            query_idx, item_idx = _nonzero_indices(
                scores > np.maximum(thresholds[rows] - 2 / SCORE_SCALE, 0)[:, None]
            )
            yield self._leading(
                Matches(rows[query_idx], item_idx, scores[query_idx, item_idx])
            )

    def _leading(self, candidates: Matches) -> Matches:
        queries, items, scores = candidates
        rounded_scores = np.floor(scores * SCORE_SCALE + 0.5)
        order = np.lexsort((self._tie_places[items], -rounded_scores, queries))
        dedup_keys = queries * len(self._items) + self._values[items]
        order = order[np.sort(np.unique(dedup_keys[order], return_index=True)[1])]
        top_idx = order[_rank_within_runs(queries[order]) < self._k]
        return Matches(queries[top_idx], self._order[items[top_idx]], scores[top_idx])


class NearestNeighborMatcher:
    """Selects each query's top `k` items in score order, breaking ties by `item_id`.

    Items are grouped by norm and direction. Each query searches the group with the highest upper
    bound first, then prunes groups that cannot reach its k-th score. A query may specify a list of
    `excluded` ids, and a `route` that restricts the search to certain `cell` values. When `cosine`
    is set, zero vectors are ignored.
    """

    def __init__(self, items: pa.Table, k: int, item_id: str, cosine: bool):
        self._k, self._cosine = k, cosine
        self._by_id = pc.sort_indices(items[item_id]).to_numpy().astype(np.int64)
        read_unsorted = make_block_reader(items["vector"])
        items = items.drop_columns("vector").take(self._by_id).combine_chunks()
        self._ids = items[item_id]

        def read_block(rows: np.ndarray) -> Block:
            return read_unsorted(self._by_id[rows])

        norms = np.empty(len(items))
        is_valid = np.zeros(len(items), bool)
        for rows in iter_chunks(np.arange(len(items)), VECTOR_BATCH_SIZE):
            _, norms[rows], valid_idx = self._read(read_block(rows))
            is_valid[rows[valid_idx]] = True
        cell_names = (
            items["cell"] if "cell" in items.column_names else pa.repeat(0, len(items))
        )
        self._cell_names = cell_names.unique()
        cells = pc.index_in(cell_names, self._cell_names).to_numpy()

        self._groups = list(
            split_into_cones(read_block, norms, np.flatnonzero(is_valid), cells)
        )
        self._blocks = [self._read(read_block(rows))[0] for rows in self._groups]
        self._cells = np.array([cells[rows[0]] for rows in self._groups], int)
        self._cones = Cones.around(self._blocks)

    def match(self, queries: pa.Table, thresholds: np.ndarray) -> Iterator[Matches]:
        if not self._groups:
            return
        vectors, _, valid_idx = self._read(to_block(queries["vector"]))
        for query_rows, groups in self._parties(queries, valid_idx):
            for rows in iter_chunks(
                query_rows, max(_NEAREST_QUERY_ROWS, _BOUNDS_PER_BATCH // len(groups))
            ):
                query_batch = queries.take(rows), vectors.take(rows), thresholds[rows]
                items, scores = self._lists(*query_batch, groups)
                thresholds[rows] = np.maximum(thresholds[rows], scores[:, -1])
                query_idx, rank = _nonzero_indices(items >= 0)
                yield Matches(
                    rows[query_idx],
                    self._by_id[items[query_idx, rank]],
                    scores[query_idx, rank],
                )

    def _parties(
        self, queries: pa.Table, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query `rows`, each with its candidate item groups.

        If enough queries are routed only to the same cell, they are batched together to avoid
        computing bounds for other cells.
        """
        query_idx, cells = _lookup_list_entries(queries, "route", self._cell_names)
        single_cell = np.full(len(queries), -1)
        single_cell[query_idx] = np.where(
            np.bincount(query_idx)[query_idx] == 1, cells, -1
        )
        queries_per_cell = np.bincount(single_cell[rows] + 1)[1:]
        hot_cells = np.flatnonzero(queries_per_cell >= _NEAREST_QUERY_ROWS)
        for cell in np.intersect1d(hot_cells, self._cells):
            yield rows[single_cell[rows] == cell], np.flatnonzero(self._cells == cell)
        yield rows[~np.isin(single_cell[rows], hot_cells)], np.arange(len(self._groups))

    def _lists(
        self,
        queries: pa.Table,
        vectors: Block,
        thresholds: np.ndarray,
        groups: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` item indices and scores per query; index -1 marks an empty slot."""
        top_k = np.full((len(vectors), self._k), -1), np.full(
            (len(vectors), self._k), -np.inf
        )
        excluded_queries, excluded_items = _lookup_list_entries(
            queries, "excluded", self._ids
        )
        upper_bounds = self._cones.take(groups).best_case(vectors)
        if "route" in queries.column_names:
            is_routed = np.zeros((len(vectors), len(self._cell_names) + 1), bool)
            is_routed[_lookup_list_entries(queries, "route", self._cell_names)] = True
            upper_bounds[~is_routed[:, self._cells[groups]]] = -np.inf
        is_best_group = upper_bounds.argmax(axis=1, keepdims=True) == np.arange(
            len(groups)
        )

        for pass_mask in (is_best_group, ~is_best_group):
            for group in np.flatnonzero(
                (pass_mask & (upper_bounds >= thresholds[:, None])).any(axis=0)
            ):
                members = self._groups[groups[group]]
                block = self._blocks[groups[group]]
                eligible_queries = np.flatnonzero(
                    pass_mask[:, group] & (upper_bounds[:, group] >= thresholds)
                )
                for active in iter_chunks(eligible_queries, _NEAREST_QUERY_ROWS):
                    scores = vectors.take(active).dot(block)
                    exclusions = slice(
                        *np.searchsorted(excluded_queries, [active[0], active[-1] + 1])
                    )
                    query_idx = _find_positions(excluded_queries[exclusions], active)
                    item_idx = _find_positions(excluded_items[exclusions], members)
                    in_block = (query_idx >= 0) & (item_idx >= 0)
                    scores[query_idx[in_block], item_idx[in_block]] = -np.inf
                    query_idx, item_idx = self._contenders(scores, thresholds[active])
                    self._merge(
                        *top_k,
                        Matches(
                            active[query_idx],
                            members[item_idx],
                            scores[query_idx, item_idx],
                        )
                    )
                    thresholds[active] = np.maximum(
                        thresholds[active], top_k[1][active, -1]
                    )
        return top_k

    def _read(self, vectors: Block) -> tuple[Block, np.ndarray, np.ndarray]:
        norms = vectors.norms()
        if self._cosine:
            return vectors.unit(), np.ones(len(vectors)), np.flatnonzero(norms)
        return vectors, norms, np.arange(len(vectors))

    def _contenders(
        self, scores: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of a small superset of each row's top `k` scores that meet its threshold."""
        is_candidate = scores >= thresholds[:, None]
        if np.count_nonzero(is_candidate) > 2 * self._k * len(scores):
            thresholds = np.maximum(
                thresholds, _kth_largest_lower_bound(scores, self._k)
            )
            is_candidate = scores >= thresholds[:, None]
        query_idx, item_idx = _nonzero_indices(is_candidate)
        is_tied = scores[query_idx, item_idx] == thresholds[query_idx]
        keep_mask = ~is_tied
        keep_mask[is_tied] = _rank_within_runs(query_idx[is_tied]) < self._k
        return query_idx[keep_mask], item_idx[keep_mask]

    def _merge(
        self, items: np.ndarray, scores: np.ndarray, candidates: Matches
    ) -> None:
        """Merge `candidates` into each query's top `k`, updating `items` and `scores` in place."""
        query_idx = np.unique(candidates.queries)
        existing = (
            np.repeat(query_idx, self._k),
            items[query_idx].ravel(),
            scores[query_idx].ravel(),
        )
        merged = Matches(*map(np.concatenate, zip(existing, candidates, strict=True)))
        order = np.lexsort((merged.items, -merged.scores, merged.queries))
        top_idx = order[_rank_within_runs(merged.queries[order]) < self._k].reshape(
            -1, self._k
        )
        items[query_idx], scores[query_idx] = (
            merged.items[top_idx],
            merged.scores[top_idx],
        )


def get_initial_thresholds(queries: pa.Table) -> np.ndarray:
    """Return each query's `floor` value, defaulting to a threshold that accepts every score."""
    if "floor" in queries.column_names:
        return queries["floor"].fill_null(_NO_THRESHOLD).to_numpy().copy()
    return np.full(len(queries), _NO_THRESHOLD)


def _lookup_list_entries(
    queries: pa.Table, column: str, value_set: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten `column` and return each entry's query index and `value_set` index (-1 if absent)."""
    if column not in queries.column_names:
        return np.empty(0, int), np.empty(0, int)
    lists = queries[column].combine_chunks()
    indices = pc.index_in(lists.flatten(), value_set).fill_null(-1)
    return pc.list_parent_indices(lists).to_numpy(), indices.to_numpy()


def _kth_largest(matrix: np.ndarray, k: int) -> np.ndarray:
    return np.partition(matrix, -k, axis=1)[:, -k]


def _kth_largest_lower_bound(matrix: np.ndarray, k: int) -> np.ndarray:
    """Compute a fast lower bound on each row's k-th largest value from the maxima of a few bins."""
    num_bins = min(16 * k, matrix.shape[1])
    truncated = matrix[:, : matrix.shape[1] // num_bins * num_bins]
    return _kth_largest(truncated.reshape(len(matrix), -1, num_bins).max(axis=1), k)


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each entry within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _find_positions(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_values`, or -1 if absent."""
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)
