"""Cluster item vectors into *cells* by cosine similarity, so queries can avoid a full scan."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.batches import iter_chunks, to_lists
from reviewlens.functions.cones import Cones, safe_arccos
from reviewlens.functions.vectors import Block, DenseBlock, to_block
from reviewlens.operators.joins import TableSize
from reviewlens.workspace import materialize

# Holds the largest-norm vectors, which can have high dot products regardless of direction.
LARGEST_NORM_CELL = -1

# Centroids are sent to every task, so they are capped at 128 MiB. That allows 1.6 million cells for
# rank-10 factors, 131,000 for sentence vectors, and 3,355 for a vocabulary of 5,000 terms.
_MAX_CENTROID_ELEMENTS = 1 << 24
_SAMPLE_ROWS_PER_CELL = 32
_SAMPLE_BYTES = 128 << 20
_CLUSTERING_ITERATIONS = 6
_COSINES_PER_BATCH = 1 << 22

# Per query: the cell indices, in any order, and a mask of the cells to probe.
_CellSelection = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _CellBounds:
    """The id, item count and bounding cone of each non-empty cell."""

    ids: np.ndarray
    rows: np.ndarray
    cones: Cones


@dataclass(frozen=True)
class Cells:
    """Items with their assigned `cell`, and expressions that select the cells a query probes."""

    members: DataFrame
    shapes: _CellBounds

    @classmethod
    def build(
        cls,
        items: DataFrame,
        size: TableSize,
        n_cells: int,
        n_largest: int = 0,
        count_zeros: bool = True,
    ) -> "Cells":
        """Build up to `n_cells` cells, moving up to `n_largest` items to `LARGEST_NORM_CELL`."""
        centroids = _fit_centroids(items, size, n_cells)

        @F.arrow_udf("cell int, closeness double, norm double")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            block = to_block(vectors)
            columns = [*_find_nearest_centroids(block.unit(), centroids), block.norms()]
            return pa.StructArray.from_arrays(columns, ["cell", "closeness", "norm"])

        assigned = items.withColumn("_at", assign_cells("vector"))
        assigned = materialize(assigned.select(*items.columns, "_at.*"))
        if n_largest:
            top_norms = (
                assigned.select("norm").orderBy(F.desc("norm")).limit(n_largest + 1)
            )
            has_large_norm = F.col("norm") > top_norms.agg(F.min("norm")).first()[0]
            cell = F.when(has_large_norm, LARGEST_NORM_CELL).otherwise(F.col("cell"))
            assigned = assigned.withColumn("cell", cell)

        cell_stats = (
            assigned.where(F.col("cell") != LARGEST_NORM_CELL)
            .groupBy("cell")
            .agg(
                F.count_if((F.col("norm") > 0) | count_zeros),
                F.min("closeness"),
                F.max("norm"),
            )
        )
        ids, counts, min_cosines, max_norms = map(
            np.array, zip(*sorted(cell_stats.collect()), strict=True)
        )
        bounds = _CellBounds(
            ids.astype(np.int32),
            counts,
            Cones(centroids[ids], safe_arccos(min_cosines), max_norms),
        )
        return cls(assigned.drop("closeness", "norm"), bounds)

    def closest(self, n_probes: int, at_least: int = 0) -> Column:
        """List a query's `n_probes` nearest cells in order, extended to cover `at_least` items."""

        def select_cells(bounds: _CellBounds, vectors: Block) -> _CellSelection:
            order = np.argsort(-bounds.cones.closeness(vectors), axis=1, kind="stable")
            items_before = np.cumsum(bounds.rows[order], axis=1) - bounds.rows[order]
            return order, (np.arange(order.shape[1]) < n_probes) | (
                items_before < at_least
            )

        return self._route(select_cells, "vector")

    def within_reach(self, cosine: bool, only_closest: bool = False) -> Column:
        """List the cells whose score upper bound meets a query's `floor`, or all if it is null."""

        def select_cells(
            bounds: _CellBounds, vectors: Block, thresholds: np.ndarray
        ) -> _CellSelection:
            cones = bounds.cones
            if cosine:
                vectors = vectors.unit()
                cones = replace(cones, longest=np.ones(len(bounds.ids)))
            mask = ~(cones.best_case(vectors) < thresholds[:, None])
            cells = np.broadcast_to(np.arange(mask.shape[1]), mask.shape)
            if only_closest:
                mask &= cells == cones.closeness(vectors).argmax(axis=1, keepdims=True)
            return cells, mask

        return self._route(select_cells, "vector", "floor")

    def _route(
        self, select_cells: Callable[..., _CellSelection], *input_cols: str
    ) -> Column:
        bounds = self.shapes

        @F.arrow_udf("array<int>")
        def route(*columns: pa.Array) -> pa.Array:
            vectors = to_block(columns[0])
            extras = [column.to_numpy(zero_copy_only=False) for column in columns[1:]]
            routes = []
            for rows in _row_chunks(vectors, len(bounds.ids)):
                cells, mask = select_cells(
                    bounds, vectors.take(rows), *(e[rows] for e in extras)
                )
                routes.append(to_lists(bounds.ids[cells[mask]], mask.sum(axis=1)))
            return pa.concat_arrays(routes)

        return route(*input_cols)


def _fit_centroids(items: DataFrame, size: TableSize, n_cells: int) -> np.ndarray:
    """Fit spherical k-means on a sample. Centroid quality affects speed, not exact results."""
    sample_size = max(
        1, min(n_cells * _SAMPLE_ROWS_PER_CELL, _SAMPLE_BYTES // size.row_bytes)
    )
    bucket = F.pmod(F.xxhash64(items.columns[0]), size.rows)
    sample_df = (
        items.where(bucket < 2 * sample_size)
        .orderBy(bucket, items.columns[0])
        .limit(sample_size)
    )
    sample = to_block(
        sample_df.union(items.limit(1)).select("vector").toArrow()["vector"]
    ).unit()

    dim = sample.take(np.arange(1)).dense().shape[1]
    n_cells = min(n_cells, len(sample), math.ceil(_MAX_CENTROID_ELEMENTS / max(1, dim)))
    centroids = np.unique(sample.take(np.arange(n_cells)).dense(), axis=0)
    for _ in range(_CLUSTERING_ITERATIONS):
        cells, _ = _find_nearest_centroids(sample, centroids)
        order = np.argsort(cells, kind="stable")
        clusters = np.split(order, np.flatnonzero(np.diff(cells[order])) + 1)
        sums = [sample.take(rows).dense().sum(axis=0) for rows in clusters]
        centroids = DenseBlock(np.array(sums)).unit().matrix
    return centroids


def _find_nearest_centroids(
    unit_vectors: Block, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cells = np.empty(len(unit_vectors), np.int32)
    similarities = np.empty(len(unit_vectors))
    for rows in _row_chunks(unit_vectors, len(centroids)):
        cosines = unit_vectors.take(rows).dot(DenseBlock(centroids))
        cells[rows], similarities[rows] = cosines.argmax(axis=1), cosines.max(axis=1)
    return cells, similarities


def _row_chunks(vectors: Block, n_cells: int) -> Iterator[np.ndarray]:
    return iter_chunks(
        np.arange(len(vectors)), min(1024, math.ceil(_COSINES_PER_BATCH / n_cells))
    )
