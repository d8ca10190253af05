"""Alternating least squares over ratings that are partitioned into blocks once, never reshuffled.

Unlike MLlib's ALS, this can resume from saved factors, reports metrics for every iteration, and
handles hot ids: skewed keys with more ratings than one task should hold.

Every id is hashed to a home block, where it is solved. A half-step is one shuffle of messages
(`mail`) between the two sides' blocks. A regular id's ratings are stored in its home block, which
receives each factor vector it needs once. A hot id's ratings are stored on the other side instead,
whose blocks send it their partial sums.

Blocks and factors are serialized into binary payloads (the `parcel` column) of a few thousand rows,
which Spark transfers far faster than individual rows. Factor payloads omit ids: the sender and
receiver each sort their shared ids once, then refer to an id by its index in that order.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.batches import (
    KeyedRows,
    sum_sorted_rows_by_key,
    iter_chunks,
    from_parcel,
    matrix_to_lists,
    mark_run_starts,
    pack_columns,
)
from reviewlens.functions.hashing import seeded_vector
from reviewlens.functions.normal_equations import MEASURES, Ridge, compute_moments
from reviewlens.functions.vectors import to_block
from reviewlens.operators.joins import lookup
from reviewlens.session import TASK_ROWS, limit, choose_task_count
from reviewlens.workspace import (
    create_non_adaptive_session,
    in_background,
    bind_to_session,
    materialize,
    release_shuffles,
    run_concurrently,
)

# Ratings are clipped to this magnitude so that sums of squares do not overflow double precision.
MAX_RATING = 1e140

# Maximum factor bytes a block sends or receives per half-step: at worst one vector per rating.
_MAIL_BYTES = 96 << 20
_ITERATIONS_PER_CHECKPOINT = 4
_ROWS_PER_BATCH = 8192
_INDEXING_PASSES = 8

# Row roles within a block: a local id's rating, a destination block for a local id's factors, a
# rating between a local id and a hot id, the local id itself, and a source block of factors.
_RATING, _ROUTE, _HOT_RATING, _ID, _SENDER = range(5)
# Message kinds: an id's factors, its partial moments, an iteration's metric totals, and a
# serialized batch of factors.
_FACTORS, _MOMENTS, _TOTALS, _PARCEL = range(4)

_BLOCK_SCHEMA = "home int, serial int, role int, parcel binary"
_COLUMNS_BY_ROLE = {
    _RATING: ["own", "other", "to", "held_out", "overall"],
    _ROUTE: ["own", "to"],
    _HOT_RATING: ["own", "other", "to", "held_out", "overall", "squares", "n"],
}


@dataclass(frozen=True)
class AlsResult:
    """Reviewer and product `factors` and `n_ratings` after the last iteration.

    `history` has one row per `iteration`, with `n_train`, `train_rmse`, `objective`, `n_scored`
    and the holdout `rmse`.
    """

    reviewers: DataFrame
    products: DataFrame
    history: DataFrame


def initialize_factors(rank: int, seed: int, key: Column | str = "asin") -> Column:
    """Return deterministic initial factors that depend only on `seed` and `key`."""
    return seeded_vector(key, rank, seed, 0.0, 1.0)


class AlternatingSolver:
    """Double-precision ALS solver for ratings with `reviewer_id`, `asin` and `overall` columns.

    Both id columns must have the same type. Ratings flagged by the boolean `held_out` column are
    scored but excluded from training. The ratings are scanned several times during partitioning.
    """

    def __init__(self, ratings: DataFrame, rank: int, regularisation: float):
        self._spark = ratings.sparkSession
        self._rank = rank
        if "held_out" not in ratings.columns:
            ratings = ratings.withColumn("held_out", F.lit(False))
        flagged_ratings, row_count = _mark_hot_ids(ratings)
        blocks = _choose_block_count(self._spark, row_count, rank)
        flagged_ratings = bind_to_session(
            flagged_ratings, create_non_adaptive_session(self._spark, blocks)
        )
        train_ratings = flagged_ratings.where("NOT held_out")
        build_side = partial(_Side.lay_out, blocks, Ridge(rank, regularisation))
        self._reviewers, self._products = run_concurrently(
            self._spark,
            [
                partial(
                    build_side, "reviewer_id", train_ratings, "asin", flagged_ratings
                ),
                partial(
                    build_side, "asin", flagged_ratings, "reviewer_id", train_ratings
                ),
            ],
        )

    def run(self, products: DataFrame, iterations: range) -> AlsResult:
        """Alternately solve reviewers and products, starting from each `asin`'s `factors`."""
        mail = self._products.send(self._products.address(products))
        with in_background(self._spark) as submit:
            for iteration in iterations[:-1]:
                # The lazy checkpoint truncates the plan, but is only written if an action ends on
                # it. Those actions run in the background while the next iterations are planned.
                mail = self._products.relay(
                    self._reviewers.relay(mail), iteration
                ).checkpoint(False)
                if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                    submit(partial(_materialize_checkpoint, mail))
        reviewers = materialize(self._reviewers.solve(mail))
        mail = self._reviewers.send(reviewers)
        products = release_shuffles(
            materialize(self._products.solve(mail, iterations[-1]))
        )
        factor_dfs = self._factors(reviewers, "reviewer_id"), self._factors(
            products, "asin"
        )
        return AlsResult(
            *factor_dfs, _aggregate_history(bind_to_session(products, self._spark))
        )

    def place_reviewers(self, products: DataFrame) -> DataFrame:
        """Solve for reviewer factors once, ignoring ratings of products without `factors`."""
        mail = self._products.send(self._products.address(products))
        return self._factors(self._reviewers.solve(mail), "reviewer_id")

    def _factors(self, solved: DataFrame, key: str) -> DataFrame:
        factor_rows = bind_to_session(solved, self._spark).where(
            F.col("kind") == _FACTORS
        )
        return factor_rows.select(
            F.col("id").alias(key),
            F.col("values")[self._rank].cast("long").alias("n_ratings"),
            F.slice("values", 1, self._rank).alias("factors"),
        )


def fold_in(
    ratings: DataFrame,
    products: DataFrame,
    known_reviewers: DataFrame | None = None,
    regularisation: float = 0.005,
) -> DataFrame:
    """Fit each reviewer's `factors` against fixed product factors and report the `n_ratings` used.

    Reviewers in `known_reviewers` are skipped, as are ratings of products without factors.
    """
    if known_reviewers is not None:
        known_ids = materialize(known_reviewers.select("reviewer_id").distinct())
        ratings = lookup(ratings, known_ids, "reviewer_id", "left_anti")
    rank = max(
        (len(row.factors) for row in products.select("factors").take(1)), default=1
    )
    new_ratings = materialize(ratings.select("reviewer_id", "asin", "overall"))
    return AlternatingSolver(new_ratings, rank, regularisation).place_reviewers(
        products
    )


def _choose_block_count(spark: SparkSession, rows: int, rank: int) -> int:
    """Choose enough blocks for one task to hold a block's ratings and the factors they need.

    Every half-step waits for its slowest block, so a count above the number of cores is rounded
    up to full task waves.
    """
    blocks_for_factors = math.ceil(rows * rank * np.dtype(float).itemsize / _MAIL_BYTES)
    # Use at least two blocks, as Spark would reshuffle a single partition at every step.
    blocks = max(2, choose_task_count(spark, rows, min_rows=12_500), blocks_for_factors)
    tasks_per_wave = min(blocks, spark.sparkContext.defaultParallelism)
    return tasks_per_wave * math.ceil(blocks / tasks_per_wave)


def _mark_hot_ids(ratings: DataFrame) -> tuple[DataFrame, int]:
    """Return the clipped ratings with `hot_reviewer_id` and `hot_asin` flags, and the row count."""
    keys = ("reviewer_id", "asin")
    unpivoted = ratings.unpivot("overall", keys, "key", "id")
    counts = unpivoted.groupBy("key", "id").agg(
        F.count("*").alias("n"), F.max(F.abs("overall")).alias("largest")
    )
    is_hot = F.col("n") > limit(ratings.sparkSession, TASK_ROWS)
    summary = counts.agg(F.sum("n"), F.count_if(is_hot), F.max("largest"))
    id_occurrences, hot_id_count, max_abs_rating = summary.first()
    if not np.isfinite(max_abs_rating or 0):
        raise ValueError(f"a rating of {max_abs_rating} cannot be factorized")

    hot_ids = materialize(counts.where(is_hot)) if hot_id_count else None
    for key in keys:
        if hot_ids is None:
            ratings = ratings.withColumn(f"hot_{key}", F.lit(False))
        else:
            hot_flags = (
                hot_ids.where(F.col("key") == key)
                .select("id", F.lit(True))
                .toDF(key, f"hot_{key}")
            )
            ratings = lookup(ratings, hot_flags, key, "left").fillna(
                False, f"hot_{key}"
            )
    clipped_rating = F.greatest(
        F.least("overall", F.lit(MAX_RATING)), F.lit(-MAX_RATING)
    )
    return ratings.withColumn("overall", clipped_rating), (id_occurrences or 0) // len(
        keys
    )


def _materialize_checkpoint(mail: DataFrame) -> None:
    """Write a pending checkpoint, then release the shuffle data of earlier iterations."""
    mail.count()
    release_shuffles(mail)


def _aggregate_history(solved: DataFrame) -> DataFrame:
    totals = {name: F.sum(F.col("values")[i]) for i, name in enumerate(MEASURES)}
    by_iteration = solved.where(F.col("kind") == _TOTALS).groupBy("iteration")
    return by_iteration.agg(
        totals["n_ratings"].cast("long").alias("n_train"),
        F.sqrt(totals["squared_error"] / totals["n_ratings"]).alias("train_rmse"),
        (totals["squared_error"] + totals["penalty"]).alias("objective"),
        totals["n_held_out"].cast("long").alias("n_scored"),
        F.sqrt(F.try_divide(totals["held_out_error"], totals["n_held_out"])).alias(
            "rmse"
        ),
    )


def _block_id(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), blocks).cast("int")


@dataclass(frozen=True)
class _Side:
    """The reviewer or product side, hashed by `key`. `layout` has one partition per block."""

    key: str
    blocks: int
    ridge: Ridge
    layout: DataFrame

    @classmethod
    def lay_out(
        cls,
        blocks: int,
        ridge: Ridge,
        key: str,
        own_ratings: DataFrame,
        other: str,
        other_ratings: DataFrame,
    ) -> "_Side":
        """Partition one side into blocks.

        This side is solved on `own_ratings`, and the opposite side on `other_ratings`.
        """
        rating_exprs = [f"{key} AS own", f"{other} AS other", "held_out", "overall"]
        dest_block = _block_id("other", blocks).alias("to")
        ratings = own_ratings.where(f"NOT hot_{key}").selectExpr(
            *rating_exprs, f"{_RATING} AS role"
        )
        other_ratings = other_ratings.selectExpr(*rating_exprs, f"hot_{other} AS hot")
        routes = (
            other_ratings.where("NOT hot")
            .select("own", dest_block, F.lit(_ROUTE).alias("role"))
            .distinct()
        )
        hot_pairs = other_ratings.where("hot").groupBy("own", "other", "held_out")
        hot_ratings = hot_pairs.agg(
            dest_block,
            F.avg("overall").alias("overall"),
            F.expr("sum(overall * overall) AS squares"),
            F.count("*").alias("n"),
            F.lit(_HOT_RATING).alias("role"),
        )
        rows = (
            ratings.select("*", dest_block)
            .unionByName(routes, True)
            .unionByName(hot_ratings, True)
        )
        aggregation_key = F.when(
            F.col("role") == _HOT_RATING, F.col("other")
        ).otherwise(F.col("own"))
        partitioned = rows.withColumn("home", _block_id("own", blocks)).repartitionById(
            blocks, "home"
        )
        sort_keys = [aggregation_key, "role", "held_out", "own", "other", "overall"]
        payloads = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            partial(_serialize_block, blocks), _BLOCK_SCHEMA
        )
        layout = payloads.repartitionById(blocks, "home").sortWithinPartitions(
            "home", "serial"
        )
        return cls(key, blocks, ridge, release_shuffles(materialize(layout)))

    def address(self, factors: DataFrame) -> DataFrame:
        """Convert this side's `factors` to the message schema that `solve` returns."""
        return bind_to_session(factors, self.layout.sparkSession).select(
            _block_id(self.key, self.blocks).alias("block"),
            F.lit(_FACTORS).alias("kind"),
            F.lit(0).alias("iteration"),
            F.col(self.key).alias("id"),
            F.col("factors").cast("array<double>").alias("values"),
            F.lit(None).cast("binary").alias("parcel"),
        )

    def solve(self, mail: DataFrame, iteration: int = 0) -> DataFrame:
        """Solve for this side's factors, also emitting metrics if `iteration` is non-zero."""
        return self._deliver(mail, _BlockSolver(self.ridge, iteration).solve)

    def send(self, solved: DataFrame) -> DataFrame:
        """Build the messages that the other side needs for its half-step."""
        return self._deliver(solved, _BlockSolver(self.ridge).send)

    def relay(self, mail: DataFrame, iteration: int = 0) -> DataFrame:
        """Run `solve` and `send` with no shuffle between them."""
        solver = _BlockSolver(self.ridge, iteration)
        return self._deliver(mail, solver.solve, solver.send)

    def _deliver(
        self, mail: DataFrame, *steps: Callable[..., Iterator[list]]
    ) -> DataFrame:
        def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            for step in steps if len(block) else ():
                outputs = [
                    pa.table(columns, schema=messages.schema)
                    for columns in step(block, messages)
                ]
                messages = pa.concat_tables(
                    [_filter_equal(messages, "kind", _TOTALS), *outputs]
                )
            return messages

        messages_by_block = mail.repartitionById(self.blocks, "block").groupBy("block")
        cogrouped = self.layout.groupBy("home").cogroup(messages_by_block)
        return cogrouped.applyInArrow(process_block, mail.schema.toNullable())


def _serialize_block(
    blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize the sorted rows of one block into binary payloads."""
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    home = first_batch["home"][0].as_py()
    for sequence_number, (role, columns) in enumerate(
        _parts(chain([first_batch], batches), home, blocks)
    ):
        header = [np.int32([value]) for value in (home, sequence_number, role)]
        yield pa.record_batch(
            [*header, pack_columns(columns)], ["home", "serial", "role", "parcel"]
        )


def _parts(
    batches: Iterable[pa.RecordBatch], home: int, blocks: int
) -> Iterator[tuple[int, dict]]:
    """Yield a block's rows in chunks by role, with the index (`place`) of each row's factors."""
    batch_ids, tables_by_role = _read_block(batches)
    ids, own = _dictionary_encode(batch_ids)
    for chunk in iter_chunks(ids, _ROWS_PER_BATCH):
        yield _ID, {"id": chunk}
    yield from _build_route_parts(tables_by_role.pop(_ROUTE), ids, own, home)
    yield from _build_rating_parts(tables_by_role.pop(_RATING), own, blocks)
    for chunk in filter(
        len,
        tables_by_role.pop(_HOT_RATING).combine_chunks().to_batches(_ROWS_PER_BATCH),
    ):
        passthrough = {
            name: chunk[name] for name in ("to", "held_out", "overall", "squares", "n")
        }
        yield _HOT_RATING, {
            "id": chunk["other"],
            "place": own[chunk["own"].to_numpy()],
            **passthrough,
        }


def _read_block(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.ChunkedArray, dict[int, pa.Table]]:
    """Return each batch's distinct ids and a table per role, with `own` as an index into those ids.

    Raw batches are not retained, since every row repeats the full id and carries every column.
    """
    dictionaries = []
    offset = 0
    batches_by_role = {role: [] for role in _COLUMNS_BY_ROLE}
    for batch in batches:
        encoded = batch["own"].dictionary_encode("encode")
        rows = batch.drop_columns("own").append_column(
            "own", encoded.indices.to_numpy() + offset
        )
        for role, columns in _COLUMNS_BY_ROLE.items():
            batches_by_role[role].append(
                rows.select(columns).filter(pc.equal(rows["role"], role))
            )
        dictionaries.append(encoded.dictionary)
        offset += len(encoded.dictionary)
    tables = {
        role: pa.Table.from_batches(role_batches)
        for role, role_batches in batches_by_role.items()
    }
    return pa.chunked_array(dictionaries), tables


def _build_route_parts(
    routes: pa.Table, ids: pa.Array, own: np.ndarray, home: int
) -> Iterator[tuple[int, dict]]:
    """Yield the indices of the factors to send to each destination block, sorted by id."""
    factor_indices = own[routes["own"].to_numpy()]
    dest_blocks = routes["to"].to_numpy()
    order = np.lexsort(
        (pc.rank(ids).to_numpy().astype(np.int32)[factor_indices], dest_blocks)
    )
    for route_indices in np.split(
        order, np.flatnonzero(np.diff(dest_blocks[order])) + 1
    ):
        for chunk_index, chunk in enumerate(
            iter_chunks(route_indices, _ROWS_PER_BATCH)
        ):
            header = {
                "to": dest_blocks[chunk[:1]],
                "sender": [home],
                "first": [chunk_index * _ROWS_PER_BATCH],
            }
            yield _ROUTE, {
                **header,
                "places": matrix_to_lists(factor_indices[chunk][None]),
            }


def _build_rating_parts(
    ratings: pa.Table, own: np.ndarray, blocks: int
) -> Iterator[tuple[int, dict]]:
    """Yield the factor count per sender, then the ratings with indices into those factors."""
    counts, factor_indices = _index_incoming_factors(ratings, blocks)
    yield _SENDER, {"n": counts}
    for chunk in iter_chunks(
        ratings.append_column("place", [factor_indices]), _ROWS_PER_BATCH
    ):
        passthrough = {name: chunk[name].to_numpy() for name in ("place", "overall")}
        held_out = chunk["held_out"].fill_null(False).to_numpy()
        yield _RATING, {
            "id": own[chunk["own"].to_numpy()],
            **passthrough,
            "held_out": held_out,
        }


def _index_incoming_factors(
    ratings: pa.Table, blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each sender's distinct `other` ids, and index the ratings in (sender, id) order.

    Senders have disjoint ids, so the hash table only needs to hold a few senders' ids at a time.
    """
    sender_blocks = ratings["to"].to_numpy()
    counts = np.zeros(blocks, np.int64)
    factor_indices = np.empty(len(sender_blocks), np.int32)
    for senders in np.array_split(np.arange(blocks), min(blocks, _INDEXING_PASSES)):
        in_pass = (sender_blocks >= senders[0]) & (sender_blocks <= senders[-1])
        other_ids, other_indices = _dictionary_encode(ratings["other"].filter(in_pass))
        home_blocks = np.empty(len(other_ids), np.int32)
        home_blocks[other_indices] = sender_blocks[in_pass]
        sort_keys = [("home", "ascending"), ("id", "ascending")]
        order = pc.sort_indices(
            pa.table({"home": home_blocks, "id": other_ids}), sort_keys
        )
        factor_indices[in_pass] = (
            counts.sum() + np.argsort(order.to_numpy())[other_indices]
        )
        counts += np.bincount(home_blocks, minlength=blocks)
    return counts, factor_indices


def _dictionary_encode(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct `ids` and each input element's index into them."""
    encoded = ids.dictionary_encode("encode").combine_chunks()
    return encoded.dictionary, encoded.indices.to_numpy()


class _Factors(NamedTuple):
    """A factor matrix with one row per id, and a mask of the ids that have factors."""

    values: np.ndarray
    is_known: np.ndarray

    @classmethod
    def unknown(cls, places: int, rank: int) -> "_Factors":
        return cls(np.zeros((places, rank)), np.zeros(places, bool))


@dataclass(frozen=True)
class _BlockSolver:
    """Processes one block and its messages. `solve` and `send` yield columns of new messages."""

    ridge: Ridge
    iteration: int = 0

    def solve(self, block: pa.Table, mail: pa.Table) -> Iterator[list]:
        local_ids = _ids(block)
        indexed_moments = self._moments(
            _deserialize_payloads(block, "role", _RATING), self._received(block, mail)
        )
        regular_moments = (
            (local_ids.take(indices), sums) for indices, sums in indexed_moments
        )
        moment_batches = (
            _filter_equal(mail, "kind", _MOMENTS)
            .sort_by("id")
            .to_batches(_ROWS_PER_BATCH)
        )
        hot_moments = (
            (batch["id"], to_block(batch["values"]).dense()) for batch in moment_batches
        )
        for sums in sum_sorted_rows_by_key(chain(regular_moments, hot_moments)):
            ids, values = self.ridge.solve(*sums)
            home = np.full(len(ids), mail["block"][0].as_py(), np.int32)
            yield self._letters(home, _FACTORS, ids, values)
            if self.iteration and len(ids):
                totals = values[:, self.ridge.rank :].sum(axis=0, keepdims=True)
                yield self._letters(home[:1], _TOTALS, ids[:1], totals)

    def send(self, block: pa.Table, solved: pa.Table) -> Iterator[list]:
        factors = self._own(block, solved)
        for route in _deserialize_payloads(block, "role", _ROUTE):
            factor_indices = route["places"].flatten().to_numpy()
            payload = {name: route[name] for name in ("sender", "first")} | {
                name: matrix_to_lists(column[factor_indices].reshape(1, -1))
                for name, column in factors._asdict().items()
            }
            null_column = pa.nulls(1)
            yield [
                route["to"],
                *self._labels(_PARCEL, 1),
                null_column,
                null_column,
                pack_columns(payload),
            ]
        if hot_ratings := list(_deserialize_payloads(block, "role", _HOT_RATING)):
            hot_routes = pa.Table.from_batches(
                batch.filter(mark_run_starts(batch["id"])) for batch in hot_ratings
            )
            for ids, sums in sum_sorted_rows_by_key(
                self._moments(hot_ratings, factors)
            ):
                dest_blocks = hot_routes["to"].take(pc.index_in(ids, hot_routes["id"]))
                yield self._letters(dest_blocks, _MOMENTS, ids, sums)

    def _own(self, block: pa.Table, solved: pa.Table) -> _Factors:
        """Return the `solved` factors in the order of the block's ids."""
        ids = _ids(block)
        factor_rows = _filter_equal(solved, "kind", _FACTORS)
        factors = _Factors.unknown(len(ids), self.ridge.rank)
        indexed_rows = factor_rows.append_column(
            "place", pc.index_in(factor_rows["id"], ids)
        )
        for batch in indexed_rows.to_batches(_ROWS_PER_BATCH):
            if len(rows := batch.filter(batch["place"].is_valid())):
                indices = rows["place"].to_numpy()
                values = to_block(rows["values"]).dense()[:, : self.ridge.rank]
                (
                    factors.values[indices, : values.shape[1]],
                    factors.is_known[indices],
                ) = (values, True)
        return factors

    def _received(self, block: pa.Table, mail: pa.Table) -> _Factors:
        """Deserialize the incoming factors, ordered by sender and then id."""
        (senders,) = _deserialize_payloads(block, "role", _SENDER)
        offsets = np.r_[0, np.cumsum(senders["n"].to_numpy())]
        factors = _Factors.unknown(offsets[-1], self.ridge.rank)
        for payload in _deserialize_payloads(mail, "kind", _PARCEL):
            is_known = payload["is_known"].flatten().to_numpy(zero_copy_only=False)
            start = offsets[payload["sender"][0].as_py()] + payload["first"][0].as_py()
            row_slice = slice(start, start + len(is_known))
            factors.is_known[row_slice] = is_known
            factors.values[row_slice].ravel()[:] = (
                payload["values"].flatten().to_numpy()
            )
        return factors

    @staticmethod
    def _moments(
        ratings: Iterable[pa.RecordBatch], factors: _Factors
    ) -> Iterator[KeyedRows]:
        """Yield each batch's moments per `id`, skipping ratings whose `place` has no factors."""
        for batch in ratings:
            if len(rows := batch.filter(factors.is_known[batch["place"].to_numpy()])):
                yield compute_moments(
                    rows["id"], rows, factors.values[rows["place"].to_numpy()]
                )

    def _letters(
        self, to: pa.Array, kind: int, ids: pa.Array, values: np.ndarray
    ) -> list:
        return [
            to,
            *self._labels(kind, len(ids)),
            ids,
            matrix_to_lists(values),
            pa.nulls(len(ids)),
        ]

    def _labels(self, kind: int, rows: int) -> list[np.ndarray]:
        return [np.full(rows, label, np.int32) for label in (kind, self.iteration)]


def _ids(block: pa.Table) -> pa.Array:
    return pa.concat_arrays(
        [batch["id"] for batch in _deserialize_payloads(block, "role", _ID)]
    )


def _deserialize_payloads(
    rows: pa.Table, column: str, value: int
) -> Iterator[pa.RecordBatch]:
    """Deserialize the payloads where `column` equals `value`, in order and without copying."""
    matching_indices = np.flatnonzero(rows[column].to_numpy() == value)
    return (from_parcel(rows["parcel"][i]) for i in matching_indices)


def _filter_equal(rows: pa.Table, column: str, value: int) -> pa.Table:
    return rows.filter(pc.equal(rows[column], value))
