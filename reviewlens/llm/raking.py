"""Iterative proportional fitting (raking) of sampling rates over a table of cells.

A *cell* is one combination of values of the balanced columns, and a *category* is one value of one
column. Typical inputs have a few thousand cells and are raked in NumPy on the driver. Tables too
large to broadcast, e.g. when every web host is a source, run the same iterations using Spark joins
and produce the same rates.
"""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.joins import lookup, measure_size
from reviewlens.workspace import materialize_to_parquet

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
_MAX_FACTOR = 1e9


@dataclass(frozen=True)
class PowerScaledTarget:
    """Target shares proportional to current shares raised to `power`: 1 is unchanged, 0 uniform."""

    power: float


Target = Mapping[Hashable, float] | PowerScaledTarget


def fit_sampling_rates(
    cells: DataFrame, targets: Mapping[str, Target], fraction: float
) -> DataFrame:
    """Fit each `cell`'s sampling `probability` from its `tokens`, with a broadcast hint if small."""
    for target in targets.values():
        _validate_target(target)
    spark = cells.sparkSession
    cells = materialize_to_parquet(cells)
    if not measure_size(cells).fits_broadcast(spark):
        return _rake_distributed(cells, targets, fraction)

    table = cells.orderBy("cell").toArrow()
    tokens = table["tokens"].to_numpy().astype(float)
    keys = table["cell"].combine_chunks()
    margins = [
        _build_margin(keys.field(column), tokens, targets[column], fraction)
        for column in targets
    ]
    rates = pa.table({"cell": keys, "probability": rake(tokens, margins)})
    return F.broadcast(spark.createDataFrame(rates))


def rake(
    tokens: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return each cell's sampling rate: the product of one factor per margin, capped at 1.

    Each margin holds the category index of every cell and the target token count per category.
    """
    factors = np.ones(len(tokens))
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for categories, target_tokens in margins:
            expected_tokens = np.bincount(
                categories, tokens * np.minimum(factors, 1), len(target_tokens)
            )
            adjustment = np.divide(
                target_tokens,
                expected_tokens,
                out=np.zeros(len(target_tokens)),
                where=expected_tokens > 0,
            )
            factors = np.minimum(factors * adjustment[categories], _MAX_FACTOR)
            max_error = max(
                max_error, np.abs(target_tokens - expected_tokens).max(initial=0)
            )
        if max_error <= _TOLERANCE * tokens.sum():
            break
    return np.minimum(factors, 1)


def _validate_target(target: Target) -> None:
    values = (
        [abs(target.power)]
        if isinstance(target, PowerScaledTarget)
        else target.values()
    )
    if not all(0 <= value < np.inf for value in values):
        raise ValueError(f"weights must be finite and not negative: {target}")


def _build_margin(
    values: pa.Array, tokens: np.ndarray, target: Target, fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    encoded = values.dictionary_encode(null_encoding="encode")
    categories = encoded.indices.to_numpy()
    available = np.bincount(categories, tokens).astype(float)
    if isinstance(target, PowerScaledTarget):
        weights = np.power(
            available, target.power, out=np.zeros(len(available)), where=available > 0
        )
    else:
        weights = np.array(
            [target.get(value, 0) for value in encoded.dictionary.to_pylist()], float
        )
    return categories, _allocate_budget(fraction * tokens.sum(), weights, available)


def _allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate the budget by weight, redistributing any excess over a category's available tokens."""
    allocation = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining_budget = budget - allocation[~is_active].sum()
        allocation[is_active] = (
            remaining_budget * weights[is_active] / weights[is_active].sum()
        )
        if not (is_capped := allocation > available).any():
            break
        allocation[is_capped], is_active[is_capped] = available[is_capped], False
    return allocation


def _rake_distributed(
    cells: DataFrame, targets: Mapping[str, Target], fraction: float
) -> DataFrame:
    """Run `rake` in Spark for any number of cells and categories, collecting only scalars."""
    total_tokens = cells.agg(F.sum("tokens")).first()[0]
    margins = {
        column: _build_margin_table(
            cells, column, targets[column], fraction * total_tokens
        )
        for column in targets
    }
    rate = F.least("factor", F.lit(1.0))
    adjustment = F.expr("if(taken > 0, wanted / taken, 0)")
    factor = F.least(F.col("factor") * adjustment, F.lit(_MAX_FACTOR)).alias("factor")

    cells = cells.withColumn("factor", F.lit(1.0))
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for column, target_tokens in margins.items():
            keyed_cells = cells.withColumn("category", _category_join_key(column))
            expected_tokens = keyed_cells.groupBy("category").agg(
                F.sum(F.col("tokens") * rate).alias("taken")
            )
            category_totals = materialize_to_parquet(
                expected_tokens.join(target_tokens, "category")
            )
            cells = materialize_to_parquet(
                lookup(keyed_cells, category_totals, "category").select(
                    "cell", "tokens", factor
                )
            )
            max_error = max(
                max_error,
                category_totals.selectExpr("max(abs(wanted - taken))").first()[0],
            )
        if max_error <= _TOLERANCE * total_tokens:
            break
    return cells.select("cell", rate.alias("probability"))


def _build_margin_table(
    cells: DataFrame, column: str, target: Target, budget: float
) -> DataFrame:
    """Compute the target tokens (`wanted`) per `category` of `column`, as in `_allocate_budget`."""
    available = F.col("supply")
    weight = F.col("weight")
    by_category = cells.groupBy(_category_join_key(column).alias("category"))
    category_totals = by_category.agg(F.sum("tokens").cast("double").alias("supply"))
    category_totals = materialize_to_parquet(
        category_totals.withColumn("weight", _target_weight(target))
    )

    # Water-filling: raise the tokens per unit of weight until no more categories hit their cap.
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = available < tokens_per_weight * weight
        num_capped, capped_tokens, active_weight = category_totals.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, available).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not active_weight:
            return category_totals.select(
                "category",
                F.least(available, tokens_per_weight * weight).alias("wanted"),
            )
        tokens_per_weight = (budget - capped_tokens) / active_weight
        prev_num_capped = num_capped


def _category_join_key(column: str) -> Column:
    """Build a null-safe join key by wrapping the cell's value for `column` in a struct."""
    return F.struct(F.col("cell")[column].alias("value"))


def _target_weight(target: Target) -> Column:
    if isinstance(target, PowerScaledTarget):
        return F.when(F.col("supply") > 0, F.pow("supply", target.power)).otherwise(0.0)
    value = F.col("category.value")
    pairs = [(key, float(weight)) for key, weight in target.items() if key is not None]
    mapped_weight = (
        F.create_map(*map(F.lit, chain(*pairs)))[value] if pairs else F.lit(None)
    )
    fallback_weight = F.when(value.isNull(), float(target.get(None, 0))).otherwise(0.0)
    return F.coalesce(mapped_weight, fallback_weight)
