"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.joins import measure_size

DOCUMENT_KEY = ["id", "variant"]
_MAX_ID = (1 << 63) - 1


def wrap_rows(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `helper_cols` without name collisions."""
    return df.select(F.struct("*").alias("row"), *named(helper_cols))


def unwrap_rows(wrapped: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the `row` struct and append `output_cols`, replacing columns of the same name."""
    passthrough_cols = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return wrapped.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *named(output_cols)
    )


def named(columns: dict[str, Column]) -> list[Column]:
    """Alias each column to its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def document_key() -> dict[str, Column]:
    """Return the non-null key columns `id` and `variant`. Keys sort by `doc_id` with nulls last,
    and are equal only for rows with the same `doc_id` and `text`."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        "variant": F.xxhash64(F.col("doc_id").isNull(), "text"),
    }


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits the session's broadcast threshold.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(df) if measure_size(df).fits_broadcast(df.sparkSession) else df
