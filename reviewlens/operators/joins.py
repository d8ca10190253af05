"""Joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    StructType,
)

from reviewlens.session import BROADCAST_BYTES, TASK_ROWS, limit
from reviewlens.workspace import materialize

# Expected row count in the hot key sample for a key at the per-task row limit.
_SAMPLED_ROWS_PER_TASK = 200
# Maximum number of hot keys that get their own salt count, which bounds the broadcast size.
_MAX_HOT_KEYS = 100_000
_SALT_RANGE = 1 << 30
# Maximum number of keys to push down as an IN filter.
_MAX_PUSHDOWN_KEYS = 2000


@dataclass(frozen=True)
class TableSize:
    """A table's row count and in-memory size in bytes."""

    rows: int
    bytes: int

    @property
    def row_bytes(self) -> int:
        return max(1, self.bytes // max(1, self.rows))

    def fits_broadcast(self, spark: SparkSession) -> bool:
        return self.bytes <= limit(spark, BROADCAST_BYTES)


def measure_size(df: DataFrame) -> TableSize:
    """Count rows and estimate bytes. This is a full scan, so materialize expensive inputs first."""
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes(df.schema))).first()
    return TableSize(row_count, total_bytes or 0)


def row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size in bytes of each row with this schema."""
    return sum(
        (_estimate_value_bytes(F.col(field.name), field.dataType) for field in schema),
        F.lit(8),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(16),
        )
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif not isinstance(data_type, ArrayType):
        return F.lit(8)
    elif isinstance(data_type.elementType, FloatType | IntegerType):
        payload_bytes = F.array_size(value) * 4
    elif isinstance(data_type.elementType, NumericType):
        payload_bytes = F.array_size(value) * 8
    else:
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    return F.coalesce(payload_bytes, F.lit(0)) + 16


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    size: TableSize | None = None,
) -> DataFrame:
    """Join `facts`, whose keys may be heavily skewed, to a lookup `table` with few rows per key.

    The table is broadcast if it is small enough; otherwise the hot keys are salted. `how` is
    "inner", "left", "left_semi" or "left_anti". Pass `size` if an upper bound is already known.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if (size or measure_size(table)).fits_broadcast(facts.sparkSession):
        return facts.join(F.broadcast(table), join_keys, how)

    hot_keys = F.broadcast(_estimate_hot_keys(facts, join_keys))
    # If the hot key list hit its cap, unlisted keys may need as many salts as its smallest entry.
    n_hot_keys, min_salts = hot_keys.agg(F.count("*"), F.min("_salts")).first()
    n_salts = F.coalesce(
        "_salts", F.lit(min_salts if n_hot_keys == _MAX_HOT_KEYS else 1)
    )
    # Null keys never match, so their rows can go to any partition.
    salt_range = F.coalesce(
        *(F.when(F.col(key).isNull(), _SALT_RANGE) for key in join_keys), n_salts
    )
    salted = facts.join(hot_keys, join_keys, "left").withColumn(
        "_salt", _salt(facts.columns, salt_range)
    )
    replicated = table.join(hot_keys, join_keys, "left").withColumn(
        "_salt", explode_salts(n_salts)
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_by_key(large_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Inner join `large_df` to `keys_df` on `key`.

    Small key sets are pushed down to the scan, enabling data skipping on tables sorted by `key`.
    """
    size = measure_size(keys_df)
    if size.rows <= _MAX_PUSHDOWN_KEYS:
        large_df = large_df.where(
            F.col(key).isin({row[key] for row in keys_df.select(key).collect()})
        )
    return lookup(large_df, keys_df, key, size=size)


def _salt(columns: Sequence[str], n_salts: Column) -> Column:
    """Return a salt in [0, `n_salts`) that is deterministic across task retries.

    The hash includes the partition id so that duplicate rows are also spread across salts.
    """
    return F.pmod(F.xxhash64(F.spark_partition_id(), *columns), n_salts)


def explode_salts(n_salts: Column) -> Column:
    """Replicate the row once for each salt in [0, `n_salts`)."""
    return F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))


def _estimate_hot_keys(facts: DataFrame, join_keys: list[str]) -> DataFrame:
    """Estimate from a sample which keys exceed the per-task row limit, and their salt counts."""
    task_rows = limit(facts.sparkSession, TASK_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / task_rows)
    return materialize(
        facts.select(*join_keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / (fraction * task_rows)).alias("_salts"))
        .where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
