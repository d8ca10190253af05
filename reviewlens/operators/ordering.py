"""Top-k and prefix sum operators that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.workspace import materialize

_MAX_PRERANK_BUCKETS = 1024


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. `order_by` must break every tie.

    Spark limits each input partition to `k` rows per group before the shuffle, but only for a
    small `k`. For a larger `k`, rows are first pre-ranked within hash buckets.
    """
    conf = df.sparkSession.conf
    if not group_by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        bucket_count = min(
            _MAX_PRERANK_BUCKETS, df.sparkSession.sparkContext.defaultParallelism
        )
        bucketed = df.withColumn("_heat", F.pmod(F.xxhash64(*df.columns), bucket_count))
        df = _rank_and_limit(
            bucketed, [*group_by, "_heat"], order_by, k, rank_col
        ).drop("_heat", rank_col)
    return _rank_and_limit(df, group_by, order_by, k, rank_col)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group. Null keys form their own group."""
    return top_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def with_exclusive_prefix_sum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over all rows with a lower `key_col`, using a parallel sort.

    `key_col` must be unique.
    """

    def sum_preceding(window: Window) -> Column:
        return F.sum(value_col).over(window) - F.col(value_col)

    sorted_df = materialize(
        df.orderBy(key_col).withColumn("_part", F.spark_partition_id())
    )
    # One row per partition, so both the window and the broadcast are small.
    partition_totals = sorted_df.groupBy("_part").agg(F.sum(value_col).alias(value_col))
    offsets = partition_totals.select(
        "_part", sum_preceding(Window.orderBy("_part")).alias("_shift")
    )
    prefix_sum = F.col("_shift") + sum_preceding(
        Window.partitionBy("_part").orderBy(key_col)
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), "_part")
    return with_offsets.withColumn(output_col, prefix_sum).drop("_part", "_shift")


def _rank_and_limit(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
