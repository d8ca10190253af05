"""SparkSession defaults and the thresholds at which a job switches to its large-data plan."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.reviewlens.broadcastBytes"
BLOCK_BYTES = "spark.reviewlens.blockBytes"
TASK_ROWS = "spark.reviewlens.taskRows"

_DEFAULT_LIMITS = {
    # Maximum size of a broadcast table.
    BROADCAST_BYTES: 128 << 20,
    # Maximum size of the vector block a task holds from one side when comparing two tables.
    BLOCK_BYTES: 32 << 20,
    # Maximum rows per key in a single task; skewed keys above this limit are split.
    TASK_ROWS: 2_000_000,
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every request id, so it must be able to exceed available memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Every sort and aggregation first zeroes a whole memory page, which is up to 64 MiB by default.
    "spark.buffer.pageSize": "2m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Large Arrow batches have been seen to stall on the loopback TCP link to a Python worker. Unix
    # socket paths are limited to about 100 bytes, which a container's own directory may exceed.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("reviewlens")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def limit(spark: SparkSession, name: str) -> int:
    """Read one of the `spark.reviewlens.*` limits from the session config."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def choose_task_count(spark: SparkSession, row_count: int, min_rows: int) -> int:
    """Choose the number of tasks for processing `row_count` rows.

    Use one task per `min_rows` rows, up to the default parallelism. Add more tasks if each would
    otherwise process more than `spark.reviewlens.taskRows` rows.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(1, parallelism, math.ceil(row_count / limit(spark, TASK_ROWS)))
