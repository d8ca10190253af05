"""Store intermediate results in the cluster's shared folder, where they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. A cluster must name one, since
    its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not files.contains(
            spark, configured_dir, current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="reviewlens-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(f"file:{temp_dir}")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def release_shuffles(checkpointed_df: DataFrame) -> DataFrame:
    """Clean up the shuffle dependencies of an already checkpointed DataFrame, and return it.

    Otherwise the shuffle files stay on the executors until JVM garbage collection happens to run.
    """
    checkpointed_df.rdd.cleanShuffleDependencies()
    return checkpointed_df


def materialize_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` as a new Parquet table, by default in the shared folder, and read it back.

    Unlike a checkpoint, the table supports column pruning and has an accurate size estimate.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    files.publish_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def create_non_adaptive_session(
    spark: SparkSession, num_partitions: int
) -> SparkSession:
    """Create a session with `num_partitions` shuffle partitions and adaptive execution disabled.

    A checkpoint only preserves its partitioning, and so avoids another shuffle, when AQE is off.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind `df` to another session in this application, so it runs with that session's config."""
    view_name = f"reviewlens_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent steps concurrently, so each can use cores that the others leave idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Yield a function that queues steps on one background thread. Wait for all of them on exit."""
    futures = []
    with ThreadPoolExecutor(1) as pool:
        yield lambda step: futures.append(
            pool.submit(inheritable_thread_target(spark)(step))
        )
    for future in futures:
        future.result()
