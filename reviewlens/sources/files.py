"""File and folder utilities for any file system that Spark can write to.

Nothing here deletes or overwrites. Outputs are written to a hidden staging path and renamed into
place, so an existing folder is always complete and an interrupted job can safely be rerun.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system for `path` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_new_path(spark: SparkSession, path: str) -> None:
    """Fail fast with `FileExistsError` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    folder_uri, path_uri = (
        _resolve_path(spark, name)[1].toString().rstrip("/") + "/"
        for name in (folder, path)
    )
    return path_uri.startswith(folder_uri)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Lazily yield the size in bytes of each file at or under `path`, recursively."""
    fs, hadoop_path = _resolve_path(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        yield listing.next().getLen()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, and rename it to `path` if the block succeeds."""
    require_new_path(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    staging_path = f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    yield staging_path
    require_new_path(spark, path)
    if not fs.rename(_resolve_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def publish_table(df: DataFrame, path: str) -> None:
    """Write `df` as a new Parquet table that becomes visible only once it is complete."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)


def write_json(spark: SparkSession, path: str, content: Mapping[str, Any]) -> None:
    """Write a small new JSON file, such as a model's settings."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by `write_json`."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def claim_folder(
    spark: SparkSession, folder: str, job_config: Mapping[str, Any]
) -> None:
    """Record a resumable job's input and settings in `folder`, or verify they match the saved ones.

    Completed steps found in the folder are reused, which is only safe for the same job.
    """
    marker_path = f"{folder}/job.json"
    if exists(spark, marker_path):
        if read_json(spark, marker_path) != json.loads(json.dumps(job_config)):
            raise FileExistsError(
                f"{folder} belongs to a run with other input or settings"
            )
    elif list_children(spark, folder):
        raise FileExistsError(f"{folder} holds files of something else")
    else:
        with publishing(spark, marker_path) as staging_path:
            write_json(spark, staging_path, job_config)
