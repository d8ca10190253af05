"""An append-only Parquet table that is updated by adding folders, never by rewriting them."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import get_shuffle_partitions
from reviewlens.sources import files

# Target Parquet bytes per merge task. Sorting them takes a few times as much memory.
_TASK_BYTES = 32 << 20


@dataclass(frozen=True)
class IncrementalTable:
    """A table defined as the `merge` of all its increments. Supports one writer at a time.

    `merge` must be associative, like a sum or a maximum. Increments are committed atomically,
    and writes are idempotent by name. Every `fan_in` increments are also compacted into one
    folder, then every `fan_in` of those, and so on. Reads therefore open few folders, while
    write amplification stays low as the history grows.

    If the rows have a non-null `key`, and the keys that occur after the oldest folder are few
    enough to broadcast, a read merges only those and the bulk of the table is not shuffled.
    Otherwise it merges all folders in one pass, as joining on the keys would shuffle it twice.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    key: Sequence[str] = ()
    fan_in: int = 16

    def has(self, name: str) -> bool:
        """Return whether an increment with this name exists."""
        return any(folder.partition("-")[2] == name for folder in self._increments())

    def add(
        self, df: DataFrame, name: str | None = None, **side_tables: DataFrame
    ) -> None:
        """Append an increment and its `side_tables`, unless one with this name already exists."""
        self.writer()(df, name, **side_tables)

    def writer(self) -> Callable[..., None]:
        """Return an `add` function for long-running jobs that lists existing increments once."""
        increments = self._increments()
        committed_names = {folder.partition("-")[2] for folder in increments}

        def add_increment(
            df: DataFrame, name: str | None = None, **side_tables: DataFrame
        ) -> None:
            if name is not None and name in committed_names:
                return
            folder = f"{len(increments):010d}-{name or ''}"
            with files.publishing(
                self.spark, f"{self.path}/increments/{folder}"
            ) as staging_path:
                self.merge(df).write.parquet(f"{staging_path}/rows")
                for label, side_df in side_tables.items():
                    side_df.write.parquet(f"{staging_path}/{label}")
            increments.append(folder)
            committed_names.add(name)

            end, span = len(increments), 1
            while end % (span * self.fan_in) == 0:
                span *= self.fan_in
            if span > 1:
                compacted_df = self._read(increments, since=end - span)
                files.publish_table(compacted_df, self._merged(end - span, end))

        return add_increment

    def read(self) -> DataFrame:
        """Return a merged snapshot of the current increments, unaffected by later writes."""
        return self._read(self._increments(), since=0)

    def _read(self, increments: list[str], since: int) -> DataFrame:
        paths = list(self._parts(increments, since))
        if not paths:
            raise FileNotFoundError(f"nothing was added to {self.path} yet")
        base_df = self.spark.read.parquet(paths[0])
        if len(paths) == 1:
            return base_df
        updates_df = self.spark.read.schema(base_df.schema).parquet(*paths[1:])
        if not self.key:
            return self.merge(base_df.union(updates_df))
        key = list(self.key)
        if (
            _estimated_bytes(updates_df.select(key))
            > self.spark._jconf.autoBroadcastJoinThreshold()
        ):
            # Keys are unique within a folder, so a map-side merge would only add a needless sort.
            return self.merge(_repartition_by_key(base_df.union(updates_df), key))
        upserted_df = self.merge(
            base_df.join(updates_df, key, "left_semi").unionByName(updates_df)
        )
        return upserted_df.unionByName(base_df.join(updates_df, key, "left_anti"))

    def read_notes(self, label: str) -> DataFrame:
        """Read the side table `label` across all increments. At least one must contain it."""
        return self.spark.read.parquet(f"{self.path}/increments/[0-9]*/{label}")

    def _increments(self) -> list[str]:
        return files.list_children(self.spark, f"{self.path}/increments")

    def _merged(self, start: int, end: int) -> str:
        return f"{self.path}/merged/{start:010d}-{end:010d}"

    def _parts(self, increments: list[str], start: int) -> Iterator[str]:
        """Yield the fewest folders that cover each increment from `start` onward exactly once."""
        # Names are sorted, so the longest compacted range is kept for each start index.
        compacted_folders = files.list_children(self.spark, f"{self.path}/merged")
        end_by_start = dict(map(int, name.split("-")) for name in compacted_folders)
        while start < len(increments):
            if start in end_by_start:
                yield self._merged(start, end_by_start[start])
            else:
                yield f"{self.path}/increments/{increments[start]}/rows"
            start = end_by_start.get(start, start + 1)


def _estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins, which is derived from file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _repartition_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Repartition by `key`, exceeding the session's shuffle partition count for large inputs."""
    num_partitions = math.ceil(_estimated_bytes(df) / _TASK_BYTES)
    if num_partitions > get_shuffle_partitions(df.sparkSession):
        return df.repartition(num_partitions, *key)
    return df.repartition(*key)
