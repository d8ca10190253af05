"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame

from reviewlens.sources.tables import TableReader


class CorpusTables(TableReader):
    """Reads `documents`, `labels` and `pages`, inferring each schema from its Parquet files."""

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))
