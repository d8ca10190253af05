"""Helpers for building small synthetic corpora and loading the sample documents."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "variant",
    "count",
    "bucket",
    "node",
    "kept",
    "score",
    "length",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate reproducible sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "zu", "pi", "do", "ße"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, blank, very long and duplicate texts with null, duplicate and extreme IDs."""
    text = generate_text(0, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "one"),
        (5, text),
        (5, text),
        (6, text),
        (7, generate_text(1, 60)),
        (7, generate_text(2, 60)),
        (None, generate_text(3, 60)),
        (None, None),
        (-(1 << 63), "naïve café 日本語 😀 \x00 a b\x1cc"),
        (1 << 62, generate_text(4, 120_000)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus extra columns that must not affect results."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return df.withColumns(extra_cols | {"tags": F.create_map(F.lit("a"), F.lit(1))})


def has_python_step(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))


def read_sample_rows(
    folder: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, by default `doc_id` and `text`."""
    table = pq.read_table(
        Path(folder, f"{table_name}.parquet"), columns=[*columns] or ["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")
