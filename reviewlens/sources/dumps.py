"""Readers for review dumps: JSON Lines, usually gzipped, or files containing a single JSON array.

A *record* is a line that is exactly one JSON object. A field that is missing or has the wrong JSON
type is read as null, and unknown fields are ignored.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from reviewlens.functions import strict_json
from reviewlens.functions.batches import mark_run_starts
from reviewlens.functions.strict_json import get_json_field
from reviewlens.sources.lines import file_name, position, reader

# Output column, field path in the dump record, and converter that enforces the JSON type.
FIELDS = (
    ("asin", ("asin",), strict_json.as_string),
    ("reviewer_id", ("reviewerID",), strict_json.as_string),
    ("overall", ("overall",), strict_json.as_number),
    ("summary", ("summary",), strict_json.as_string),
    ("review_text", ("reviewText",), strict_json.as_string),
    ("unix_review_time", ("unixReviewTime",), strict_json.as_integer),
    ("review_time", ("reviewTime",), strict_json.as_string),
    ("reviewer_name", ("reviewerName",), strict_json.as_string),
    ("verified", ("verified",), strict_json.as_boolean),
    ("vote", ("vote",), strict_json.as_string),
    ("media_format", ("style", "Format:"), strict_json.as_string),
    ("color", ("style", "Color:"), strict_json.as_string),
    ("image", ("image",), strict_json.as_string_list),
)
COLUMNS = tuple(column for column, _, _ in FIELDS)
CORE_COLUMNS = ("asin", "reviewer_id", "overall", "summary", "review_text")

_DEPTH_DELTAS = bytes.maketrans(b"[{}]x", np.int8([1, 1, -1, -1, 0]).tobytes())
_NESTING_SCHEMA = (
    "part string, start bigint, serial bigint, net bigint, lowest bigint, marks_there bigint,"
    " opens_array boolean"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into a variant column `record`, which is null unless it is a JSON object."""
    return strict_json.with_json_object(lines, "line", "record")


def type_lines(lines: DataFrame) -> DataFrame:
    """Add `is_record` and the typed review columns to every line."""
    review_columns = _typed_columns(lambda name: get_json_field(F.col("record"), name))
    is_record = F.col("record").isNotNull().alias("is_record")
    return parse_lines(lines).select(*lines.columns, is_record, *review_columns)


def records(lines: DataFrame) -> DataFrame:
    """Replace `line` with the typed review columns, dropping lines that are not valid records."""
    return type_lines(lines).where("is_record").drop("is_record", "line")


def read_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_name` and the typed review columns from multi-line JSON array files.

    Raises `ValueError` unless every file contains exactly one array. These files are not
    splittable (one task parses each), so use JSON Lines for large dumps.
    """
    _require_single_arrays(spark, path)
    strict_json.allow_duplicate_json_keys(spark)
    field_names = dict.fromkeys(name for _, (name, *_), _ in FIELDS)
    schema = StructType([StructField(name, VariantType()) for name in field_names])
    elements = reader(spark).json(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        allowSingleQuotes=False,
        allowNonNumericNumbers=False,
    )
    return elements.select(file_name(), *_typed_columns(F.col))


def _typed_columns(get_field: Callable[[str], Column]) -> list[Column]:
    columns = []
    for column, (name, *nested_path), as_type in FIELDS:
        value = (
            get_json_field(get_field(name), *nested_path)
            if nested_path
            else get_field(name)
        )
        columns.append(as_type(value).alias(column))
    return columns


def _require_single_arrays(spark: SparkSession, path: str) -> None:
    """Validate that each file contains exactly one top-level JSON array.

    The JSON reader does not check this: it parses a file's first value and ignores the rest.
    After masking string literals, each file is tokenized into brackets and the text between them.
    Exactly one token must be at the top level, and it must open an array. Each batch of lines is
    pre-aggregated to one row on the map side, so only those summary rows are sorted.
    """
    text = reader(spark).text(path)
    masked = F.regexp_replace("value", r'"(?:[^"\\]++|\\.)*+"', "x")
    tokens = F.regexp_replace(F.regexp_replace(masked, r"\s+", ""), r"[^\[\]{}]+", "x")
    chunk_stats = text.select(*position(), tokens.alias("marks")).mapInArrow(
        _compute_nesting_depths, _NESTING_SCHEMA
    )
    running_window = Window.partitionBy("part").orderBy("start", "serial")
    min_depth = F.sum("net").over(running_window) - F.col("net") + F.col("lowest")
    top_level = chunk_stats.withColumn("depth", min_depth).where("depth <= 0")
    is_single_array = (F.sum("marks_there") == 1) & F.bool_and("opens_array")
    file_checks = top_level.groupBy("part").agg(is_single_array.alias("ok"))
    valid_count, example = file_checks.agg(
        F.count_if("ok"), F.min(F.when(~F.col("ok"), F.col("part")))
    ).first()
    if invalid_count := len(text.inputFiles()) - valid_count:
        example = example or "an empty one"
        raise ValueError(
            f"{invalid_count} file(s) are not one JSON array, such as {example}"
        )


def _compute_nesting_depths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the net depth change and minimum depth before any token, per chunk of a file split."""
    for batch in batches:
        chunk_starts = np.flatnonzero(
            mark_run_starts(batch["part"]) | mark_run_starts(batch["start"])
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            tokens = "".join(batch["marks"][start:end].to_pylist()).encode()
            if not tokens:
                continue
            deltas = np.frombuffer(tokens.translate(_DEPTH_DELTAS), np.int8)
            depths = np.cumsum(deltas) - deltas
            summary = {
                "net": [deltas.sum()],
                "lowest": [depths.min()],
                "marks_there": [np.count_nonzero(depths == depths.min())],
                "opens_array": [tokens[depths.argmin()] == ord("[")],
            }
            yield pa.record_batch(
                batch.slice(start, 1).drop_columns("marks").to_pydict() | summary
            )
