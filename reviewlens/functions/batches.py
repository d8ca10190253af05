"""Vectorized operations on the Arrow batches of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
BatchFunction = Callable[[pa.RecordBatch], Mapping[str, pa.Array]]
# An array of keys and a matrix with one row per key.
KeyedRows = tuple[pa.Array, np.ndarray]

# Spark sizes batches by row count, so long texts can produce very large intermediate results.
# Limit memory use by slicing each batch after roughly this many list elements.
_ELEMENTS_PER_SLICE = 1 << 17

# Attribute on a `map_batches` result that stores its source DataFrame and batch transform.
_ORIGIN = "_reviewlens_origin"


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: StructType
) -> DataFrame:
    """Apply `transform` with `mapInArrow`, fusing directly chained calls into one Python worker.

    Vectors are much larger than their source texts. Fusing avoids a round trip through the JVM
    for intermediate vectors that are only needed for scoring.
    """
    origin = None if df.is_cached else vars(df).get(_ORIGIN)
    source_df, upstream_transform = origin or (df, iter)

    def apply_fused(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return transform(upstream_transform(batches))

    result_df = source_df.mapInArrow(apply_fused, schema)
    vars(result_df)[_ORIGIN] = source_df, apply_fused
    return result_df


def map_lists(
    df: DataFrame,
    input_cols: Sequence[str],
    output_schema: str | StructType,
    make_batch_fn: Callable[[], BatchFunction],
    elements_per_slice: int = _ELEMENTS_PER_SLICE,
) -> DataFrame:
    """Replace `input_cols` with the columns in `output_schema`; the first input must be a list.

    `make_batch_fn` runs once per task and returns the function that computes each slice's outputs.
    """
    passthrough_schema = df.drop(*input_cols).schema
    added_schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    schema = StructType([*passthrough_schema, *added_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = make_batch_fn()
        for batch in batches:
            slice_ids = (
                np.cumsum(_count_elements(batch[input_cols[0]])) // elements_per_slice
            )
            _, starts, lengths = np.unique(
                slice_ids, return_index=True, return_counts=True
            )
            for rows in map(batch.slice, starts, lengths):
                columns = {
                    **batch_fn(rows),
                    **{name: rows[name] for name in passthrough_schema.names},
                }
                yield pa.record_batch(columns).select(schema.names)

    return map_batches(df, process_batches, schema)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list in an Arrow column, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert each row of `matrix` to an Arrow list."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_columns(columns: Mapping[str, pa.Array | np.ndarray]) -> pa.BinaryArray:
    """Serialize equal-length columns to one Arrow IPC value that Spark transfers as a single row."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def from_parcel(parcel: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a value from `pack_columns` into a record batch without copying."""
    return pa.ipc.open_stream(parcel.as_buffer()).read_next_batch()


def iter_chunks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Iterate over consecutive chunks of at most `size` rows."""
    return (rows[start : start + size] for start in range(0, len(rows), size))


def mark_run_starts(values: pa.Array) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    changes = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.r_[True, changes][: len(values)]


def sum_sorted_rows_by_key(batches: Iterable[KeyedRows]) -> Iterator[KeyedRows]:
    """Sum rows by key. Equal keys must be contiguous, including across batch boundaries."""
    buffered_keys, buffered_rows = None, np.empty(0)
    for keys, rows in batches:
        if not len(keys):
            continue
        if not (is_new_key := mark_run_starts(keys)).all():
            keys = keys.filter(is_new_key)
            rows = np.add.reduceat(rows, np.flatnonzero(is_new_key))
        if len(buffered_rows) and buffered_keys[-1] == keys[0]:
            rows[0] += buffered_rows[-1]
            buffered_keys = buffered_keys[:-1]
            buffered_rows = buffered_rows[:-1]
        if len(buffered_rows):
            yield buffered_keys, buffered_rows
        buffered_keys, buffered_rows = keys, rows
    if len(buffered_rows):
        yield buffered_keys, buffered_rows


def _count_elements(lists: pa.Array) -> np.ndarray:
    lengths = get_list_lengths(lists)
    elements = lists.flatten()
    if not isinstance(elements, pa.ListArray):
        return lengths
    return lengths + np.bincount(
        get_parent_indices(lengths), _count_elements(elements), len(lists)
    )
