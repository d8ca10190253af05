"""Per-task memory usage when serializing a block of ratings."""

import numpy as np
import pyarrow as pa

from reviewlens.functions.batches import from_parcel
from reviewlens.operators.least_squares import _RATING, _serialize_block

ROWS, SENDERS, REVIEWERS = 100_000, 20, 997


def ratings_from(first):
    row_ids = np.arange(first, first + 1000)
    return pa.record_batch(
        {
            "own": [f"{n:080}" for n in row_ids // 70],
            "other": [f"r{n:03}" for n in row_ids % REVIEWERS],
            "held_out": np.zeros(len(row_ids), bool),
            "overall": 1.0 + row_ids % 5,
            "role": np.full(len(row_ids), _RATING, np.int32),
            "to": np.int32(row_ids % REVIEWERS % SENDERS),
            "squares": pa.nulls(len(row_ids), pa.float64()),
            "n": pa.nulls(len(row_ids), pa.int64()),
            "home": np.zeros(len(row_ids), np.int32),
        }
    )


def packed():
    return _serialize_block(SENDERS, map(ratings_from, range(0, ROWS, 1000)))


def test_block_serialization_does_not_buffer_input_rows():
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = max(pa.total_allocated_bytes() for _ in packed()) - baseline_bytes
    assert peak_bytes < 0.4 * ratings_from(0).nbytes * ROWS / 1000


def test_rating_ids_are_preserved_across_batches_and_senders():
    payloads = (
        row["parcel"][0] for row in packed() if row["role"][0].as_py() == _RATING
    )
    ratings = pa.Table.from_batches(map(from_parcel, payloads))
    positions = np.argsort(sorted(range(REVIEWERS), key=lambda n: (n % SENDERS, n)))
    assert np.array_equal(ratings["id"], np.arange(ROWS) // 70)
    assert np.array_equal(ratings["place"], positions[np.arange(ROWS) % REVIEWERS])
