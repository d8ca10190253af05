"""String lookups in large vocabularies."""

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.functions import string_index
from reviewlens.functions.string_index import StringIndex

KEYS = ["", "é", *map(str, range(70_000))]
LOOKUP_KEYS = pa.array(["69999", "é", "unknown", None, "", "é"])
EXPECTED_INDICES = [70_001, 1, -1, -1, 0, 1]


def test_large_vocabulary_is_not_rehashed_per_batch(monkeypatch):
    index = StringIndex(pa.array(KEYS))
    monkeypatch.delattr(string_index.pc, "index_in")
    assert index.places(LOOKUP_KEYS).tolist() == EXPECTED_INDICES


def test_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        string_index, "_hashes", lambda keys: np.zeros(len(keys), np.uint64)
    )
    assert StringIndex(pa.array(KEYS)).places(LOOKUP_KEYS).tolist() == EXPECTED_INDICES


@pytest.mark.parametrize("keys", [[], KEYS])
def test_empty_batch_returns_no_indices(keys):
    assert not len(StringIndex(pa.array(keys, pa.string())).places(LOOKUP_KEYS[:0]))
