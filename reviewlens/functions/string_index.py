"""An index for looking up many small batches of strings in one large array of keys."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reviewlens.functions.batches import iter_chunks

# Up to this many keys, it is faster to let Arrow rehash them for every batch.
_SMALL_INDEX_THRESHOLD = 1 << 16


class StringIndex:
    """A lookup index that hashes its keys once, so lookups stay cheap as the key count grows."""

    def __init__(self, keys: pa.Array):
        self._keys = keys
        self._order = None
        self._hashes = None
        if len(keys) > _SMALL_INDEX_THRESHOLD and not keys.null_count:
            hashes, order = np.unique(_hashes(keys), return_index=True)
            if len(hashes) == len(keys):
                self._order = order.astype(np.int32)
                self._hashes = hashes

    def places(self, values: pa.Array) -> np.ndarray:
        """Return the index of each value's first occurrence in the keys, or -1 if not found."""
        if self._hashes is None or not len(values):
            return pc.index_in(values, self._keys).fill_null(-1).to_numpy()
        encoded = values.dictionary_encode("encode")
        positions = np.searchsorted(
            self._hashes, _hashes(encoded.dictionary.fill_null(""))
        )
        candidates = self._order.take(positions, mode="clip")
        is_found = pc.equal(self._keys.take(candidates), encoded.dictionary).fill_null(
            False
        )
        return pc.if_else(is_found, candidates, -1).take(encoded.indices).to_numpy()


def _hashes(strings: pa.Array) -> np.ndarray:
    chunks = (
        chunk.to_numpy(zero_copy_only=False)
        for chunk in iter_chunks(strings, _SMALL_INDEX_THRESHOLD)
    )
    return np.concatenate(
        [pd.util.hash_array(chunk, categorize=False) for chunk in chunks]
    )
