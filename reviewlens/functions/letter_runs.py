"""Batch tokenization of text into Unicode alphanumeric tokens.

A regex match per token costs more than looking up and summing its vector. A regex is therefore
used only to classify non-ASCII characters, after which token boundaries are found byte by byte.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.batches import get_list_lengths, to_lists

_NON_ALNUM_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


def with_ascii_gaps(text: Column) -> Column:
    """Replace non-ASCII characters that are neither letters nor digits with spaces."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(
        F.regexp_replace(text, r"[^\x00-\x7F\p{L}\p{N}]", " ")
    )


def extract_alphanumeric_tokens(texts: pa.Array, max_tokens: int) -> pa.ListArray:
    """Return the first `max_tokens` tokens of each text, preserving case.

    The texts must be preprocessed by `with_ascii_gaps`.
    """
    # A slice shares its parent batch's buffers; copy it to process only its own bytes.
    validity, offsets, data = pa.concat_arrays([texts]).buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_NON_ALNUM_TO_SPACE)),
    ]
    normalized = pc.ascii_trim_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), buffers)
    )
    tokens = pc.ascii_split_whitespace(normalized)
    token_counts = get_list_lengths(tokens)
    # Splitting an empty string yields one empty token, which must be dropped.
    output_counts = np.minimum(token_counts, max_tokens) * (
        pc.binary_length(normalized).fill_null(0).to_numpy() > 0
    )
    keep_mask = np.repeat(
        np.tile([True, False], len(texts)),
        np.c_[output_counts, token_counts - output_counts].ravel(),
    )
    return to_lists(tokens.flatten().filter(keep_mask), output_counts)
