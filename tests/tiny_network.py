"""A minimal ONNX sentence encoder for tests that only performs a per-token embedding lookup."""

from pathlib import Path

import numpy as np
import pytest

_FLOAT, _INT64 = 1, 7


def write(folder: Path, words: list[str], vectors: np.ndarray) -> tuple[str, str]:
    """Write the model and its tokenizer. The first word is both the padding and unknown token."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {word: token_id for token_id, word in enumerate(words)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, words[0]))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    # Spark identifies distributed files by base name only, so names must be unique per test.
    model_path, tokenizer_path = (
        folder / f"{folder.name}.{ext}" for ext in ("onnx", "json")
    )
    tokenizer.save(str(tokenizer_path))

    shape = [(1, size) for size in vectors.shape]
    table = _encode_message(
        *shape, (2, _FLOAT), (8, "table"), (9, vectors.astype("<f4").tobytes())
    )
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
            ),
        ),
        (2, "lookup"),
        (5, table),
        (11, _encode_value_info("input_ids", _INT64)),
        (12, _encode_value_info("states", _FLOAT)),
    )
    model_path.write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    return str(model_path), str(tokenizer_path)


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode a protobuf message from (field number, value) pairs, numbered as in onnx.proto."""
    encoded = b""
    for number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
