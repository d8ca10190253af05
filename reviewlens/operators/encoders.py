"""Sentence encoders backed by a token embedding table, a custom batch model or an ONNX model."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import PurePosixPath
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from reviewlens.functions.batches import (
    BatchFunction,
    iter_chunks,
    get_list_lengths,
    map_lists,
    matrix_to_lists,
    to_lists,
)
from reviewlens.functions.letter_runs import (
    extract_alphanumeric_tokens,
    with_ascii_gaps,
)
from reviewlens.functions.vectors import segment_mean
from reviewlens.operators.word_vectors import BagSums, WordVectors

# Maximum number of tokens encoded per sentence.
ENCODER_WINDOW = 512

_SENTENCES_PER_SLICE = 4096
_SENTENCES_PER_TOKENIZE_BATCH = 1 << 15
_BAGS_SCHEMA = "bags array<array<string>>"
_VECTOR_SCHEMA = "vector array<double>"
# Elements are non-nullable so that Spark skips the null check on every value in a batch.
_VECTORS_SCHEMA = StructType().add(
    "vectors", ArrayType(ArrayType(DoubleType(), False), False)
)

BatchModel = Callable[[list[str]], np.ndarray]


class SentenceEncoder(Protocol):
    """Encoder interface for the sentence operators. Other columns are passed through."""

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the `sentences` array with `vectors`, one array of doubles per sentence."""

    def encode_mean(self, df: DataFrame) -> DataFrame:
        """Replace the `sentences` array with its mean `vector`, or zeros if it is empty."""


class TokenTableEncoder:
    """Encodes a sentence as the mean vector of its known alphanumeric tokens (case-sensitive).

    `encode` also adds `n_runs` and `known_runs`, per-sentence token counts that measure vocabulary
    coverage. A sentence with no in-vocabulary tokens gets a zero vector.
    """

    def __init__(self, table: DataFrame, window: int = ENCODER_WINDOW):
        self._vectors = WordVectors(table)
        self._window = window

    def encode(self, df: DataFrame) -> DataFrame:
        def build_columns(bags: BagSums) -> dict[str, pa.Array]:
            return {
                "n_runs": to_lists(bags.n_tokens, bags.bags_per_row),
                "known_runs": to_lists(bags.known_tokens, bags.bags_per_row),
                **_group_vectors_by_text(bags.means(), bags.bags_per_row),
            }

        counts_schema = StructType.fromDDL("n_runs array<int>, known_runs array<int>")
        return self._vectors.add_up(
            self._bags(df),
            StructType([*counts_schema, *_VECTORS_SCHEMA]),
            build_columns,
        )

    def encode_mean(self, df: DataFrame) -> DataFrame:
        return self._vectors.add_up(
            self._bags(df),
            _VECTOR_SCHEMA,
            lambda bags: _mean(bags.means(), bags.bags_per_row),
        )

    def _bags(self, df: DataFrame) -> DataFrame:
        normalized = df.withColumn(
            "sentences", F.transform("sentences", with_ascii_gaps)
        )
        tokenize = partial(_tokenize_sentences, self._window)
        return map_lists(
            normalized,
            ["sentences"],
            _BAGS_SCHEMA,
            lambda: tokenize,
            _SENTENCES_PER_TOKENIZE_BATCH,
        )


def _tokenize_sentences(window: int, rows: pa.RecordBatch) -> dict[str, pa.Array]:
    tokens = extract_alphanumeric_tokens(rows["sentences"].flatten(), window)
    return {"bags": to_lists(tokens, get_list_lengths(rows["sentences"]))}


@dataclass(frozen=True)
class ModelEncoder:
    """Encodes with any model that maps a list of sentences to a matrix.

    `load` runs once per task. Sentences in each batch are deduplicated and grouped by length to
    minimize padding.
    """

    load: Callable[[], BatchModel]
    batch_size: int = 64

    def encode(self, df: DataFrame) -> DataFrame:
        make_batch_fn = partial(self._start, _group_vectors_by_text)
        return map_lists(
            df, ["sentences"], _VECTORS_SCHEMA, make_batch_fn, _SENTENCES_PER_SLICE
        )

    def encode_mean(self, df: DataFrame) -> DataFrame:
        make_batch_fn = partial(self._start, _mean)
        return map_lists(
            df, ["sentences"], _VECTOR_SCHEMA, make_batch_fn, _SENTENCES_PER_SLICE
        )

    def _start(
        self, build_columns: Callable[[np.ndarray, np.ndarray], dict]
    ) -> BatchFunction:
        model = self.load()
        return lambda rows: build_columns(
            self._apply(model, rows["sentences"].flatten()),
            get_list_lengths(rows["sentences"]),
        )

    def _apply(self, model: BatchModel, sentences: pa.Array) -> np.ndarray:
        dict_array = sentences.dictionary_encode()
        distinct = dict_array.dictionary.to_pylist()
        if not distinct:
            return np.empty((0, 0))
        order = np.argsort([len(sentence) for sentence in distinct], kind="stable")
        embeddings = [
            model([distinct[i] for i in rows])
            for rows in iter_chunks(order, self.batch_size)
        ]
        return np.vstack(embeddings, dtype=float)[
            np.argsort(order)[dict_array.indices.to_numpy()]
        ]


def _group_vectors_by_text(
    vectors: np.ndarray, sentences_per_text: np.ndarray
) -> dict[str, pa.Array]:
    return {"vectors": to_lists(matrix_to_lists(vectors), sentences_per_text)}


def _mean(vectors: np.ndarray, sentences_per_text: np.ndarray) -> dict[str, pa.Array]:
    return {"vector": matrix_to_lists(segment_mean(vectors, sentences_per_text))}


def onnx_encoder(
    spark: SparkSession, network: str, tokenizer_path: str, window: int = ENCODER_WINDOW
) -> ModelEncoder:
    """Create an encoder from a pretrained transformer's ONNX file and `tokenizer.json`.

    Spark ships both files to the executors, which need `onnxruntime` and `tokenizers`. If the
    model's first output contains token embeddings, they are mean-pooled per sentence.
    """
    for path in (network, tokenizer_path):
        spark.sparkContext.addFile(path)
    file_names = (PurePosixPath(path).name for path in (network, tokenizer_path))
    return ModelEncoder(partial(_load_onnx_model, *file_names, window))


def _load_onnx_model(network: str, tokenizer_file: str, window: int) -> BatchModel:
    try:
        import onnxruntime
        from tokenizers import Tokenizer
    except ImportError as exc:
        raise ImportError(
            "the ONNX encoder needs reviewlens[onnx] on every executor"
        ) from exc

    tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_file))
    tokenizer.enable_truncation(window)
    tokenizer.enable_padding()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(SparkFiles.get(network), options)

    def encode_batch(sentences: list[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch(sentences)
        inputs = {
            "input_ids": np.array([encoding.ids for encoding in encodings], np.int64),
            "attention_mask": np.array(
                [encoding.attention_mask for encoding in encodings], np.int64
            ),
            "token_type_ids": np.array(
                [encoding.type_ids for encoding in encodings], np.int64
            ),
        }
        input_feed = {spec.name: inputs[spec.name] for spec in session.get_inputs()}
        output = session.run(None, input_feed)[0]
        if output.ndim == 2:
            return output
        mask = inputs["attention_mask"][:, :, None]
        return (output * mask).sum(axis=1) / np.maximum(mask.sum(axis=1), 1)

    return encode_batch
