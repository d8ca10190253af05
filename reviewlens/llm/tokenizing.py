"""Batch tokenization that encodes each distinct word only once."""

import json
import string
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reviewlens.functions.batches import iter_chunks, get_list_lengths, to_lists
from reviewlens.llm.texts import Texts, reduce_segments

_MAX_CACHE_BYTES = 48 << 20
_PARTS_PER_BATCH = 1 << 9
# Byte-level vocabularies map non-printable bytes, in order, to code points starting at U+0100.
_BYTE_TO_UNICODE = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100)))
# A space followed by UTF-8 Latin or Cyrillic letters, which the pre-tokenizer never splits.
_PLAIN_WORD = r"^ (?:[A-Za-z]|\xc3[^\x97\xb7]|[\xc4-\xc9\xd0\xd1][\x80-\xbf])+$"


class WordwiseTokenizer:
    """Caching tokenizer that matches a `tokenizers` definition, without adding special tokens.

    Byte-level BPE never merges across word boundaries, so texts are split there and the token ids
    of each segment are cached. For any other tokenizer type, texts are encoded unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._closing_marks = _closing_marks(self._tokenizer)
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._closing_marks is not None:
            is_boundary[1:-1] = self._word_ends(texts)
        is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        segments = Texts(texts.data, offsets).to_arrow().dictionary_encode()
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        counts = reduce_segments(
            get_list_lengths(ids), np.diff(np.searchsorted(offsets, texts.bounds))
        )
        return ids.flatten().to_numpy(), counts

    def _word_ends(self, texts: Texts) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that no token can span."""
        is_letter = texts.lower().between("a", "z")
        is_non_space = texts.between("!", "~")
        # No character from U+00C0 to U+07FF is whitespace.
        is_non_space[1:] |= texts.between("\xc3", "\xdf")[:-1]
        is_delimiter = texts.among(self._closing_marks)
        return (is_non_space[:-1] & texts.blanks()[1:]) | (
            is_letter[:-1] & is_delimiter[1:]
        )

    def _ids_of(self, segments: pa.BinaryArray) -> pa.ListArray:
        if self._parts.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._parts, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            segments.take(cache_misses), _PLAIN_WORD
        ).to_numpy(False)
        is_word = is_word & (self._closing_marks is not None)
        words = cache_misses[is_word]
        others = cache_misses[~is_word]
        cache_indices[np.r_[words, others]] = len(self._parts) + np.arange(
            len(cache_misses)
        )
        words = segments.take(words)
        others = segments.take(others)
        self._parts = pa.concat_arrays([self._parts, words, others])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._ask_model, iter_chunks(words, _PARTS_PER_BATCH)),
                *map(self._ask_tokenizer, iter_chunks(others, _PARTS_PER_BATCH)),
            ]
        )
        return self._ids.take(cache_indices)

    def _ask_model(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode plain words with BPE merges only, at a third of the full tokenizer's cost."""
        mapped_text = (
            Texts.of(words).data.tobytes().decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        space = chr(_BYTE_TO_UNICODE[ord(" ")])
        tokens = list(
            map(
                self._tokenizer.model.tokenize,
                mapped_text.replace(space, f" {space}").split(),
            )
        )
        ids = np.array([token.id for word in tokens for token in word], np.uint32)
        return to_lists(ids, list(map(len, tokens)))

    def _ask_tokenizer(self, segments: pa.BinaryArray) -> pa.ListArray:
        strings = [segment.decode(errors="replace") for segment in segments.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return to_lists(
            np.fromiter(chain.from_iterable(ids), np.uint32), list(map(len, ids))
        )

    def _forget(self) -> None:
        self._parts = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def _closing_marks(tokenizer: Tokenizer) -> str | None:
    """Return the delimiters that always end an alphabetic word, or None if splitting is unsafe."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    reserved_chars = {
        character for token in added_tokens for character in token.content
    }
    if (
        tokenizer.normalizer is not None
        or not required_config.items() <= config.items()
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        or any(token.content.isalpha() for token in added_tokens)
        or reserved_chars & set(string.whitespace)
    ):
        return None
    return "".join(sorted(set(" " + string.punctuation) - reserved_chars))
