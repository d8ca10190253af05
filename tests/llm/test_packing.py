"""Tests for sequence packing against the reference tokenizer and best-fit decreasing."""

import bisect
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewlens.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from reviewlens.llm.packing_plan import plan_sequences
from reviewlens.llm.queries import pack_document_chunks
from reviewlens.llm.texts import Texts
from reviewlens.llm.tokenizing import WordwiseTokenizer
from tests.llm.corpora import make_documents_df, edge_case_rows, read_sample_rows

EDGE_CASE_STRINGS = [
    *"aZé1 \n\t.,'|<\x1c\x85\xa0 　×я日😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_str(definition())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_sequences(chunks, capacity):
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_caching_preserves_token_ids(name):
    reference = Tokenizer.from_str(definition(name))
    wordwise = WordwiseTokenizer(definition(name))

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = wordwise.encode(Texts.of(pa.array(texts, pa.string())))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_reference()
    unicode_text = "".join(
        f" a{chr(code)} {chr(code)}b{chr(code)}  " for code in range(0x900)
    )
    ids, _ = wordwise.encode(Texts.of(pa.array([unicode_text])))
    assert ids.tolist() == reference.encode(unicode_text, add_special_tokens=False).ids


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern, count in plan_sequences(histogram, 40).items():
        assert 0 < sum(pattern) <= 40
        for length in pattern:
            assigned_counts[length] += count
    assert assigned_counts == histogram


def test_exact_fit_uses_fewer_sequences_than_best_fit_decreasing():
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert best_fit_decreasing(lengths, 100) == 11
    assert plan_sequences(Counter(lengths), 100) == {
        (51, 26, 23): 6,
        (27, 27, 23, 23): 3,
    }


def test_packing_matches_reference_on_sample_documents(spark, sample_folder):
    actual = pack_document_chunks(spark, sample_folder).collect()
    expected = expected_chunks(read_sample_rows(sample_folder), 1024)
    assert sorted(row[:5] for row in actual) == sorted(
        (*e[:4], zlib.crc32(e[4])) for e in expected
    )
    baseline_count = best_fit_decreasing([row.length for row in actual], 1024)
    assert count_sequences(actual, 1024) <= 1.002 * baseline_count


def test_edge_case_rows_round_trip_through_sequences(spark, either_plan):
    rows = edge_case_rows() + [
        (20 + extra, " a" * (15 + extra)) for extra in (-1, 0, 1, 16)
    ]
    packed_df = pack_documents(make_documents_df(spark, rows), capacity=16)
    chunks = packed_df.collect()
    assert Counter(row[:5] for row in chunks) == Counter(expected_chunks(rows, 16))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(count_sequences(chunks, 16)))
    assert all(
        sequences[c.sequence_id][4 * c.offset :].startswith(c.ids) for c in chunks
    )


def test_handles_empty_input(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
