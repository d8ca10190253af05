"""Text cleaning, tokenization and sentence boundary detection."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.functions.sentences import (
    RULE_BASED_BOUNDARY,
    first_sentence,
    sentence_list,
)
from reviewlens.operators import corpus, sentences
from reviewlens.plans.embeddings import detect_sentences_by_language_rules
from tests.support import run_sql

edge_case_texts = st.lists(
    st.text("ab_7é😀.!? \t\n\x0b\xa0'", max_size=20), min_size=40, max_size=80
)
hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame(zip(texts), "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


@pytest.mark.parametrize(
    "raw, cleaned, compat, unicode",
    [
        (
            "Best of the set!",
            "Best  the set!",
            ["best", "", "the", "set!"],
            ["best", "the", "set"],
        ),
        ("I can't go", " can' ", ["", "can'"], ["can"]),
        ("él año", "é ñ", ["é", "ñ"], ["año"]),
        ("it is", " ", [], []),
        ("", "", [""], []),
    ],
)
def test_cleaning_and_tokenization_examples(spark, raw, cleaned, compat, unicode):
    assert evaluate(spark, text.strip_short_words, [raw, cleaned]) == [cleaned, cleaned]
    assert evaluate(spark, text.compat_tokens, [cleaned]) == [compat]
    assert evaluate(spark, text.unicode_tokens, [raw]) == [unicode]


def test_tokenizer_lowercases_unicode_and_splits_only_on_ascii_whitespace(spark):
    tokens = evaluate(spark, text.white_space_tokens, ["ΟΔΟΣ İ\x0bA\xa0B C"])
    assert tokens == [["οδος", "i̇", "a\xa0b c"]]


@hypothesis_settings
@given(edge_case_texts)
def test_cleaning_removes_only_short_words(spark, texts):
    expected = [
        re.sub(r"(?a)\w+", lambda match: match[0] * (len(match[0]) > 2), t)
        for t in texts
    ]
    assert evaluate(spark, text.strip_short_words, texts) == expected


@hypothesis_settings
@given(edge_case_texts)
def test_compat_tokens_match_mllib_tokenizer(spark, texts):
    df = spark.createDataFrame(zip(texts), "text string")
    tokenized = Tokenizer(inputCol="text", outputCol="words").transform(df)
    assert evaluate(spark, text.compat_tokens, texts) == [
        row.words for row in tokenized.collect()
    ]


@hypothesis_settings
@given(edge_case_texts)
def test_sentences_split_on_terminal_punctuation_followed_by_whitespace(spark, texts):
    splits = (re.split(r"(?a)(?<=[.!?])\s", t) for t in texts)
    expected = [
        [s for p in parts if (s := p.strip(text.ASCII_WHITE_SPACE))] for parts in splits
    ]
    assert evaluate(spark, sentence_list, texts) == expected
    assert evaluate(spark, first_sentence, texts) == [parts[:1] for parts in expected]


@pytest.mark.parametrize(
    "marked",
    [
        "Dr. Lee liked it.| So did Mrs. Roy.",
        "It weighs 3.5 oz. and costs $4.99.| Fair enough!",
        "Tents, ropes, etc.| All of it arrived.",
        "Bring tools, e.g. Allen keys.| Then start.",
        "Track No. 5 is best.| Is it short?| No.| It runs on.",
        "J. S. Bach wrote it.| So say I.| Buy it.",
        "Well... maybe not.| I waited...| Nothing came.",
        'The box says "Stop. Read this." and no more.| Odd.',
        "It says “Stop. Read this” on top.| “Why?” they asked.",
        'They said "Never again."| Then they bought two.',
        "It broke (after a day. Really!) and went back.| Avoid.",
        "Pros:|\n1. Light|\n2. Cheap|\n\nNo cons",
        "Loved it.|Would buy again",
        "See shop.example/dp/1 for more?!| Yes.",
        "良いです。|また買います。",
    ],
)
def test_language_rules_split_at_expected_boundaries(spark, marked):
    df = spark.createDataFrame([(marked.replace("|", ""),)], "text string")
    actual = [
        row.sentence for row in sentences.split(df, RULE_BASED_BOUNDARY).collect()
    ]
    assert actual == [segment.strip() for segment in marked.split("|")]


def test_detected_sentences_cover_entire_text(spark, odd_folder):
    reviews = run_sql(odd_folder, "FROM reviews")
    parts = ("summary", "review_text")
    texts = {
        (row.review_id, part): row[part] or "" for row in reviews for part in parts
    }
    rebuilt = dict.fromkeys(texts, "")
    for row in sorted(detect_sentences_by_language_rules(spark, odd_folder).collect()):
        key = row.review_id, row.part
        assert texts[key][row.begin_offset : row.end_offset + 1] == row.sentence
        rebuilt[key] += row.sentence
    assert all(
        "".join(rebuilt[key].split()) == "".join(texts[key].split()) for key in texts
    )


def test_offsets_are_correct_for_long_text(spark):
    df = spark.range(1).select(F.repeat(F.lit("Fine. "), 200_000).alias("text"))
    offsets_match = "begin_offset = 6 * sentence_no AND end_offset = begin_offset + 4"
    assert sentences.split(df).where(offsets_match).count() == 200_000


def test_blank_segments_are_dropped_but_advance_offsets(spark):
    texts = ["\n\n 😀 One.\n\n\n\nTwo \n\n", "", " \n\n ", None]
    actual = sentences.split(
        spark.createDataFrame(zip(texts), "text string"), RULE_BASED_BOUNDARY
    )
    assert list(map(tuple, actual.collect())) == [
        (0, 3, 8, "😀 One."),
        (1, 13, 15, "Two"),
    ]


def test_boundary_regex_is_not_recompiled_per_row(spark, capsys):
    sentences.split(
        spark.range(9).selectExpr("hex(id) AS text"), RULE_BASED_BOUNDARY
    ).explain()
    assert "split(" not in capsys.readouterr().out


def test_partial_reviews_can_be_kept(spark):
    rows = [("Title", None), (None, "Body"), (None, None)]
    reviews = spark.createDataFrame(rows, "summary string, review_text string")
    assert corpus.prepare_corpus(reviews).isEmpty()
    corpus_df = corpus.prepare_corpus(reviews, keep_partial=True)
    assert [row.text for row in corpus_df.collect()] == ["Title", "Body"]


def test_large_stop_word_list_preserves_token_order_and_duplicates(spark):
    stop_words = spark.range(20_000).select(F.col("id").cast("string").alias("word"))
    rows = [(1, ["b", "19999", "a", "b", "7"]), (2, ["a"]), (3, [])]
    documents = spark.createDataFrame(rows, "review_id long, tokens array<string>")
    filtered = corpus.remove_stop_words(documents, stop_words).select(
        "review_id", "filtered"
    )
    assert dict(filtered.collect()) == {1: ["b", "a", "b"], 2: ["a"], 3: []}
