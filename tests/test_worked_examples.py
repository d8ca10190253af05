"""Reports on small synthetic datasets, checked against hand-computed results."""

import hashlib
import math
from itertools import count

import pytest

from reviewlens.plans import corpus, ingest, ratings, search
from tests import odd_tables
from tests.support import assert_same_rows

REVIEW_COLUMNS = (
    "category",
    "reviewer_id",
    "asin",
    "overall",
    "summary",
    "review_text",
    "unix_review_time",
)
REVIEWS = [
    ("music", "u1", "p1", 5.0, "jazz", "jazz piano", 10),
    ("music", "u1", "p1", 0.0, "jazz", "", 20),
    ("music", "u2", "p2", 4.0, "rock", "piano", None),
    ("music", None, None, 3.0, "folk", "piano", 10),
    ("music", "u3", "p2", None, "rock", "the", 10),
    ("music", "u3", "p3", 2.0, None, "jazz", 10),
    ("books", "u1", "p4", 1.0, "jazz", "", 10),
]


def make_review_rows(reviews):
    return [
        {"review_id": i, **dict(zip(REVIEW_COLUMNS, row))}
        for i, row in enumerate(reviews)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    dump_lines = [
        ("a", '{"x": 1, "y": null}'),
        ("a", '{"x": 2.5}'),
        ("b", '{"x": 3, "y": "4"}'),
        ("b", "[]"),
    ]
    rating_lines = [
        "p1,u1,3,20",
        "p2,u2,1,-5",
        "p3,u3,4,11",
        "p3,u3,5,11",
        "p3,u3,x,12",
    ]
    tables = {
        "reviews": make_review_rows(REVIEWS),
        "dump_lines": [
            dict(file_name=f, line_no=n, line=line)
            for n, (f, line) in enumerate(dump_lines)
        ],
        "rating_lines": [{"file_name": "a", "line": line} for line in rating_lines],
        "questions": [{"question_id": 1, "question": "jazz rock"}],
        "stop_words": [{"word": "the"}],
    }
    return odd_tables.write(tmp_path_factory.mktemp("worked"), tables)


def test_audit_assigns_each_review_to_first_matching_class(spark, folder):
    expected = [
        ("music", 6, 1, 1, 1, 3, 1, 2, 2, 1),
        ("books", 1, 0, 0, 0, 1, 0, 1, 1, 0),
    ]
    assert_same_rows(corpus.audit_reviews(spark, folder).collect(), expected)


def test_deduplication_prefers_latest_then_review_source_then_higher_rating(
    spark, folder
):
    expected = [
        ("u1", "p1", 0.0, 20, "review", 3),
        ("u2", "p2", 1.0, -5, "file", 2),
        ("u3", "p3", 5.0, 11, "file", 3),
        ("u1", "p4", 1.0, 10, "review", 1),
    ]
    assert_same_rows(ingest.combine_rating_sources(spark, folder).collect(), expected)


def test_schema_inference_counts_records_and_files_per_field_type(spark, folder):
    expected = [("x", "number", 3, 2), ("y", "null", 1, 1), ("y", "string", 1, 1)]
    assert_same_rows(ingest.infer_dump_schema(spark, folder).collect(), expected)


def test_category_search_uses_per_category_idf(spark, folder):
    jazz_idf = rock_idf = math.log(6 / 3)
    piano_idf = math.log(6 / 4)
    # The only book review contains "jazz", so its IDF is zero in that category.
    expected = [
        (
            "music",
            1,
            "p1",
            0,
            round(2 * jazz_idf / math.hypot(2 * jazz_idf, piano_idf) / math.sqrt(2), 6),
        ),
        (
            "music",
            2,
            "p2",
            2,
            round(rock_idf / math.hypot(rock_idf, piano_idf) / math.sqrt(2), 6),
        ),
    ]
    hits = search.search_products_in_category(spark, folder)
    assert_same_rows(
        hits.select("category", "rank", "asin", "review_id", "score").collect(),
        expected,
    )


def test_held_out_ratings_are_grouped_by_cold_start_status(spark, tmp_path):
    def is_held_out(reviewer, product):
        digest = hashlib.md5(f"1234:{reviewer}:{product}".encode()).hexdigest()
        return int(digest[:8], 16) % 10_000 >= 8000

    def find_id(pattern, *constraints):
        """Return the first ID from the pattern that puts each pair in its required split."""
        ids = map(pattern.format, count())
        return next(
            i
            for i in ids
            if all(
                is_held_out(u or i, p or i) == held_out
                for u, p, held_out in constraints
            )
        )

    known_product = find_id("a{}", ("u", None, False))
    known_reviewer = find_id("v{}", (None, known_product, True), (None, "b", False))
    pairs = [
        ("u", known_product),
        (known_reviewer, "b"),
        (known_reviewer, known_product),
    ]
    pairs += [(find_id("w{}", (None, "b", True)), "b")] * 2 + [
        ("u", find_id("c{}", ("u", None, True)))
    ] * 3
    pairs += [("new", find_id("d{}", ("new", None, True)))] * 4
    rows = make_review_rows(("music", *pair, 5.0, "", "", 0) for pair in pairs)
    report = ratings.cold_start_report(
        spark, odd_tables.write(tmp_path, {"reviews": rows})
    )
    assert report.collect() == [("music", 2, 10, 1, 2, 3, 4)]
