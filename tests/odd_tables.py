"""Small tables of edge-case rows. All content, including malformed lines, is synthetic test data.

The data is skewed: one reviewer, one product and one text each cover about a third of the reviews.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

Row = dict[str, object]

_TEXT, _LONG = pa.string(), pa.int64()
_SCHEMAS = {
    "reviews": {
        "review_id": _LONG,
        "category": _TEXT,
        "asin": _TEXT,
        "reviewer_id": _TEXT,
        "overall": pa.float64(),
        "summary": _TEXT,
        "review_text": _TEXT,
        "unix_review_time": _LONG,
    },
    "dump_lines": {"file_name": _TEXT, "line_no": _LONG, "line": _TEXT},
    "rating_lines": {"file_name": _TEXT, "line": _TEXT},
    "search_requests": {"request_id": _LONG, "question": _TEXT},
    "questions": {
        "question_id": _LONG,
        "question": _TEXT,
        "search_method": _TEXT,
        "asker_id": _TEXT,
    },
    "stop_words": {"word": _TEXT},
    "encoder_tokens": {"token": _TEXT, "vector": pa.list_(pa.float32())},
    "reviewer_factors": {"reviewer_id": _TEXT, "factors": pa.list_(pa.float32())},
    "product_factors": {"asin": _TEXT, "factors": pa.list_(pa.float32())},
}

VOCABULARY = (
    "jazz piano guitar drums rock folk warm loud smooth harsh tent knife coffee kettle story plot"
    " the and very Jazz Lovely café año музыка ピアノ 2021"
).split()
_NOISE_TOKENS = [
    "a",
    "of",
    "can't",
    "JAZZ!",
    "x_y",
    "<br>",
    "👍",
    "ｚｅｎ",
    "one two",
    "No.",
    "3.5",
    "...",
]
_SEPARATORS = [" "] * 8 + ["  ", "\t", "\n", "\x0b", ". ", "! ", "?\r\n", ", "]
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    " u1",
    "U1",
    "007",
    "a,b",
    'say "hi"',
    "back\\slash",
    "null",
    "#1",
    "ｚ",
    "😀",
]
_CATEGORIES = ["music"] * 4 + ["books", "home & garden/tools", "007", ""]
_FILES = ["music_0001.json.gz"] * 3 + ["books 1+1%.json.gz", "damaged.json.gz"]

_EDGE_CASE_TEXTS = [
    (None, "jazz piano"),
    ("jazz piano", None),
    (None, None),
    ("", ""),
    (" \t", "\n"),
    ("it", "is so"),
    ("the", "and"),
    (".", ". ! ?"),
    ("unheard", "gibberish"),
    ("jazz", "piano"),
    ("unheard " * 512, "jazz piano. Lovely guitar"),
    ("Lovely", "warm tent. " * 300 + "finale"),
]
_EDGE_CASE_RECORDS = [
    "{}",
    ' \t{"asin": "p1", "reviewerID": "u1", "summary": "padded", "reviewText": "jazz"} ',
    '{"asin": 7, "reviewerID": ["u1"], "overall": "5.0", "summary": true, "reviewText": {}}',
    '{"ASIN": "p1", "Summary": "wrong case", "reviewtext": "jazz"}',
    '{"asin": "p2", "reviewerID": "u2", "overall": 4, "unixReviewTime": 1.5, "style": "flat"}',
    '{"asin": "p2", "reviewerID": "u3", "overall": 4e0, "unixReviewTime": 99999999999999999999}',
    '{"summary": "caf\\u00e9 \\ud83d\\udc4d", "reviewText": "a\\nb \\"]}\\\\", "image": ["x", 1]}',
    '{"style": {"Format:": " Disc", "Color:": 3}, "image": [], "verified": "true", "vote": 2}',
    '{"image": ["x", "y"], "verified": false, "vote": "1,204", "extra": {"deep": [null]}}',
]
MALFORMED_DUMP_LINES = [
    "",
    "  ",
    "null",
    "[{}]",
    '"text"',
    "not json",
    '{"asin": "cut',
    "{} {}",
    "{},{}",
    "{}]",
    "{'asin': 'p1'}",
]
_EDGE_CASE_RATING_LINES = [
    "",
    "item,user,rating,timestamp",
    "p1\tu1\t5\t10",
    "p1,u1,5",
    "p1,u1,5,10,",
    "p1, ,5,10",
    "p1,u1,five,10",
    "p1,u1,NaN,10",
    "p1,u1,1e999,10",
    "p1,u1,5d,10",
    "p1,u1,5,10.0",
    "p1,u1,5,9223372036854775808",
    "p1,u1,x,y",
    "p1,u1,4e0,9223372036854775807",
    " p1 , u1 , +.5 ,\t-7 ",
    '"p1","u1",-1,1600000000000',
]
_QUESTIONS = [
    ("jazz piano", "TFIDF", "hot"),
    ("  JAZZ   Piano\t", "TFIDF", "u1"),
    ("guitar guitar of drums", "WORD2VEC", ""),
    ("Lovely warm tent. And a knife!", "BERT", "stranger"),
    ("café музыка ピアノ 👍", "BERT", None),
    ("Top Marks Lovely jazz", "WORD2VEC", "hot"),
    ("finale", "TFIDF", "u2"),
    ("the and", "TFIDF", "u2"),
    ("xqzzv", "WORD2VEC", "u3"),
    ("", "BERT", "u3"),
    (" ", "TFIDF", "u3"),
    (None, "TFIDF", "u3"),
    ("rock", "tfidf", "007"),
    ("folk", None, "u4"),
]


def build() -> dict[str, list[Row]]:
    """Generate the rows of every table deterministically."""
    rng = random.Random(7)
    reviews = [_generate_review(rng, 3 * i - 30) for i in range(330)]
    for review, (summary, body) in zip(reviews, _EDGE_CASE_TEXTS):
        review.update(summary=summary, review_text=body)
    requests = [
        {"request_id": i, "question": rng.choice(_QUESTIONS)[0]} for i in range(40)
    ]
    return {
        "reviews": reviews,
        "dump_lines": _generate_dump_lines(rng),
        "rating_lines": _generate_rating_lines(rng),
        "search_requests": requests + requests[::3],
        "questions": [
            dict(zip(_SCHEMAS["questions"], (question_id, *fields)))
            for question_id, fields in enumerate(_QUESTIONS)
        ],
        "stop_words": [
            {"word": word} for word in ("the", "and", "very", "of", "can't")
        ],
        "encoder_tokens": [
            {"token": word, "vector": [rng.gauss(0.1, 1) for _ in range(128)]}
            for word in VOCABULARY
        ],
        "reviewer_factors": _factors(rng, "reviewer_id", "u"),
        "product_factors": _factors(rng, "asin", "p"),
    }


def write(folder: Path, tables: dict[str, list[Row]]) -> str:
    """Write each table as one Parquet file in `folder`."""
    for name, rows in tables.items():
        write_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_file(path: Path, table: str, rows: list[Row]) -> None:
    """Write `rows` to a Parquet file using the schema of `table`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_SCHEMAS[table])), path)


def _generate_id(rng: random.Random, prefix: str, cardinality: int) -> str | None:
    regular_id = f"{prefix}{rng.randrange(cardinality)}"
    edge_case_id = rng.choice(EDGE_CASE_IDS)
    return rng.choices(["hot", regular_id, edge_case_id, None], [33, 50, 13, 4])[0]


def _factors(rng: random.Random, id_col: str, prefix: str) -> list[Row]:
    """Generate short vectors of small integer values, so scores tie and some vectors are zero."""
    ids = ["hot", *EDGE_CASE_IDS, *(f"{prefix}{i}" for i in range(5, 30))]
    return [
        {id_col: entity_id, "factors": rng.choices([-1.0, 0.0, 2.0], k=2)}
        for entity_id in ids
    ]


def _generate_text(rng: random.Random, max_words: int) -> str:
    words = rng.choices(VOCABULARY * 3 + _NOISE_TOKENS, k=rng.randint(1, max_words))
    return "".join(word + rng.choice(_SEPARATORS) for word in words)[:-1]


def _generate_review(rng: random.Random, review_id: int) -> Row:
    use_duplicate_text = rng.random() < 1 / 3
    return {
        "review_id": review_id,
        "category": rng.choice(_CATEGORIES),
        "asin": _generate_id(rng, "p", 15),
        "reviewer_id": _generate_id(rng, "u", 25),
        "overall": rng.choice(
            [5.0] * 6 + [4.0, 4.0, 3.5, 3.0, 2.0, 1.0, 0.0, 10.0, None]
        ),
        "summary": "Top Marks" if use_duplicate_text else _generate_text(rng, 3),
        "review_text": "Lovely jazz" if use_duplicate_text else _generate_text(rng, 25),
        "unix_review_time": rng.choice([None, 86_400, 1_500_000_000, 1_600_000_000]),
    }


def _generate_dump_lines(rng: random.Random) -> list[Row]:
    field_mapping = {
        "asin": "asin",
        "reviewer_id": "reviewerID",
        "overall": "overall",
        "summary": "summary",
        "review_text": "reviewText",
        "unix_review_time": "unixReviewTime",
    }
    reviews = (_generate_review(rng, review_id) for review_id in range(120))
    records = [
        json.dumps(
            {json_key: review[column] for column, json_key in field_mapping.items()}
        )
        for review in reviews
    ]
    file_lines = [
        (rng.choice(_FILES), line)
        for line in records + records[:10] + _EDGE_CASE_RECORDS
    ]
    file_lines += [(_FILES[-1], line) for line in MALFORMED_DUMP_LINES]
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name in dict.fromkeys(_FILES)
        for line_no, line in enumerate(
            (line for assigned_file, line in file_lines if assigned_file == file_name),
            1,
        )
    ]


def _generate_rating_lines(rng: random.Random) -> list[Row]:
    timestamps = [86_400, 1_500_000_000, 1_600_000_000]
    lines = [
        f"{_generate_id(rng, 'p', 20)},{_generate_id(rng, 'u', 40)},{rng.randint(1, 5)},{rng.choice(timestamps)}"
        for _ in range(250)
    ]
    return [
        {"file_name": rng.choice(["music.csv", "books.csv"]), "line": line}
        for line in lines + 2 * _EDGE_CASE_RATING_LINES
    ]
