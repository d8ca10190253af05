"""Ingestion of review dumps and rating files. All test data, valid or malformed, is synthetic."""

import gzip
import json
import shutil
from pathlib import Path

import pytest

from reviewlens.jobs.ingest import convert_dumps, load_dumps, load_reviews
from reviewlens.sources import dumps
from reviewlens.sources.lines import read_numbered_lines
from reviewlens.sources.ratings import classify_lines, read_ratings
from tests.odd_tables import MALFORMED_DUMP_LINES

RECORDS = [
    {
        "asin": "007",
        "reviewerID": "u1",
        "overall": 5,
        "summary": "Warm",
        "reviewText": "jazz ]",
    },
    {"asin": "p2", "overall": "4.0", "summary": None, "unheard_of": {"deep": [1, 2]}},
]
EXPECTED_ROWS = [("007", "u1", 5.0, "Warm", "jazz ]"), ("p2", None, None, None, None)]
LINES = [json.dumps(record) for record in RECORDS]


def write_dump(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def create_lines_df(spark, lines):
    return spark.createDataFrame(zip(lines), "line string")


@pytest.fixture
def delivery(tmp_path):
    write_dump(tmp_path / "in" / "good 1+1%.json.gz", LINES + LINES[:1])
    write_dump(
        tmp_path / "in" / "damaged.json.gz", [LINES[0], '{"asin": "cut', "", LINES[1]]
    )
    return str(tmp_path / "in")


def test_parser_accepts_only_one_strict_json_object_per_line(spark):
    non_strict_lines = [
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        "{a: 1}",
        '{"a": "\t"}',
        "{} x",
        "\x0b{}",
    ]
    parsed_df = dumps.parse_lines(
        create_lines_df(spark, [*MALFORMED_DUMP_LINES, *non_strict_lines, " {}\t"])
    )
    assert [row.line for row in parsed_df.dropna().collect()] == [" {}\t"]


def test_duplicate_json_key_uses_last_value(spark):
    line = '{"asin": "first", "summary": "text", "asin": "last", "summary": 3}'
    record = dumps.records(create_lines_df(spark, [line])).first()
    assert (record.asin, record.summary) == ("last", None)


def test_conversion_preserves_all_fields_and_rejects_malformed_file(
    spark, delivery, tmp_path
):
    result = convert_dumps(spark, delivery, str(tmp_path / "out"))
    accepted_rows = sorted(result.reviews.select("record", "file_name").collect())
    assert accepted_rows == [
        (line, "good 1+1%.json.gz") for line in sorted(LINES + LINES[:1])
    ]
    assert result.refused.collect() == [("damaged.json.gz", 4, 2, 2, False)]

    loaded_rows = load_reviews(
        spark, str(tmp_path / "out" / "reviews"), "parquet"
    ).collect()
    assert sorted(loaded_rows) == [
        (1, *EXPECTED_ROWS[0]),
        (2, *EXPECTED_ROWS[1]),
        (3, *EXPECTED_ROWS[0]),
    ]


def test_review_ids_are_sequential_across_accepted_files(spark, delivery, tmp_path):
    write_dump(Path(delivery, "a.json.gz"), LINES)
    reviews_df = convert_dumps(spark, delivery, str(tmp_path / "out")).reviews
    sorted_rows = reviews_df.orderBy("file_name", "line_no").collect()
    assert [row.review_id for row in sorted_rows] == [1, 2, 3, 4, 5]


def test_rerun_completes_interrupted_conversion(spark, delivery, tmp_path):
    output = tmp_path / "out"
    first_run_rows = sorted(
        convert_dumps(spark, delivery, str(output)).reviews.collect()
    )
    shutil.rmtree(output / "reviews")
    assert (
        sorted(convert_dumps(spark, delivery, str(output)).reviews.collect())
        == first_run_rows
    )

    write_dump(Path(delivery, "later.json.gz"), LINES)
    with pytest.raises(FileExistsError, match="other input"):
        convert_dumps(spark, delivery, str(output))


@pytest.mark.parametrize("output", ["in", "in/converted", "."])
def test_conversion_rejects_output_path_overlapping_input(
    spark, delivery, tmp_path, output
):
    with pytest.raises(ValueError, match="must lie apart"):
        convert_dumps(spark, delivery, str(tmp_path / output))


def test_load_quarantines_malformed_lines_without_rejecting_file(
    spark, delivery, tmp_path
):
    result = load_dumps(spark, delivery, str(tmp_path / "out"))
    assert result.reviews.count() == 5
    rejected_rows = sorted(result.refused.collect())
    assert rejected_rows == [
        ("damaged.json.gz", ""),
        ("damaged.json.gz", '{"asin": "cut'),
    ]


def test_line_numbers_are_sequential_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 801))
        )
    lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 1600
    assert all(row.line == f"{row.file_name}{row.line_no}" for row in lines)


def test_multiline_json_array_yields_one_row_per_element(spark, tmp_path):
    (tmp_path / "full.json").write_text(json.dumps(RECORDS, indent=4))
    (tmp_path / "none.json").write_text("[]")
    records_df = dumps.read_arrays(spark, str(tmp_path)).select(
        "file_name", *dumps.CORE_COLUMNS
    )
    assert records_df.collect() == [("full.json", *row) for row in EXPECTED_ROWS]


@pytest.mark.parametrize(
    "content", ["\n".join(LINES), LINES[0], "[{}]\n[{}]", "[{}] x", "7", ""]
)
def test_rejects_file_that_is_not_a_single_json_array(spark, tmp_path, content):
    (tmp_path / "good.json").write_text(json.dumps(RECORDS))
    (tmp_path / "bad.json").write_text(content)
    with pytest.raises(ValueError, match="1 file"):
        dumps.read_arrays(spark, str(tmp_path))


def test_large_json_array_is_validated_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    elements = ",\n".join(LINES * 30_000)
    (tmp_path / "one.json").write_text(f"[{elements},\n{elements}]")
    assert dumps.read_arrays(spark, str(tmp_path)).count() == 120_000
    (tmp_path / "two.json").write_text(f"[{elements}]\n[{elements}]")
    with pytest.raises(ValueError, match="two.json"):
        dumps.read_arrays(spark, str(tmp_path))


def test_only_large_gzip_files_are_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reviewlens.sources.lines.SPLIT_BYTES", 500)
    for name, count in (("huge.gz", 2000), ("small.gz", 20)):
        write_dump(tmp_path / name, list(map(str, range(1, count + 1))))
    lines = read_numbered_lines(
        spark,
        str(tmp_path),
        lambda df: df.selectExpr("*", "spark_partition_id() AS task"),
    ).collect()
    assert len(lines) == 2020 and all(row.line == str(row.line_no) for row in lines)
    assert len({row.task for row in lines if row.file_name == "small.gz"}) == 1
    assert len({row.task for row in lines}) > 4


def test_truncated_json_array_raises_on_read(spark, tmp_path):
    (tmp_path / "cut.json").write_text(json.dumps(RECORDS)[:-1])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        dumps.read_arrays(spark, str(tmp_path)).collect()


def test_rating_rejection_reason_is_first_failed_rule(spark):
    expected_reasons = {
        "i,u,5,10": None,
        "i,u, -4e0 ,\t+10": None,
        "i,u,5": "field_count",
        "i,u,5,10,": "field_count",
        "i, ,x,10": "blank_field",
        "item,user,rating,timestamp": "bad_time",
        "i,u,4,1.5": "bad_time",
        "i,u,4,١٠": "bad_time",
        "i,u,0x1p3,10": "bad_rating",
        "i,u,Infinity,10": "bad_rating",
    }
    classified_df = classify_lines(create_lines_df(spark, expected_reasons))
    assert dict(classified_df.select("line", "reason").collect()) == expected_reasons


def test_read_ratings_preserves_duplicates_quotes_and_whitespace(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'item,user,rating,time\r\n"i", u,5,10\r\n')
    write_dump(tmp_path / "b.csv.gz", ['"i", u,5,10', ""])
    assert read_ratings(spark, str(tmp_path)).collect() == [('"i"', " u", 5.0, 10)] * 2
