"""DuckDB SQL fragments shared by the `*_sql` modules.

They favour obvious correctness over performance and reuse none of the library's own patterns.
"""

WHITE_SPACE = r"[ \t\n\x0b\f\r]"

# DuckDB has no regex lookaround, so split into word/non-word runs and rejoin without short words.
CLEAN_TEXT = r"""coalesce(array_to_string(
    [run FOR run IN regexp_extract_all(summary || ' ' || review_text, '\w+|\W+')
     IF NOT regexp_full_match(run, '\w{1,2}')], ''), '')"""

RELEVANCE_ORDER = "score DESC, overall DESC NULLS LAST, review_id"


def prepare_corpus_sql(source: str) -> str:
    """Build a query that drops rows with a null summary or review text and adds cleaned `text`."""
    return f"""SELECT *, {CLEAN_TEXT} AS text FROM {source}
    WHERE summary IS NOT NULL AND review_text IS NOT NULL"""


def tokens(text: str) -> str:
    """Build an expression that splits `text` on whitespace into non-empty lowercase tokens."""
    return (
        f"[t FOR t IN regexp_split_to_array(lower({text}), '{WHITE_SPACE}') IF t <> '']"
    )


def bucket(text: str) -> str:
    """Build a hash bucket expression: the first eight hex digits of the MD5, modulo 10,000."""
    return f"('0x' || substr(md5({text}), 1, 8))::BIGINT % 10000"


def top_hits_sql(
    scores: str,
    order_by: str = RELEVANCE_ORDER,
    partition_by: str = "question_id",
    one_per: str = "reviewer_id",
) -> str:
    """Build a query for the top ten positive-score hits per group, deduplicated by `one_per`."""
    return f"""SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS rank
    FROM (SELECT * FROM {scores} WHERE score > 0
          QUALIFY row_number() OVER (PARTITION BY {partition_by}, {one_per} ORDER BY {order_by}) = 1)
    QUALIFY rank <= 10"""


def _json_field_sql(path: str, sql_type: str, *json_types: str) -> str:
    accepted_types = ", ".join(f"'{name}'" for name in json_types or [sql_type])
    return f"""CASE WHEN json_type(record, '$.{path}') IN ({accepted_types})
        THEN try_cast(json_extract_string(record, '$.{path}') AS {sql_type}) END"""


CORPUS = f"corpus AS ({prepare_corpus_sql('reviews')})"

RATINGS = f"""ratings AS (
    SELECT review_id, category, reviewer_id, asin, overall,
           {bucket("'1234:' || reviewer_id || ':' || asin")} >= 8000 AS held_out
    FROM reviews
    WHERE summary IS NOT NULL AND review_text IS NOT NULL
      AND reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL)"""

RECORDS = f"""parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line END AS record
    FROM dump_lines),
records AS (
    SELECT file_name, line_no, record,
           {_json_field_sql("asin", "VARCHAR")} AS asin,
           {_json_field_sql("reviewerID", "VARCHAR")} AS reviewer_id,
           {_json_field_sql("overall", "DOUBLE", "DOUBLE", "BIGINT", "UBIGINT")} AS overall,
           {_json_field_sql("summary", "VARCHAR")} AS summary,
           {_json_field_sql("reviewText", "VARCHAR")} AS review_text,
           {_json_field_sql("unixReviewTime", "BIGINT", "BIGINT", "UBIGINT")} AS unix_review_time,
           {_json_field_sql("reviewTime", "VARCHAR")} AS review_time,
           {_json_field_sql("reviewerName", "VARCHAR")} AS reviewer_name,
           {_json_field_sql("verified", "BOOLEAN")} AS verified,
           {_json_field_sql("vote", "VARCHAR")} AS vote,
           {_json_field_sql('style."Format:"', "VARCHAR")} AS media_format,
           {_json_field_sql('style."Color:"', "VARCHAR")} AS color,
           CASE WHEN json_type(record, '$.image') = 'ARRAY'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(record, '$.image[*]'))
                THEN json_extract_string(record, '$.image[*]') END AS image
    FROM parsed WHERE record IS NOT NULL)"""

VALID_RATINGS = rf"""split_lines AS (
    SELECT *, string_split(line, ',') AS fields,
           [regexp_replace(f, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') FOR f IN fields] AS bare
    FROM rating_lines),
checked_lines AS (
    SELECT *, CASE
        WHEN len(fields) <> 4 THEN 'field_count'
        WHEN list_contains(bare, '') THEN 'blank_field'
        WHEN NOT regexp_full_match(bare[4], '[+-]?\d+')
          OR try_cast(bare[4] AS BIGINT) IS NULL THEN 'bad_time'
        WHEN NOT regexp_full_match(bare[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          OR isfinite(try_cast(bare[3] AS DOUBLE)) IS NOT TRUE THEN 'bad_rating' END AS reason
    FROM split_lines),
valid_ratings AS (
    SELECT fields[1] AS asin, fields[2] AS reviewer_id,
           try_cast(bare[3] AS DOUBLE) AS rating, try_cast(bare[4] AS BIGINT) AS unix_time
    FROM checked_lines WHERE reason IS NULL)"""
