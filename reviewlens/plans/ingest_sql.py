"""DuckDB reference queries for `plans.ingest`."""

from reviewlens.plans.shared_sql import RECORDS, VALID_RATINGS

DUMP_VALIDATION_RESULTS = f"""
WITH {RECORDS}
SELECT file_name, count(*) AS n_lines, count(*) - count(record) AS bad_lines,
       min(line_no) FILTER (record IS NULL) AS first_bad_line, bad_lines = 0 AS accepted
FROM parsed GROUP BY file_name
"""

FIELD_PROFILE = f"""
WITH {RECORDS}
SELECT key AS field_name,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       count(*) AS n_records, count(DISTINCT file_name) AS n_files
FROM records, json_each(record) GROUP BY ALL
"""

REJECTED_RATING_LINES = f"""
WITH {VALID_RATINGS}
SELECT file_name, line, reason, count(*) AS copies
FROM checked_lines WHERE reason IS NOT NULL GROUP BY ALL
"""

MERGED_REVIEWS = f"""
WITH {RECORDS},
versions AS (SELECT * FROM records UNION ALL BY NAME SELECT * FROM reviews)
SELECT reviewer_id, asin, overall, summary, review_text, unix_review_time,
       CASE WHEN review_id IS NOT NULL THEN 'kept'
            WHEN count(review_id) OVER (PARTITION BY reviewer_id, asin) > 0 THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM versions WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reviewer_id, asin
    ORDER BY unix_review_time DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC,
             review_id DESC) = 1
"""

COMBINED_RATINGS = f"""
WITH {VALID_RATINGS},
sources AS (
    SELECT reviewer_id, asin, rating, unix_time, 'file' AS origin FROM valid_ratings
    UNION ALL
    SELECT reviewer_id, asin, overall, unix_review_time, 'review' FROM reviews
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY reviewer_id, asin) AS candidates
FROM sources
QUALIFY row_number() OVER (
    PARTITION BY reviewer_id, asin
    ORDER BY unix_time DESC NULLS LAST, origin = 'review' DESC, rating DESC) = 1
"""
