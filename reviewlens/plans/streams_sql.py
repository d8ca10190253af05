"""DuckDB reference queries for the final results of `plans.streams` jobs that train no model."""

from reviewlens.plans.keywords_sql import KEYWORD_MODEL, keyword_score_ctes
from reviewlens.plans.search_sql import BRIEF_HIT_COLUMNS, SCORES, SENTENCE_HITS
from reviewlens.plans.shared_sql import (
    RECORDS,
    VALID_RATINGS,
    prepare_corpus_sql,
    top_hits_sql,
)

INGESTED_RECORDS = f"""
WITH {RECORDS}
SELECT file_name, line_no, asin, reviewer_id, overall, text FROM ({prepare_corpus_sql("records")})
"""

LATEST_RATINGS = f"""
WITH {VALID_RATINGS}
SELECT reviewer_id, asin, rating, unix_time FROM valid_ratings
QUALIFY row_number() OVER (PARTITION BY reviewer_id, asin ORDER BY unix_time DESC, rating DESC) = 1
"""

TERM_STATISTICS = (
    f"WITH {KEYWORD_MODEL} SELECT term AS token, occurrences, df, idf FROM statistics"
)

STANDING_QUERY_HITS = f"SELECT question_id, {BRIEF_HIT_COLUMNS} FROM ({SENTENCE_HITS})"

REQUEST_HITS = f"""
WITH {KEYWORD_MODEL},
requests AS (SELECT DISTINCT request_id AS question_id, question FROM search_requests),
{keyword_score_ctes(questions="requests")}, {SCORES}
SELECT question_id AS request_id, {BRIEF_HIT_COLUMNS} FROM ({top_hits_sql("scores")})
"""
