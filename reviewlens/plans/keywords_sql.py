"""DuckDB reference queries for `plans.keywords`."""

from reviewlens.plans.shared_sql import CORPUS, RECORDS, prepare_corpus_sql, tokens

_REVIEW_TOKENS = tokens("text")
_QUESTION_TOKENS = tokens("question")


def keyword_model_ctes(review_tokens: str = _REVIEW_TOKENS, scope: str = "0") -> str:
    """Return the `counts`, `statistics` and `vocabulary` CTEs for each `scope` of `corpus`."""
    return f"""
counts AS (
    SELECT scope, review_id, term, count(*) AS term_count
    FROM (SELECT {scope} AS scope, review_id, unnest({review_tokens}) AS term FROM corpus)
    GROUP BY ALL),
statistics AS (
    SELECT scope, term, sum(term_count)::BIGINT AS occurrences, count(*) AS df,
           ln((any_value(n) + 1) / (df + 1)) AS idf
    FROM counts JOIN (SELECT {scope} AS scope, count(*) AS n FROM corpus GROUP BY ALL) USING (scope)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY scope, term),
vocabulary AS (
    SELECT *, row_number() OVER (PARTITION BY scope ORDER BY occurrences DESC, term) - 1 AS place
    FROM statistics QUALIFY place < 5000)"""


def keyword_score_ctes(
    question_tokens: str = _QUESTION_TOKENS,
    questions: str = "questions",
    counts: str = "counts",
) -> str:
    """Return the `postings`, `asked` (question weights) and `cosines` (unrounded scores) CTEs."""
    return f"""
postings AS (
    SELECT scope, review_id, term, term_count, term_count * idf AS weight,
           sqrt(sum(weight * weight) OVER (PARTITION BY review_id)) AS norm
    FROM {counts} JOIN vocabulary USING (scope, term)),
asked AS (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY scope, question_id)) AS norm
    FROM (SELECT scope, question_id, term, count(*) * any_value(idf) AS weight
          FROM (SELECT question_id, unnest({question_tokens}) AS term FROM {questions})
          JOIN vocabulary USING (term) WHERE idf > 0 GROUP BY scope, question_id, term)),
cosines AS (
    SELECT question_id, review_id, count(*)::INT AS shared_terms,
           sum(p.weight * a.weight) / any_value(p.norm * a.norm) AS cosine
    FROM postings p JOIN asked a USING (scope, term) GROUP BY question_id, review_id)"""


KEYWORD_MODEL = f"{CORPUS}, {keyword_model_ctes()}"

VOCABULARY = f"""
WITH {KEYWORD_MODEL}
SELECT term, place::INT AS term_index, occurrences, df, idf FROM vocabulary
"""

VOCABULARY_CHANGES = f"""
WITH {RECORDS},
everything AS MATERIALIZED (
    SELECT row_number() OVER () AS review_id, *
    FROM (SELECT summary, review_text FROM reviews
          UNION ALL SELECT summary, review_text FROM records)),
earlier AS ({VOCABULARY}),
corpus AS ({prepare_corpus_sql("everything")}), {keyword_model_ctes()}
SELECT term,
       CASE WHEN o.idf IS NULL THEN 'entered' WHEN n.idf IS NULL THEN 'left'
            ELSE 'stayed' END AS status,
       s.occurrences, o.idf AS old_idf, n.idf AS new_idf
FROM statistics s LEFT JOIN earlier o USING (term) LEFT JOIN vocabulary n USING (term)
WHERE o.idf IS NOT NULL OR n.idf IS NOT NULL
"""

POSTINGS = f"""
WITH {KEYWORD_MODEL}, {keyword_score_ctes()}
SELECT review_id, term, term_count, weight, norm FROM postings
"""

REQUEST_WEIGHTS = f"""
WITH {KEYWORD_MODEL},
words AS (
    SELECT request_id, unnest({_QUESTION_TOKENS}) AS token
    FROM (SELECT DISTINCT request_id, question FROM search_requests))
SELECT request_id, token, count(*) AS token_count, count(*) * any_value(idf) AS weight
FROM words LEFT JOIN vocabulary ON token = term
WHERE token NOT IN (SELECT word FROM stop_words) GROUP BY request_id, token
"""

KEYWORD_COSINES = f"""
WITH {KEYWORD_MODEL}, {keyword_score_ctes()}
SELECT question_id, review_id, shared_terms, cosine AS score FROM cosines
"""

PRODUCT_TERM_WEIGHTS = f"""
WITH {KEYWORD_MODEL}
SELECT asin, term, sum(term_count) * any_value(idf) AS total, count(*) AS n_reviews
FROM counts JOIN vocabulary USING (term) JOIN corpus USING (review_id)
WHERE asin IS NOT NULL AND idf > 0 GROUP BY asin, term
"""

PRODUCT_KEYWORDS = f"""
SELECT asin,
       row_number() OVER (PARTITION BY asin ORDER BY round(total, 6) DESC, term)::INT AS rank,
       term, round(total, 6) AS weight, n_reviews
FROM ({PRODUCT_TERM_WEIGHTS}) QUALIFY rank <= 10
"""
