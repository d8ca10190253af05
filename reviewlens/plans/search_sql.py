"""DuckDB reference queries for the plans in `plans.search` that need no model training."""

from reviewlens.plans.corpus_sql import LOWEST_RATED_REVIEWS
from reviewlens.plans.embeddings_sql import (
    ENCODED_SENTENCES,
    FIRST_SENTENCE_DISTANCES,
    cosine,
    aggregate_per_dimension,
)
from reviewlens.plans.keywords_sql import (
    KEYWORD_MODEL,
    keyword_model_ctes,
    keyword_score_ctes,
)
from reviewlens.plans.shared_sql import (
    RELEVANCE_ORDER,
    CORPUS,
    RECORDS,
    WHITE_SPACE,
    prepare_corpus_sql,
    tokens,
    top_hits_sql,
)

_PRODUCT_URL = "'https://shop.example/dp/' || asin AS product_url"
_FULL_HIT_COLUMNS = (
    f"question_id, rank, review_id, asin, {_PRODUCT_URL}, overall, reviewer_id, text"
)
BRIEF_HIT_COLUMNS = "rank, review_id, asin, overall, reviewer_id, score"

SCORES = """scores AS (
    SELECT cosines.*, round(cosine, 6) AS score, category, asin, overall, reviewer_id, text
    FROM cosines JOIN corpus USING (review_id))"""


def _compat_tokens(text: str) -> str:
    trimmed = f"regexp_replace(lower({text}), '{WHITE_SPACE}+$', '')"
    split_expr = (
        f"string_split(regexp_replace({trimmed}, '{WHITE_SPACE}', ' ', 'g'), ' ')"
    )
    return f"CASE WHEN {text} <> '' AND {trimmed} = '' THEN [] ELSE {split_expr} END"


def _unicode_tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]{{3,}}')"


def _sentence_cosine_ctes(question_sql: str, review_sql: str) -> str:
    return f"""{ENCODED_SENTENCES},
cosines AS (
    SELECT question_id, r.* EXCLUDE (vector), {cosine("q.vector", "r.vector")} AS cosine
    FROM ({question_sql}) q, ({review_sql}) r),
{SCORES}"""


def _mean_pool_sql(key: str, source: str) -> str:
    return f"SELECT {key}, {aggregate_per_dimension('avg({})')} AS vector FROM {source} GROUP BY {key}"


def _mean_word_vector_sql(key: str, text: str, source: str) -> str:
    tokens_sql = f"SELECT {key}, unnest({tokens(text)}) AS token FROM {source}"
    return _mean_pool_sql(key, f"({tokens_sql}) JOIN encoder_tokens USING (token)")


_FIRST_QUESTION_SENTENCES = "FROM asked WHERE sentence_no = 0"

_COMPAT_HITS = f"""
SELECT {_FULL_HIT_COLUMNS}, distance
FROM (SELECT *, row_number() OVER (
          PARTITION BY question_id
          ORDER BY overall DESC NULLS LAST, distance DESC NULLS LAST, review_id)::INT AS rank
      FROM distances JOIN corpus USING (review_id)
      WHERE review_id IN (SELECT review_id FROM ({LOWEST_RATED_REVIEWS})))
WHERE rank <= 10"""

KEYWORD_HITS = f"""
WITH {KEYWORD_MODEL}, {keyword_score_ctes()}, {SCORES}
SELECT {_FULL_HIT_COLUMNS}, score FROM ({top_hits_sql("scores")})
"""

KEYWORD_HIT_TERMS = f"""
WITH {KEYWORD_MODEL}, {keyword_score_ctes()}, {SCORES}
SELECT question_id, rank, review_id, term, term_count,
       p.weight / p.norm * a.weight / a.norm AS contribution
FROM ({top_hits_sql("scores")}) JOIN postings p USING (review_id) JOIN asked a USING (question_id, term)
"""

WORD_VECTOR_HITS = f"""
WITH {CORPUS},
cosines AS (
    SELECT question_id, review_id, {cosine("q.vector", "r.vector")} AS cosine
    FROM ({_mean_word_vector_sql("question_id", "question", "questions")}) q,
         ({_mean_word_vector_sql("review_id", "text", "corpus")}) r),
{SCORES}
SELECT question_id, {BRIEF_HIT_COLUMNS} FROM ({top_hits_sql("scores")})
"""

SENTENCE_HITS = f"""
WITH {_sentence_cosine_ctes(_FIRST_QUESTION_SENTENCES, "FROM offered WHERE sentence_no = 0")}
SELECT {_FULL_HIT_COLUMNS}, score FROM ({top_hits_sql("scores")})
"""

COMPAT_KEYWORD_HITS = f"""
WITH {CORPUS}, {keyword_model_ctes(_compat_tokens("text"))},
{keyword_score_ctes(_compat_tokens("question"))},
distances AS (
    SELECT question_id, review_id,
           CASE WHEN question_id IN (SELECT question_id FROM asked)
                 AND review_id IN (SELECT review_id FROM postings WHERE norm > 0)
                THEN abs(round(1 - coalesce(cosine, 0), 6)) END AS distance
    FROM (SELECT question_id, review_id FROM questions, corpus WHERE question IS NOT NULL)
    LEFT JOIN cosines USING (question_id, review_id))
{_COMPAT_HITS}
"""

COMPAT_SENTENCE_HITS = (
    f"WITH {CORPUS}, distances AS ({FIRST_SENTENCE_DISTANCES}) {_COMPAT_HITS}"
)

UNICODE_KEYWORD_HITS = f"""
WITH {CORPUS}, {keyword_model_ctes(_unicode_tokens("summary || ' ' || review_text"))},
{keyword_score_ctes(_unicode_tokens("question"))}, {SCORES}
SELECT question_id, {BRIEF_HIT_COLUMNS} FROM ({top_hits_sql("scores")})
"""

_RATING_ORDER = "overall DESC NULLS LAST, score DESC, review_id"

PRODUCT_HITS_BY_CATEGORY = f"""
WITH {CORPUS}, {keyword_model_ctes(scope="category")}, {keyword_score_ctes()}, {SCORES},
named AS (FROM scores WHERE asin IS NOT NULL)
SELECT question_id, category, rank, asin, {_PRODUCT_URL}, review_id, overall, score
FROM ({top_hits_sql("named", _RATING_ORDER, "question_id, category", "asin")})
"""

POOLED_SENTENCE_HITS = f"""
WITH {_sentence_cosine_ctes(_mean_pool_sql("question_id", "asked"), _mean_pool_sql("review_id", "offered"))}
SELECT question_id, {BRIEF_HIT_COLUMNS} FROM ({top_hits_sql("scores")})
"""

PASSAGE_HITS = f"""
WITH {_sentence_cosine_ctes(_FIRST_QUESTION_SENTENCES, "FROM offered")}
SELECT question_id, rank, review_id, asin, reviewer_id, sentence_no, sentence, score
FROM ({top_hits_sql("scores", RELEVANCE_ORDER + ", sentence_no")})
"""

DUMP_KEYWORD_HITS = f"""
WITH {KEYWORD_MODEL}, {RECORDS},
delivered AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS review_id
    FROM ({prepare_corpus_sql("records")})),
delivered_counts AS (
    SELECT 0 AS scope, review_id, term, count(*) AS term_count
    FROM (SELECT review_id, unnest({tokens("text")}) AS term FROM delivered) GROUP BY ALL),
{keyword_score_ctes(counts="delivered_counts")},
scores AS (SELECT *, round(cosine, 6) AS score FROM cosines JOIN delivered USING (review_id))
SELECT question_id, rank, file_name, line_no, asin, overall, reviewer_id, score
FROM ({top_hits_sql("scores")})
"""

HIT_COMPARISON = f"""
WITH k AS ({KEYWORD_HITS}), s AS ({SENTENCE_HITS})
SELECT question_id, review_id, coalesce(k.asin, s.asin) AS asin,
       k.rank AS tfidf_rank, k.score AS tfidf_score,
       s.rank AS sentence_rank, s.score AS sentence_score,
       count(k.rank + s.rank) OVER (PARTITION BY question_id)::INT AS shared_hits
FROM k FULL JOIN s USING (question_id, review_id)
"""
