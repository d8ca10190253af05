"""DuckDB reference queries for `plans.corpus`."""

from reviewlens.plans.shared_sql import CORPUS, bucket, tokens

PREPARED_REVIEWS = f"""
WITH {CORPUS}
SELECT review_id, asin, reviewer_id, overall, summary || ' ' || review_text AS review, text
FROM corpus
"""

REVIEW_AUDIT = """
WITH classified AS (
    SELECT *, CASE WHEN summary IS NULL OR review_text IS NULL THEN 'no_text'
                   WHEN asin IS NULL OR reviewer_id IS NULL THEN 'no_id'
                   WHEN overall IS NULL THEN 'no_rating' ELSE 'usable' END AS state
    FROM reviews)
SELECT category, count(*) AS n_reviews,
       count(*) FILTER (state = 'no_text') AS no_text,
       count(*) FILTER (state = 'no_id') AS no_id,
       count(*) FILTER (state = 'no_rating') AS no_rating,
       count(*) FILTER (state = 'usable') AS usable,
       count(*) FILTER (state = 'usable' AND overall NOT BETWEEN 1 AND 5) AS off_scale,
       count(DISTINCT reviewer_id) FILTER (state = 'usable') AS reviewers,
       count(DISTINCT asin) FILTER (state = 'usable') AS products,
       usable - count(DISTINCT (reviewer_id, asin)) FILTER (state = 'usable') AS repeated_pairs
FROM classified GROUP BY category
"""

DISTINCT_REVIEWS = f"""
WITH {CORPUS}
SELECT min(review_id) AS review_id, asin, overall, reviewer_id, text, count(*) AS copies
FROM corpus GROUP BY asin, overall, reviewer_id, text
"""

LOWEST_RATED_REVIEWS = f"""
WITH {CORPUS}
SELECT review_id, reviewer_id, asin, overall, count(*) OVER (PARTITION BY reviewer_id) AS n_reviews
FROM corpus
QUALIFY row_number() OVER (PARTITION BY reviewer_id ORDER BY overall NULLS FIRST, review_id) = 1
"""

SAMPLED_REVIEWS = f"""
WITH {CORPUS}
SELECT review_id, asin, reviewer_id, overall FROM corpus WHERE {bucket("'3:' || review_id")} < 200
"""

REVIEW_TOKENS = f"""
WITH {CORPUS},
split AS (SELECT review_id, {tokens("text")} AS tokens FROM corpus),
stopped AS (SELECT coalesce(list(word), []) AS words FROM stop_words)
SELECT review_id, tokens, [t FOR t IN tokens IF NOT list_contains(words, t)] AS filtered
FROM split, stopped
"""
