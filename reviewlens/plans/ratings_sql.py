"""DuckDB reference queries for the non-iterative plans in `plans.ratings`."""

from reviewlens.plans.shared_sql import RATINGS, VALID_RATINGS

_ID_COUNTS = """
    SELECT 'reviewer' AS kind, reviewer_id AS id, count(*) AS n FROM {0} GROUP BY ALL
    UNION ALL SELECT 'product', asin, count(*) FROM {0} GROUP BY ALL"""

_WITH_MEANS = f"""{RATINGS},
with_means AS (
    SELECT *, avg(overall) FILTER (NOT held_out) OVER () AS global_mean,
           avg(overall) FILTER (NOT held_out) OVER (PARTITION BY asin) AS product_mean,
           avg(overall) FILTER (NOT held_out) OVER (PARTITION BY reviewer_id) AS reviewer_mean,
           reviewer_mean IS NOT NULL AS reviewer_known, product_mean IS NOT NULL AS product_known
    FROM ratings)"""

ENCODED_IDS = f"""
WITH {RATINGS},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY reviewer_id) AS by_reviewer,
           count(*) OVER (PARTITION BY asin) AS of_product
    FROM ratings)
SELECT review_id, reviewer_id, asin,
       (dense_rank() OVER (ORDER BY by_reviewer DESC, reviewer_id) - 1)::INT AS reviewer_index,
       (dense_rank() OVER (ORDER BY of_product DESC, asin) - 1)::INT AS asin_index
FROM counted
"""

EXTENDED_DICTIONARIES = f"""
WITH {RATINGS}, {VALID_RATINGS}
SELECT kind, id,
       (row_number() OVER (
           PARTITION BY kind ORDER BY r.n IS NULL, coalesce(r.n, f.n) DESC, id) - 1)::INT AS idx,
       r.n IS NULL AS is_new
FROM ({_ID_COUNTS.format("ratings")}) r
FULL JOIN ({_ID_COUNTS.format("valid_ratings")}) f USING (kind, id)
"""

SPLIT_RATINGS = f"""
WITH {RATINGS}
SELECT review_id, reviewer_id, asin, overall, if(held_out, 'test', 'train') AS subset FROM ratings
"""

COLD_START_COUNTS = f"""
WITH {_WITH_MEANS}
SELECT category, count(*) FILTER (NOT held_out) AS n_train, count(*) FILTER (held_out) AS n_test,
       count(*) FILTER (held_out AND reviewer_known AND product_known) AS warm,
       count(*) FILTER (held_out AND NOT reviewer_known AND product_known) AS cold_reviewer,
       count(*) FILTER (held_out AND reviewer_known AND NOT product_known) AS cold_product,
       count(*) FILTER (held_out AND NOT reviewer_known AND NOT product_known) AS cold_both
FROM with_means GROUP BY category
"""

BASELINE_ERRORS = f"WITH {_WITH_MEANS}" + " UNION ALL ".join(
    f"""
    SELECT '{mean}' AS predictor, count(*) AS n_scored, sqrt(avg(({mean} - overall) ^ 2)) AS rmse
    FROM with_means WHERE held_out AND reviewer_known AND product_known"""
    for mean in ("global_mean", "product_mean", "reviewer_mean")
)
