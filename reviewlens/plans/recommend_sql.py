"""DuckDB reference queries for the plans in `plans.recommend` that have exact results."""

UNSEEN_PRODUCTS_BY_SAVED_FACTORS = """
WITH scores AS (
    SELECT reviewer_id, asin, list_dot_product(u.factors::DOUBLE[], p.factors::DOUBLE[]) AS score
    FROM reviewer_factors u, product_factors p)
SELECT reviewer_id,
       row_number() OVER (PARTITION BY reviewer_id ORDER BY score DESC, asin)::INT AS rank,
       asin, score
FROM scores ANTI JOIN reviews USING (reviewer_id, asin) QUALIFY rank <= 10
"""
