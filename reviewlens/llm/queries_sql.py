"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

URL_RULE_MATCHES = """
WITH rules(verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict FROM rules
    WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

BASE_QUALITY_COUNTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT n, place, count(*) OVER (PARTITION BY n, phrase) AS uses
    FROM (
        SELECT n, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
        FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW w AS (PARTITION BY n ORDER BY place)
    )
    WHERE phrase IS NOT NULL
), repeats AS (
    SELECT n, count(DISTINCT place + step) AS covered
    FROM (SELECT n, place, unnest([0, 1, 2]) AS step FROM windows WHERE uses > 1)
    GROUP BY n
), lines AS (
    SELECT n, count(*) - count(DISTINCT line) AS surplus
    FROM (SELECT n, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY n
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(surplus, 0) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (n) LEFT JOIN lines USING (n)
"""
