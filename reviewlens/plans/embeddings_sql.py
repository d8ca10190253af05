"""DuckDB reference queries for `plans.embeddings`, excluding those that train a model."""

from reviewlens.plans.shared_sql import CORPUS, WHITE_SPACE, tokens

# 1-based indices of the pretrained encoder's embedding dimensions.
_DIMENSIONS = range(1, 129)


def aggregate_per_dimension(template: str) -> str:
    """Return SQL that applies an aggregate `template` per dimension, with `{}` as the element."""
    return (
        "["
        + ", ".join(template.format(f"vector[{d}]::DOUBLE") for d in _DIMENSIONS)
        + "]"
    )


def cosine(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two vectors; null if either is a zero vector."""
    norm_product = (
        f"sqrt(list_dot_product({left}, {left}) * list_dot_product({right}, {right}))"
    )
    return f"list_dot_product({left}, {right}) / nullif({norm_product}, 0)"


def _split_sentences_sql(key: str, text: str, source: str) -> str:
    """Return SQL that splits text into sentences. Each `piece` includes its trailing whitespace."""
    return rf"""
    SELECT {key}, (row_number() OVER (PARTITION BY {key} ORDER BY place) - 1)::INT AS sentence_no,
           (through - length(unled))::INT AS begin_offset,
           (through - length(unled) + length(sentence) - 1)::INT AS end_offset, sentence
    FROM (
        SELECT *, sum(length(piece)) OVER (PARTITION BY {key} ORDER BY place) AS through,
               regexp_replace(piece, '^{WHITE_SPACE}+', '') AS unled,
               regexp_replace(unled, '{WHITE_SPACE}+$', '') AS sentence
        FROM (SELECT {key}, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
              FROM (SELECT {key},
                           regexp_extract_all({text}, '(?s).*?(?:[.!?]{WHITE_SPACE}|$)') AS pieces
                    FROM {source})))
    WHERE sentence <> ''"""


def _encode_sentences_sql(key: str, text: str, source: str) -> str:
    return rf"""
    WITH cut AS (
        SELECT *, regexp_extract_all(sentence, '[\p{{L}}\p{{N}}]+')[:512] AS runs
        FROM ({_split_sentences_sql(key, text, source)})),
    means AS (
        SELECT {key}, sentence_no, count(*) AS known, {aggregate_per_dimension("avg({})")} AS mean
        FROM (SELECT {key}, sentence_no, unnest(runs) AS token FROM cut)
        JOIN encoder_tokens USING (token) GROUP BY {key}, sentence_no)
    SELECT {key}, sentence_no, sentence, len(runs)::INT AS n_runs,
           coalesce(known, 0)::INT AS known_runs,
           coalesce(mean, repeat([0::DOUBLE], {len(_DIMENSIONS)})) AS vector
    FROM cut LEFT JOIN means USING ({key}, sentence_no)"""


ENCODED_SENTENCES = f"""{CORPUS},
offered AS ({_encode_sentences_sql("review_id", "text", "corpus")}),
asked AS ({_encode_sentences_sql("question_id", "question", "questions")})"""

MEAN_WORD_VECTORS = f"""
WITH {CORPUS},
words AS (SELECT review_id, unnest({tokens("text")}) AS word FROM corpus)
SELECT review_id, count(word)::INT AS n_tokens, count(token)::INT AS known_tokens,
       {aggregate_per_dimension("coalesce(sum({}) / count(word), 0)")} AS vector
FROM corpus LEFT JOIN words USING (review_id) LEFT JOIN encoder_tokens ON word = token
GROUP BY review_id
"""

SENTENCES = f"WITH {CORPUS} {_split_sentences_sql('review_id', 'text', 'corpus')}"

SENTENCE_VECTORS = f"WITH {ENCODED_SENTENCES} SELECT * EXCLUDE (sentence) FROM offered"

SENTENCE_VECTOR_LISTS = f"""
WITH {ENCODED_SENTENCES}
SELECT review_id, count(sentence_no)::INT AS n_sentences,
       coalesce(list(vector ORDER BY sentence_no) FILTER (sentence_no IS NOT NULL), []) AS vectors
FROM corpus LEFT JOIN offered USING (review_id) GROUP BY review_id
"""

FIRST_SENTENCE_DISTANCES = f"""
WITH {ENCODED_SENTENCES},
q AS (SELECT question_id, vector
      FROM questions LEFT JOIN (FROM asked WHERE sentence_no = 0) USING (question_id)
      WHERE question IS NOT NULL),
r AS (SELECT review_id, vector
      FROM corpus LEFT JOIN (FROM offered WHERE sentence_no = 0) USING (review_id))
SELECT question_id, review_id, abs(round(1 - {cosine("q.vector", "r.vector")}, 6)) AS distance
FROM q, r
"""
