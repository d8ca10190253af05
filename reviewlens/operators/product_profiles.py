"""TF-IDF product profiles built from reviews with `review_id`, `asin` and `tokens` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.vectors import round_score
from reviewlens.operators.neighbours import find_approximate_nearest, drop_self_matches
from reviewlens.operators.ordering import top_per_group
from reviewlens.operators.tfidf import Vocabulary
from reviewlens.workspace import materialize


def term_weights(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the total `weight` and `n_reviews` per product and term, for positive weights only."""
    counts = (
        vocabulary.postings(documents.dropna(subset="asin"))
        .groupBy("asin", "term_index")
        .agg(F.sum("term_count").alias("term_count"), F.count("*").alias("n_reviews"))
    )
    return vocabulary.weigh(counts).where(F.col("weight") > 0)


def top_keywords(
    documents: DataFrame, vocabulary: Vocabulary, k: int = 10
) -> DataFrame:
    """Return the `k` highest-weighted terms for each product."""
    terms = term_weights(documents, vocabulary).withColumn(
        "weight", round_score(F.col("weight"))
    )
    return top_per_group(terms, ["asin"], [F.desc("weight"), "term"], k)


def similar_products(
    documents: DataFrame, vocabulary: Vocabulary, k: int = 10, recall: float = 0.93
) -> DataFrame:
    """Find each product's `k` approximate nearest neighbours by cosine of summed term weights."""
    weights = term_weights(documents, vocabulary)
    profiles = materialize(vocabulary.gather_vectors(weights, ["asin"]).drop("counts"))
    candidates = profiles.withColumnRenamed("asin", "neighbour")
    neighbours = find_approximate_nearest(
        profiles, candidates, k + 1, cosine=True, recall=recall
    )
    return drop_self_matches(
        neighbours.withColumn("score", round_score(F.col("score"))), k
    )
