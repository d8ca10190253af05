"""Rank scored reviews into search hits. Questions are identified by `question_id`, and a
ranking's `value` is the name of its metric column.

Use `RelevanceRanking` by default. `CompatRanking` reproduces the order of older saved results
(highest rating first, then *least* similar review) and exists only for comparison with them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.matchers import (
    AllPairsCosineMatcher,
    FarthestCosineMatcher,
    TopKCosineMatcher,
    Matcher,
)
from reviewlens.functions.text import PRODUCT_URL_PREFIX, product_url
from reviewlens.functions.vectors import round_score
from reviewlens.operators.corpus import lowest_rated_per_reviewer
from reviewlens.operators.joins import lookup_by_key, lookup, measure_size
from reviewlens.operators.ordering import first_per_group, top_per_group
from reviewlens.operators.similarity import similarity_join
from reviewlens.workspace import materialize


def cosine_distances(
    questions: DataFrame,
    reviews: DataFrame,
    matcher_factory: Callable[..., Matcher] = AllPairsCosineMatcher,
) -> DataFrame:
    """Compute the rounded cosine `distance` per question-review pair, or null for zero vectors."""
    questions = materialize(questions)
    scores = similarity_join(
        questions, reviews, matcher_factory, measure_size(questions)
    )
    return scores.withColumn("distance", round_score(1 - F.col("score"))).drop("score")


@dataclass(frozen=True)
class RelevanceRanking:
    """Select the top `k` matches by `score`, then rating, then `key`, deduplicated on `one_per`."""

    k: int = 10
    one_per: str = "reviewer_id"
    key: Sequence[str] = ("review_id",)
    value: ClassVar[str] = "score"

    def candidates(self, corpus: DataFrame) -> DataFrame:
        """Return the corpus unfiltered, since every review is a candidate."""
        return corpus

    def rank_vectors(self, questions: DataFrame, reviews: DataFrame) -> DataFrame:
        """Rank by cosine similarity of the `vector` columns. Only top-k candidates are shuffled."""
        questions = materialize(questions)
        tie_breakers = [
            ("overall", "descending"),
            *((name, "ascending") for name in self.key),
        ]
        matcher_factory = partial(
            TopKCosineMatcher, k=self.k, one_per=self.one_per, ties=tie_breakers
        )
        return self.rank_scores(
            similarity_join(
                questions, reviews, matcher_factory, measure_size(questions)
            )
        )

    def rank_scores(self, scores: DataFrame) -> DataFrame:
        """Rank scored pairs. Reranking a union of rankings equals ranking their combined corpus."""
        order_by = [F.desc("score"), F.desc_nulls_last("overall"), *self.key]
        return _distinct_top_k(scores, ["question_id"], self.one_per, order_by, self.k)


@dataclass(frozen=True)
class CompatRanking:
    """Rank each reviewer's lowest-rated review by rating, then `distance`, both descending."""

    k: int = 10
    value: ClassVar[str] = "distance"

    def candidates(self, corpus: DataFrame) -> DataFrame:
        """Filter to reviews rated high enough for the top `k`, regardless of the question."""
        lowest_rated = materialize(
            lowest_rated_per_reviewer(corpus).select("review_id", "overall")
        )
        rating = F.coalesce("overall", F.lit(float("-inf")))
        top_k = lowest_rated.orderBy(F.desc_nulls_last("overall")).limit(self.k)
        eligible = lowest_rated.where(rating >= top_k.agg(F.min(rating)).first()[0])
        return lookup(corpus, eligible.select("review_id"), "review_id", "left_semi")

    def rank_vectors(self, questions: DataFrame, reviews: DataFrame) -> DataFrame:
        """Rank the reviews selected by `candidates` by rating, then cosine distance."""
        order_by = [
            F.desc_nulls_last("overall"),
            F.desc_nulls_last("distance"),
            "review_id",
        ]
        distances = cosine_distances(
            questions, reviews, partial(FarthestCosineMatcher, k=self.k)
        )
        return top_per_group(distances, ["question_id"], order_by, self.k)


Ranking = RelevanceRanking | CompatRanking


def best_rated_products(
    scores: DataFrame, group_cols: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the top `k` distinct products per question and group, by matching review rating."""
    order_by = [F.desc_nulls_last("overall"), F.desc("score"), "review_id"]
    products = scores.where(F.col("asin").isNotNull())
    hits = _distinct_top_k(products, ["question_id", *group_cols], "asin", order_by, k)
    return hits.withColumn("product_url", product_url(F.col("asin")))


def with_url_and_text(
    hits: DataFrame, corpus: DataFrame, url_prefix: str = PRODUCT_URL_PREFIX
) -> DataFrame:
    """Add `product_url` and `text` to each hit. The text is joined last to avoid shuffling it."""
    hits = materialize(hits)
    hits_with_text = lookup_by_key(
        corpus.select("review_id", "text"), hits, "review_id"
    )
    return hits_with_text.withColumn(
        "product_url", product_url(F.col("asin"), url_prefix)
    )


def top_hit_authors(hits: DataFrame) -> DataFrame:
    """Return each question's top-ranked hit as `top_review_id`, with its `reviewer_id`."""
    top_hits = hits.where(F.col("rank") == 1)
    return top_hits.select(
        "question_id", F.col("review_id").alias("top_review_id"), "reviewer_id"
    )


def _distinct_top_k(
    scores: DataFrame,
    group_cols: list[str],
    one_per: str,
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    matches = scores.withColumn("score", round_score(F.col("score"))).where(
        F.col("score") > 0
    )
    return top_per_group(
        first_per_group(matches, [*group_cols, one_per], order_by),
        group_cols,
        order_by,
        k,
    )
