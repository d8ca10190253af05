"""Product recommendations from a model fitted on all ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.evaluation import exposure
from reviewlens.operators.recommender import (
    Recommender,
    recommend_per_group,
    top_products,
)
from reviewlens.plans.inputs import read_review_ratings
from reviewlens.sources.exports import write_lists
from reviewlens.sources.tables import TableReader
from reviewlens.workspace import scratch_path


def recommend_for_user(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recommend ten products per question author. If `output` is set, export for all reviewers."""
    model = Recommender.fit(read_review_ratings(spark, folder))
    if output is not None:
        write_lists(model.recommend(), output)
    questions = TableReader(spark, folder).read("questions")
    return model.recommend(questions.select(F.col("asker_id").alias("reviewer_id")))


def recommend_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per reviewer, including the reviewer and product factor vectors."""
    model = Recommender.fit(read_review_ratings(spark, folder)).in_single_precision()
    recs = model.recommend()
    return model.with_factors(recs).select(
        *recs.columns, "reviewer_factors", "product_factors"
    )


def recommend_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per reviewer, excluding any they have already rated or reviewed."""
    model = Recommender.fit(read_review_ratings(spark, folder))
    return model.recommend(seen=TableReader(spark, folder).read("reviews"))


def recommend_unseen_from_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products that each reviewer has not reviewed, using saved factor tables."""
    tables = TableReader(spark, folder)
    reviewers = tables.read("reviewer_factors")
    products = tables.read("product_factors")
    return top_products(reviewers, products, seen=tables.read("reviews"))


def recommend_in_category(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit one model per category and export the recommendations partitioned by category."""
    recs = recommend_per_group(
        read_review_ratings(spark, folder, "category"), "category"
    )
    return write_lists(
        recs, output or scratch_path(spark, "lists"), apart_by=["category"]
    )


def recommendation_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count recommendations per product to detect overexposed products with few ratings."""
    return exposure(Recommender.fit(read_review_ratings(spark, folder)))


def similar_products_by_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's ten nearest neighbours in latent factor space."""
    return (
        Recommender.fit(read_review_ratings(spark, folder))
        .in_single_precision()
        .similar_products()
    )
