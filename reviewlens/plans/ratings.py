"""Rating queries run before training: id encoding, train/test split, baselines, graph analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.jobs.refresh import DictionaryStore
from reviewlens.operators import evaluation, graph
from reviewlens.operators.dictionaries import INDEX_COLUMN, IdDictionaries
from reviewlens.operators.sampling import split
from reviewlens.plans.inputs import read_review_ratings
from reviewlens.sources.ratings import valid_ratings
from reviewlens.sources.tables import TableReader
from reviewlens.workspace import materialize, scratch_path


def encode_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Encode reviewer and product ids as integer indices and save the dictionaries.

    The ids in the result are decoded from the saved dictionaries.
    """
    ratings = materialize(read_review_ratings(spark, folder))
    output = output or scratch_path(spark, "dictionaries")
    IdDictionaries.fit(ratings).save(output)
    dictionaries = IdDictionaries.load(spark, output)
    decoded = dictionaries.decode(
        dictionaries.encode(ratings).drop("reviewer_id", "asin")
    )
    index_columns = (F.col(name).cast("int") for name in INDEX_COLUMN.values())
    return decoded.select("review_id", "reviewer_id", "asin", *index_columns)


def extend_id_dictionaries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append new ids from the rating files to the dictionaries built from the reviews."""
    store = DictionaryStore(spark, output or scratch_path(spark, "dictionaries"))
    store.create(read_review_ratings(spark, folder))
    store.extend(valid_ratings(TableReader(spark, folder).read_spread("rating_lines")))
    return store.read().entries.select("kind", "id", F.col("idx").cast("int"), "is_new")


def split_train_test(
    spark: SparkSession,
    folder: str,
    shares: Mapping[str, float] | None = None,
    seed: int = 1234,
) -> DataFrame:
    """Deterministically assign each rating to the training or test set."""
    ratings = split(read_review_ratings(spark, folder), shares, seed)
    return ratings.select("review_id", "reviewer_id", "asin", "overall", "subset")


def cold_start_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count test ratings that cannot be scored as the reviewer or product is unseen in training."""
    ratings = split(read_review_ratings(spark, folder, "category"))
    return evaluation.cold_start_counts(materialize(ratings))


def eval_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the holdout RMSE of three mean baselines that a trained recommender should beat."""
    errors = evaluation.baseline_errors(
        materialize(split(read_review_ratings(spark, folder)))
    )
    return errors.select("predictor", "n_scored", "rmse")


def five_core_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Filter reviews to the 5-core, where each reviewer and product has five or more neighbours."""
    reviews = (
        TableReader(spark, folder)
        .read("reviews")
        .select("review_id", "reviewer_id", "asin")
    )
    return graph.filter_k_core(reviews, 5)


def rating_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the rating graph's connected components; predictions across them are meaningless."""
    return graph.find_connected_components(read_review_ratings(spark, folder))
