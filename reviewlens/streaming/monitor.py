"""Monitor a recommender's prediction error on ratings that arrive after training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.recommender import (
    DEFAULT_SETTINGS,
    AlsSettings,
    Recommender,
    TrainingSet,
    materialize_ratings,
)
from reviewlens.sources import files
from reviewlens.sources.ratings import valid_ratings
from reviewlens.streaming.base import MergingStreamJob

_SECONDS_PER_DAY = 86_400
_LAST_SECOND_OF_9999 = 253_402_300_799
_SUM_COLUMNS = ("n_ratings", "n_scored", "baseline_error", "model_error")


class ErrorMonitor(MergingStreamJob):
    """Tracks the model's monthly prediction coverage and RMSE on incoming ratings.

    The model is stored in the job's folder, so a restarted job resumes with the same model.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._model = Recommender.load(spark, f"{folder}/watched/model")
        self._mean = files.read_json(spark, f"{folder}/watched/baseline.json")[
            "mean_rating"
        ]

    @classmethod
    def set_up(
        cls,
        ratings_df: DataFrame,
        folder: str,
        settings: AlsSettings = DEFAULT_SETTINGS,
    ) -> "ErrorMonitor":
        """Create a monitor, first fitting and saving a model unless `folder` already has one."""
        spark = ratings_df.sparkSession
        if not files.exists(spark, f"{folder}/watched"):
            ratings_df = materialize_ratings(ratings_df)
            with files.publishing(spark, f"{folder}/watched") as staging_path:
                TrainingSet(ratings_df).fit(settings).save(f"{staging_path}/model")
                baseline = {"mean_rating": ratings_df.agg(F.avg("overall")).first()[0]}
                files.write_json(spark, f"{staging_path}/baseline.json", baseline)
        return cls(spark, folder)

    def result(self) -> DataFrame:
        totals_df = super().result()
        return totals_df.select(
            "rating_month",
            "n_ratings",
            "n_scored",
            F.sqrt(F.try_divide("baseline_error", "n_scored")).alias("baseline_rmse"),
            F.sqrt(F.try_divide("model_error", "n_scored")).alias("rmse"),
        )

    def _reduce(self, batch_df: DataFrame) -> DataFrame:
        is_scored = F.col("prediction").isNotNull()
        baseline = F.when(is_scored, F.lit(self._mean).cast("double"))
        return self._model.predict(valid_ratings(batch_df), keep_unknown=True).select(
            _format_utc_month(F.col("unix_time")).alias("rating_month"),
            F.lit(1).alias("n_ratings"),
            is_scored.cast("int").alias("n_scored"),
            F.pow(F.col("rating") - baseline, 2).alias("baseline_error"),
            F.pow(F.col("rating") - F.col("prediction"), 2).alias("model_error"),
        )

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("rating_month").agg(
            *(F.sum(c).alias(c) for c in _SUM_COLUMNS)
        )


def _format_utc_month(unix_time: Column) -> Column:
    """Return 'YYYY-MM' in UTC, ignoring the session time zone, or 'unknown' outside 1970-9999."""
    day = F.date_from_unix_date(F.floor(unix_time / _SECONDS_PER_DAY).try_cast("int"))
    month = F.substring(day.cast("string"), 1, 7)
    return F.when(unix_time.between(0, _LAST_SECOND_OF_9999), month).otherwise(
        "unknown"
    )
