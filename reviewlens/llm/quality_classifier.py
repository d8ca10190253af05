"""Score document quality with an additive model trained on labelled documents."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.additive_model import (
    DEFAULT_BOOSTING,
    AdditiveModel,
    BoostingConfig,
)
from reviewlens.llm.text_statistics import compute_prose_features
from reviewlens.llm.texts import Texts, map_texts, make_struct_array
from reviewlens.sources import files
from reviewlens.workspace import materialize_to_parquet

MIN_QUALITY_SCORE = 0.3
_NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% test split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


@dataclass(frozen=True)
class QualityClassifier:
    """Text quality classifier that uses only the features from `compute_prose_features`."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        boosting: BoostingConfig = DEFAULT_BOOSTING,
    ) -> "QualityClassifier":
        """Train on at most `max_examples` documents, using `labels` (`doc_id`, `quality`).

        Documents are sampled by hash, and only their features and labels are collected to the
        driver. Labels that are not 0 or 1, or have no matching document, are ignored. Multiple
        labels for one id are averaged. If there are no valid labels, every score is 0.5.
        """
        valid_labels = labels.where(F.col("quality").isin(0, 1))
        mean_labels = valid_labels.groupBy("doc_id").agg(
            F.avg("quality").alias("label")
        )
        matched_labels = materialize_to_parquet(
            mean_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        )
        # Downsample first so that each partition does not send `max_examples` rows to the limit.
        sample_key = F.pmod(F.xxhash64("doc_id"), matched_labels.count() or 1)
        sampled_labels = (
            matched_labels.where(sample_key < 2 * max_examples)
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
        )
        examples = (
            documents.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select("doc_id", "label", _extract_features().alias("features"))
            .orderBy(F.xxhash64("doc_id"), "features")
            .limit(max_examples)
            .select("label", "features.*")
            .toArrow()
        )
        features = {
            name: examples[name].to_numpy() for name in examples.column_names[1:]
        }
        return cls(AdditiveModel.fit(features, examples["label"].to_numpy(), boosting))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier from a file written by `save`."""
        return cls(AdditiveModel.from_json(files.read_json(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bin edges and lookup tables to a new JSON file."""
        files.write_json(spark, path, self.model.to_json())

    def score(
        self, documents: DataFrame, threshold: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Add `score` (probability of good quality) and `predicted` (1 if `score >= threshold`).

        Null text is scored as empty, identical texts get the same score, and long texts are not
        truncated. Empty input returns no rows. Existing columns with the same names are
        overwritten. Does not trigger a shuffle.
        """
        scored = documents.withColumn("score", self._probability())
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(
        self, documents: DataFrame, threshold: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, without adding columns."""
        return documents.where(self._probability() >= threshold)

    def _probability(self) -> Column:
        def predict(texts: Texts, model: AdditiveModel = self.model) -> pa.Array:
            return pa.array(model.probabilities(compute_prose_features(texts)))

        return map_texts(predict, "double", "text")


def _extract_features() -> Column:
    feature_names = compute_prose_features(Texts.of(pa.array([""])))
    schema = ", ".join(f"{name} double" for name in feature_names)
    return map_texts(
        lambda texts: make_struct_array(**compute_prose_features(texts)), schema, "text"
    )
