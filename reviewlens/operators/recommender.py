"""Explicit-feedback matrix factorization recommender and its id dictionaries."""

import math
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.vectors import dot
from reviewlens.operators.dictionaries import (
    ID_COLUMN,
    PRODUCT,
    REVIEWER,
    IdDictionaries,
)
from reviewlens.operators.joins import TableSize, lookup, measure_size
from reviewlens.operators.least_squares import (
    AlternatingSolver,
    AlsResult,
    fold_in,
    initialize_factors,
)
from reviewlens.operators.neighbours import (
    find_approximate_nearest,
    find_nearest,
    prune_items_by_norm,
    drop_self_matches,
)
from reviewlens.operators.ordering import top_per_group
from reviewlens.sources import files
from reviewlens.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters (no bias terms). `regularisation` is scaled by each id's rating count."""

    rank: int = 10
    iterations: int = 20
    regularisation: float = 0.005
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive: {self}"
            )


DEFAULT_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class TrainingSet:
    """Ratings that are cheap to re-read, reusable across fits. Pairs are not deduplicated.

    A product's initial factors are determined by the seed and its `start_key`.
    """

    ratings: DataFrame
    start_key: Column | str = "asin"

    @cached_property
    def dictionaries(self) -> IdDictionaries:
        return IdDictionaries.fit(self.ratings)

    def fit(self, settings: AlsSettings = DEFAULT_SETTINGS) -> "Recommender":
        """Factorize the ratings."""
        return self.model(self.solve(settings), settings)

    def solve(
        self, settings: AlsSettings, held_out: DataFrame | None = None
    ) -> AlsResult:
        """Run ALS, evaluating on the `held_out` ratings after each iteration."""
        ratings = self.ratings.withColumn("held_out", F.lit(False))
        if held_out is not None:
            ratings = ratings.unionByName(held_out.withColumn("held_out", F.lit(True)))
        factors_expr = initialize_factors(settings.rank, settings.seed, self.start_key)
        initial_factors = (
            self.ratings.select("asin").distinct().withColumn("factors", factors_expr)
        )

        def run_als() -> AlsResult:
            solver = AlternatingSolver(ratings, settings.rank, settings.regularisation)
            return solver.run(initial_factors, range(1, settings.iterations + 1))

        return run_concurrently(
            ratings.sparkSession, [run_als, lambda: self.dictionaries]
        )[0]

    def model(self, solution: AlsResult, settings: AlsSettings) -> "Recommender":
        """Build a model by joining the fitted factors with the id dictionaries."""
        reviewers, products = (
            df.select(
                F.lit(kind).alias("kind"), F.col(ID_COLUMN[kind]).alias("id"), "factors"
            )
            for kind, df in (
                (REVIEWER, solution.reviewers),
                (PRODUCT, solution.products),
            )
        )
        entries = self.dictionaries.entries.join(
            reviewers.union(products), ["kind", "id"]
        )
        return Recommender(materialize(entries), settings)


def materialize_ratings(ratings: DataFrame) -> DataFrame:
    """Materialize the three training columns so that the source is read only once."""
    return materialize(ratings.select("reviewer_id", "asin", "overall"))


@dataclass(frozen=True)
class Recommender:
    """A fitted model whose `entries` hold the `factors` of each dictionary entry.

    A prediction is the dot product of two factor vectors and is not clipped to the rating scale.
    """

    entries: DataFrame
    settings: AlsSettings

    @staticmethod
    def fit(
        ratings: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS
    ) -> "Recommender":
        """Fit a model on ratings with non-null `reviewer_id`, `asin` and `overall`."""
        return TrainingSet(materialize_ratings(ratings)).fit(settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        """Load a model written by `save`. Raise `FileNotFoundError` if it is incomplete."""
        required = {"dictionaries", "factors", "model.json"}
        if missing := required - set(files.list_children(spark, path)):
            raise FileNotFoundError(
                f"{path} is not a complete model: no {sorted(missing)}"
            )
        manifest = files.read_json(spark, f"{path}/model.json")
        dictionaries = IdDictionaries.load(spark, f"{path}/dictionaries")
        entries = dictionaries.entries.join(
            spark.read.parquet(f"{path}/factors"), ["kind", "idx"]
        )
        model = cls(materialize(entries), AlsSettings(**manifest["settings"]))
        if model.size.rows != manifest["entries"]:
            raise FileNotFoundError(
                f"{path} is not a complete model: entries are missing"
            )
        return model

    def save(self, path: str) -> None:
        """Atomically write the factors, dictionaries and settings to a new directory."""
        spark = self.entries.sparkSession
        with files.publishing(spark, path) as staging_dir:
            self.entries.drop("factors").write.parquet(f"{staging_dir}/dictionaries")
            self.entries.select("kind", "idx", "factors").write.parquet(
                f"{staging_dir}/factors"
            )
            manifest = {"settings": asdict(self.settings), "entries": self.size.rows}
            files.write_json(spark, f"{staging_dir}/model.json", manifest)

    @cached_property
    def size(self) -> TableSize:
        return measure_size(self.entries)

    @property
    def reviewers(self) -> DataFrame:
        """Reviewer factor table with columns `reviewer_id`, `n_ratings` and `factors`."""
        return self._side(REVIEWER)

    @property
    def products(self) -> DataFrame:
        """Product factor table with columns `asin`, `n_ratings` and `factors`."""
        return self._side(PRODUCT)

    def in_single_precision(self) -> "Recommender":
        """Return a copy of the model with its factors cast to single-precision floats."""
        float_factors = F.col("factors").cast("array<float>")
        return Recommender(
            self.entries.withColumn("factors", float_factors), self.settings
        )

    def with_factors(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add `reviewer_factors` and `product_factors`, joining on `reviewer_id` and `asin`."""
        can_broadcast = self.size.fits_broadcast(pairs.sparkSession)
        for kind, id_col in ID_COLUMN.items():
            factors = self._side(kind).select(
                id_col, F.col("factors").alias(f"{kind}_factors")
            )
            how = "left" if keep_unknown else "inner"
            pairs = lookup(
                pairs, factors, id_col, how, self.size if can_broadcast else None
            )
        return pairs

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add a `prediction`. Pairs with unknown ids are dropped, or get null if `keep_unknown`."""
        prediction = dot(F.col("reviewer_factors"), F.col("product_factors"))
        predictions = self.with_factors(pairs, keep_unknown).withColumn(
            "prediction", prediction
        )
        return predictions.drop("reviewer_factors", "product_factors")

    def recommend(
        self,
        reviewers: DataFrame | None = None,
        k: int = 10,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return `top_products` for each known `reviewer_id` in `reviewers` (default: all)."""
        reviewer_factors = self.reviewers
        if reviewers is not None:
            requested_ids = reviewers.select("reviewer_id").distinct()
            reviewer_factors = materialize(
                reviewer_factors.join(requested_ids, "reviewer_id")
            )
        return top_products(reviewer_factors, self.products, k, seen)

    def place_newcomers(self, ratings: DataFrame) -> DataFrame:
        """Fold in the new reviewers in `ratings`, returning their `factors` without retraining."""
        return fold_in(
            ratings, self.products, self.reviewers, self.settings.regularisation
        )

    def rerank(self, hits: DataFrame, k: int = 10) -> DataFrame:
        """Rerank each question's hits by the `prediction` for its `asker_id`.

        The original `rank` becomes `search_rank`, the fallback order for hits with no prediction.
        """
        pairs = hits.withColumnRenamed("rank", "search_rank").withColumn(
            "reviewer_id", F.col("asker_id")
        )
        predictions = self.predict(pairs, keep_unknown=True).drop("reviewer_id")
        order = [F.desc_nulls_last("prediction"), "search_rank"]
        return top_per_group(predictions, ["question_id"], order, k)

    def similar_products(self, k: int = 10) -> DataFrame:
        """Return each product with its `k` nearest factor-space `neighbours` and their `scores`."""
        vectors = _as_vectors(self.products, "asin")
        matches = find_nearest(
            vectors, vectors.withColumnRenamed("asin", "neighbour"), k + 1, cosine=True
        )
        sorted_matches = F.sort_array(
            F.collect_list(F.struct("rank", "neighbour", "score"))
        )
        neighbours = (
            drop_self_matches(matches, k)
            .groupBy("asin")
            .agg(sorted_matches.alias("listed"))
        )
        return self.products.join(neighbours, "asin", "left").select(
            *self.products.columns,
            F.coalesce("listed.neighbour", F.array()).alias("neighbours"),
            F.coalesce("listed.score", F.array()).alias("scores"),
        )

    def _side(self, kind: str) -> DataFrame:
        entries = self.entries.where(F.col("kind") == kind)
        return entries.select(
            F.col("id").alias(ID_COLUMN[kind]), "n_ratings", "factors"
        )


def top_products(
    reviewers: DataFrame,
    products: DataFrame,
    k: int = 10,
    seen: DataFrame | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Return each reviewer's top `k` products from two `factors` tables, excluding `seen` pairs.

    Results are exact by default. With `recall` below 1, they contain roughly that fraction of the
    true top `k` or more, because each reviewer is scored only against product vectors with a large
    norm and a similar direction.
    """
    queries = _as_vectors(reviewers, "reviewer_id")
    items = _as_vectors(products, "asin")
    if recall == 1:
        excluded = None if seen is None else seen.select("reviewer_id", "asin")
        matches = find_nearest(queries, items, k, excluded=excluded)
    elif 0 < recall < 1 and seen is None:
        step_recall = math.sqrt(recall)
        matches = find_approximate_nearest(
            queries,
            prune_items_by_norm(queries, items, k, step_recall),
            k,
            recall=step_recall,
        )
    else:
        raise ValueError(
            "the recall must be above 0 and at most 1, and 1 to leave out the seen"
        )
    return matches.select("reviewer_id", "rank", "asin", "score")


def recommend_per_group(
    ratings: DataFrame,
    group_col: str,
    settings: AlsSettings = DEFAULT_SETTINGS,
    k: int = 10,
) -> DataFrame:
    """Fit a separate model for each value of `group_col` and recommend within each group.

    Ids become composite keys that include the group, so no rating links two groups. A single run
    therefore fits all the models independently, regardless of group count or skew.
    """
    composite_keys = {
        name: F.to_json(F.struct(group_col, name)) for name in ID_COLUMN.values()
    }
    parsed_keys = {
        name: F.from_json(name, ratings.select(name, group_col).schema)
        for name in composite_keys
    }
    training_set = TrainingSet(
        materialize_ratings(ratings.withColumns(composite_keys)),
        parsed_keys["asin"].asin,
    )
    model = training_set.fit(settings)
    reviewers, products = (
        df.select(parsed_keys[name].alias("key"), "factors").selectExpr(
            "key.*", "factors AS vector"
        )
        for name, df in (("reviewer_id", model.reviewers), ("asin", model.products))
    )
    matches = find_nearest(reviewers, products, k, within=[group_col])
    return matches.select(group_col, "reviewer_id", "rank", "asin", "score")


def _as_vectors(factors: DataFrame, id_col: str) -> DataFrame:
    return factors.select(id_col, F.col("factors").alias("vector"))
