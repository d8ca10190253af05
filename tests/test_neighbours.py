"""Exact and approximate nearest-neighbor search, checked against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.matchers import NearestNeighborMatcher, get_initial_thresholds
from reviewlens.functions.vectors import DenseBlock
from reviewlens.operators import neighbours
from reviewlens.operators.neighbours import find_approximate_nearest, find_nearest
from reviewlens.operators.ranking import RelevanceRanking
from tests.support import assert_same_rows, group_ranked_rows, unit


def table(spark, id_col, matrix):
    return spark.createDataFrame(
        enumerate(matrix.tolist()), f"{id_col} int, vector array<double>"
    )


def brute_force_top_k(scores, k):
    for query, row in enumerate(scores):
        top_items = [
            item
            for item in np.argsort(-row, kind="stable")[:k]
            if np.isfinite(row[item])
        ]
        yield from (
            (query, int(item), row[item], rank)
            for rank, item in enumerate(top_items, 1)
        )


def make_tied_vectors(seed, n_rows):
    """Return small-integer vectors so many scores tie; a third are duplicates and one is zero."""
    matrix = np.random.default_rng(seed).integers(-3, 4, (n_rows, 4)).astype(float)
    matrix[::3], matrix[1] = [3, 2, -1, 1], 0
    return matrix


@pytest.mark.parametrize("n_queries, n_items", [(30, 5000), (1100, 2500), (5, 3)])
def test_broadcast_search_matches_brute_force(spark, n_queries, n_items):
    queries = make_tied_vectors(1, n_queries)
    items = make_tied_vectors(2, n_items)
    matches_df = find_nearest(
        table(spark, "query", queries), table(spark, "item", items), 5
    )
    assert_same_rows(matches_df.collect(), brute_force_top_k(queries @ items.T, 5))


@pytest.mark.usefixtures("either_plan")
def test_excluded_pairs_do_not_count_toward_top_k(spark):
    queries = make_tied_vectors(3, 40)
    items = make_tied_vectors(4, 900)
    scores = queries @ items.T
    scores[scores > 14] = scores[0] = scores[2, 3:] = -np.inf
    excluded_df = spark.createDataFrame(
        np.argwhere(np.isinf(scores)).tolist(), "query int, item int"
    )
    input_dfs = table(spark, "query", queries), table(spark, "item", items)
    matches_df = find_nearest(*input_dfs, 5, excluded=excluded_df, cell_rows=40)
    assert_same_rows(matches_df.collect(), brute_force_top_k(scores, 5))


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("cosine", [False, True])
def test_cell_pruning_preserves_exact_neighbors(spark, cosine):
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(150, 3))
    items = np.abs(rng.normal(size=(1000, 3))) * rng.lognormal(size=(1000, 1))
    input_dfs = table(spark, "query", queries), table(spark, "item", items)
    matches_df = find_nearest(*input_dfs, 5, cosine=cosine, cell_rows=25)
    scores = unit(queries) @ unit(items).T if cosine else queries @ items.T
    assert_same_rows(matches_df.collect(), brute_force_top_k(scores, 5))


@pytest.mark.usefixtures("either_plan")
def test_neighbors_are_restricted_to_same_group(spark):
    queries = make_tied_vectors(6, 60)
    items = make_tied_vectors(7, 400)
    queries_df = table(spark, "query", queries).selectExpr("*", "query % 4 AS shelf")
    items_df = table(spark, "item", items).selectExpr("*", "item % 3 AS shelf")
    matches_df = find_nearest(
        queries_df, items_df, 5, within=["shelf"], cell_rows=40
    ).drop("shelf")
    same_group = np.arange(60)[:, None] % 4 == np.arange(400) % 3
    scores = np.where(same_group, queries @ items.T, -np.inf)
    assert_same_rows(matches_df.collect(), brute_force_top_k(scores, 5))


@pytest.mark.parametrize("cosine", [False, True])
def test_approximate_search_meets_target_recall_with_exact_scores(spark, cosine):
    rng = np.random.default_rng(8)
    queries = rng.uniform(-1, 1, (800, 10))
    items = rng.uniform(-1, 1, (4000, 10))
    input_dfs = table(spark, "query", queries), table(spark, "item", items)
    matches = find_approximate_nearest(
        *input_dfs, 10, cosine=cosine, recall=0.9, cell_rows=50
    ).collect()
    scores = unit(queries) @ unit(items).T if cosine else queries @ items.T
    tenth_best = np.sort(scores)[:, -10]

    matches_by_query = group_ranked_rows(matches, "query")
    assert [
        len({row.item for row in matches_by_query[query]}) for query in range(800)
    ] == [10] * 800
    assert np.allclose(
        [row.score for row in matches], [scores[r.query, r.item] for r in matches]
    )
    assert (
        0.87
        < np.mean([scores[r.query, r.item] >= tenth_best[r.query] for r in matches])
        < 0.99
    )


def test_matcher_prunes_most_pairs_of_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(9)
    items = rng.normal(size=(40, 10))[rng.integers(40, size=60_000)]
    items += rng.normal(scale=0.1, size=items.shape)
    matcher = NearestNeighborMatcher(
        pa.table({"item": range(len(items)), "vector": list(items)}), 5, "item", True
    )
    queries = pa.table({"vector": list(items[:200])})
    original_dot = DenseBlock.dot
    pair_counts = []
    monkeypatch.setattr(
        DenseBlock,
        "dot",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_dot(a, b),
    )
    (matches,) = matcher.match(queries, get_initial_thresholds(queries))
    nearest = np.argsort(-unit(items[:200]) @ unit(items).T)[:, :5]
    assert matches.items.tolist() == nearest.ravel().tolist() and sum(
        pair_counts
    ) < 0.25 * 200 * len(items)


def test_routed_queries_skip_unprobed_cells(monkeypatch):
    rng = np.random.default_rng(4)
    items = rng.normal(size=(2000, 4))
    cells = np.arange(2000) % 200
    item_table = pa.table({"item": range(2000), "vector": list(items), "cell": cells})
    matcher = NearestNeighborMatcher(item_table, 3, "item", False)
    routes = [[n % 4] for n in range(800)] + [[0, 7], [9], [999], []]
    vectors = rng.normal(size=(len(routes), 4))
    original_dot = DenseBlock.dot
    pair_counts = []
    queries = pa.table({"vector": list(vectors), "route": routes})
    monkeypatch.setattr(
        DenseBlock,
        "dot",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_dot(a, b),
    )
    matches_by_query = [[] for _ in routes]
    for matches in matcher.match(queries, get_initial_thresholds(queries)):
        for query, rank, item in zip(
            matches.queries, matches.ranks(), matches.items, strict=True
        ):
            matches_by_query[query].append((rank, item))
    for vector, route, ranked_items in zip(
        vectors, routes, matches_by_query, strict=True
    ):
        order = np.argsort(-items @ vector)
        assert ranked_items == list(
            enumerate(order[np.isin(cells[order], route)][:3], 1)
        )
    assert sum(pair_counts) < 15 * len(routes)


def test_approximate_search_candidate_fraction_decreases_with_size(spark, monkeypatch):
    original_visit = neighbours._Search.visit
    candidate_fractions = []

    def visit_spy(search, routed_df, members_df):
        n_candidates = (
            routed_df.select(F.explode("route").alias("cell"))
            .join(members_df, "cell")
            .count()
        )
        candidate_fractions.append(
            n_candidates / routed_df.count() / members_df.count()
        )
        return original_visit(search, routed_df, members_df)

    monkeypatch.setattr(neighbours._Search, "visit", visit_spy)
    for n_rows in (1000, 30_000):
        items_df = table(
            spark, "item", np.random.default_rng(n_rows).normal(size=(n_rows, 6))
        )
        find_approximate_nearest(
            items_df.withColumnRenamed("item", "query"), items_df, cosine=True
        )
    assert candidate_fractions[1] < candidate_fractions[0] / 3 < 0.2


def test_small_item_table_is_not_shuffled_into_tiles(spark, capsys):
    queries_df = table(spark, "query", make_tied_vectors(1, 20)).withColumn(
        "shelf", F.lit(1)
    )
    items_df = table(spark, "item", make_tied_vectors(2, 20)).withColumn(
        "shelf", F.lit(1)
    )
    excluded_df = spark.createDataFrame([(0, 0)], "query int, item int")
    find_nearest(queries_df, items_df, within=["shelf"], excluded=excluded_df).explain()
    assert "FlatMapGroups" not in capsys.readouterr().out


def test_rounded_score_ties_are_broken_by_higher_rating(spark):
    rows = [(n, f"u{n}", float(n), [1.0, n * 1e-5]) for n in range(50)]
    reviews_df = spark.createDataFrame(
        rows, ["review_id", "reviewer_id", "overall", "vector"]
    )
    queries_df = table(spark, "question_id", np.array([[1.0, 0.0]]))
    hits_df = RelevanceRanking(k=3).rank_vectors(queries_df, reviews_df.coalesce(1))
    assert_same_rows(
        hits_df.select("rank", "review_id").collect(), [(1, 49), (2, 48), (3, 47)]
    )
