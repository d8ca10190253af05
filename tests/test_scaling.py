"""Scalability of joins, top-k and query plans on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.corpus import prepare_corpus, tokenize
from reviewlens.operators.dictionaries import IdDictionaries
from reviewlens.operators.joins import lookup_by_key, lookup, measure_size
from reviewlens.operators.least_squares import AlternatingSolver
from reviewlens.operators.ordering import top_per_group, with_exclusive_prefix_sum
from reviewlens.operators.tfidf import Vocabulary
from reviewlens.operators.word_vectors import WordVectors
from reviewlens.plans import corpus, search
from reviewlens.session import TASK_ROWS
from reviewlens.sources.tables import TableReader
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def facts(spark):
    """Return 3,000 skewed rows: a third have key 0 and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 0, F.col("id") % 400)
    return spark.range(3000).withColumn("key", key)


@pytest.fixture
def names(spark):
    return spark.range(300).select(F.col("id").alias("key"), F.hex("id").alias("name"))


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, names, how):
    joined_df = lookup(facts, names, "key", how)
    assert_same_rows(joined_df.collect(), facts.join(names, "key", how).collect())


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("hot", [0, None])
def test_hot_key_is_split_across_partitions(facts, names, configure, hot):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    joined_df = lookup(facts.replace(0, hot, "key"), names, "key", "left")
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 500


@pytest.mark.usefixtures("low_limits")
def test_hot_keys_beyond_tracking_limit_are_also_split(spark, configure, monkeypatch):
    monkeypatch.setattr("reviewlens.operators.joins._MAX_HOT_KEYS", 2)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    skewed_df = spark.range(3000).withColumn("key", F.col("id") % 5)
    joined_df = lookup(skewed_df, spark.range(100).toDF("key"), "key")
    joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(joined_pdf.id) == list(range(3000))
    assert joined_pdf.groupby(["key", "task"]).size().max() < 300


def test_table_is_broadcast_only_within_size_threshold(facts, names, plan_of, request):
    broadcast_pattern = r"BroadcastExchange\nInput .*name#"
    assert re.search(broadcast_pattern, plan_of(lookup(facts, names, "key")))
    request.getfixturevalue("low_limits")
    assert not re.search(broadcast_pattern, plan_of(lookup(facts, names, "key")))


def test_small_key_set_is_pushed_down_to_scan(spark, facts, plan_of, tmp_path):
    facts.write.parquet(str(tmp_path / "facts"))
    parquet_df = spark.read.parquet(str(tmp_path / "facts"))
    small_df, large_df = (
        lookup_by_key(parquet_df, spark.range(n_keys), "id") for n_keys in (30, 2500)
    )
    assert "In(id, [" in plan_of(small_df) and "In(id, [" not in plan_of(large_df)
    assert (small_df.count(), large_df.count()) == (30, 2500)


def test_measure_size_includes_nested_values(spark):
    rows = [(["é" * 5000], ([0.0] * 1000,)), (None, None)]
    size = measure_size(
        spark.createDataFrame(rows, "a array<string>, b struct<c:array<double>>")
    )
    assert size.rows == 2 and 18_000 < size.bytes < 18_300


@pytest.mark.parametrize("k", [3, 1001])
def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of, k):
    df = spark.range(6000).withColumn("group", F.least(F.col("id") % 3, F.lit(1)))
    top_df = top_per_group(df, ["group"], [F.desc("id")], k)
    assert re.search("row_number\\(\\), 3, Partial|_heat", plan_of(top_df))
    rows = top_df.where("group = 0").orderBy("rank").collect()
    assert [row.id for row in rows] == list(range(5997, -1, -3))[:k]


def test_id_indexes_are_sequential_across_partitions(facts, configure):
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false", TASK_ROWS: "60"}
    )
    ratings_df = facts.dropna().select(
        F.hex("id").alias("reviewer_id"), F.hex("key").alias("asin")
    )
    entries = IdDictionaries.fit(ratings_df).entries.collect()
    for kind in ("reviewer", "product"):
        ordered = sorted(
            (-row.n_ratings, row.id, row.idx) for row in entries if row.kind == kind
        )
        assert [idx for *_, idx in ordered] == list(range(len(ordered)))


@pytest.mark.usefixtures("low_limits")
def test_als_step_avoids_shuffling_ratings_and_splits_hot_ids(facts, plan_of):
    ratings_df = facts.dropna().selectExpr(
        "id % 900 AS reviewer_id", "key AS asin", "3d AS overall"
    )
    solver = AlternatingSolver(ratings_df, rank=1, regularisation=0.1)
    initial_factors_df = facts.sparkSession.range(400).selectExpr(
        "id AS asin", "array(1d) AS factors"
    )
    plan_nodes = re.findall(
        r"\) (?:Exchange|Sort).*\nInput.*",
        plan_of(solver.place_reviewers(initial_factors_df)),
    )
    assert len(plan_nodes) == 4 and not any("overall" in node for node in plan_nodes)
    for side in (solver._reviewers, solver._products):
        assert side.layout.groupBy("home").count().agg(F.max("count")).first()[0] < 300


@pytest.mark.usefixtures("low_limits")
def test_vector_lookup_shuffles_only_rare_tokens(spark, monkeypatch):
    vectors_df = spark.range(200).selectExpr(
        "string(id) AS token", "array(float(id)) AS vector"
    )
    documents_df = spark.range(3, 200).selectExpr(
        "id", "array('0', '1', '2', string(id)) AS tokens"
    )
    lookup_row_counts = []

    def lookup_spy(tokens_df, *args, **kwargs):
        lookup_row_counts.append(tokens_df.count())
        return lookup(tokens_df, *args, **kwargs)

    monkeypatch.setattr("reviewlens.operators.word_vectors.lookup", lookup_spy)
    mean_vectors = dict(WordVectors(vectors_df).vectorize(documents_df).collect())
    assert mean_vectors == {
        n: [(3 + n) / 4] for n in range(3, 200)
    } and lookup_row_counts == [197]


def test_prefix_sum_is_correct_across_partitions(facts, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    prefix_sum_df = with_exclusive_prefix_sum(
        facts.withColumn("n", F.col("id")), "id", "n", "before"
    )
    assert prefix_sum_df.where("before = id * (id - 1) / 2").count() == 3000


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_folder, plan_of):
    plan = plan_of(corpus.sample_reviews(spark, sample_folder))
    assert "IsNotNull(summary), IsNotNull(review_text)" in plan
    assert "reviewer_name" not in plan and "Exchange" not in plan


def test_postings_are_built_without_a_shuffle(spark, sample_folder, plan_of):
    reader = TableReader(spark, sample_folder)
    documents_df = tokenize(
        prepare_corpus(reader.read("reviews")).select("review_id", "text")
    )
    plan = plan_of(
        Vocabulary.fit(documents_df, reader.read("stop_words")).postings(documents_df)
    )
    assert not re.search(r"\bExchange", plan)


@pytest.mark.parametrize(
    "query", [search.search_tfidf_unicode, search.search_best_sentence]
)
def test_reviews_are_vectorized_and_scored_in_one_step(
    spark, odd_folder, plan_of, query
):
    assert plan_of(query(spark, odd_folder)).count(") MapInArrow") == 1


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "query", [search.search_tfidf_unicode, search.search_best_sentence]
)
def test_search_avoids_cross_joins_and_row_wise_python_udfs(
    spark, odd_folder, plan_of, query
):
    plan = plan_of(query(spark, odd_folder))
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition", plan
    )
