"""Tests for URL rules against reference SQL and host reputation against exact PageRank scores."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm.queries import URL_RULES, classify_urls
from reviewlens.llm.queries_sql import URL_RULE_MATCHES
from reviewlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    filter_urls,
    propagate_trust,
)
from tests.llm.corpora import has_python_step, with_conflicting_columns
from tests.support import assert_same_rows


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return with_conflicting_columns(
        spark.createDataFrame(rows_with_ids, "page_id long, url string, html string")
    )


def make_page_with_links(host, *targets):
    return f"https://{host}/", "".join(
        f"<A class=x HREF='//{target}/page'>" for target in targets
    )


def test_url_rules_match_sql_on_sample_pages(spark, sample_folder):
    result_df = classify_urls(spark, sample_folder)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_folder}/pages.parquet").create_view("pages")
        expected = conn.execute(URL_RULE_MATCHES).fetchall()
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", rule_verdict).collect(),
        expected,
    )
    assert not has_python_step(result_df)


def test_handles_edge_case_urls(spark):
    expected = {
        None: ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "http://a.org": ("a.org", "", None, ALLOW),
        "http://a.org?x=/es/": ("a.org", "", None, ALLOW),
        "http://É.Example.ORG/en/12#x": (
            "É.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "x://com/de/\nhttp://b.org/": ("com", "/de/\nhttp://b.org/", "com/de/", BLOCK),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "http://big-casino.com:80/x": ("big-casino.com:80", "/x", None, BLOCK),
        "http://big-casino.com/fr/": ("big-casino.com", "/fr/", "com/fr/", ALLOW),
        "http://roads.com/x": ("roads.com", "/x", None, ALLOW),
    }
    rows = [(url, html) for url in expected for html in (None, "<a " * 20_000)]
    actual = filter_urls(make_pages_df(spark, rows), URL_RULES).collect()
    assert len(actual) == len(rows)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url]
        for row in actual
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    pages = [
        make_page_with_links("library.example", "cited.example"),
        make_page_with_links("cited.example", "bad.example"),
        make_page_with_links("farm.example", "bad.example", "farm.example"),
        make_page_with_links("feeder.example", "farm.example"),
        make_page_with_links("bad.example", "victim.example"),
        make_page_with_links("victim.example"),
    ]
    seeds_df = spark.createDataFrame(
        [("bad.example", BLOCK)], "host string, verdict string"
    )
    actual = filter_urls(
        make_pages_df(spark, pages), [UrlRule(ALLOW, "library.example")], seeds_df
    ).collect()
    blocked_hosts = {row.host for row in actual if row.verdict == BLOCK}
    assert blocked_hosts == {"bad.example", "farm.example", "feeder.example"}


def test_scores_solve_the_personalised_pagerank_equations(spark, low_limits):
    rng, num_hosts = random.Random(0), 40
    links = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(150)
    }
    seeds = [("1", ALLOW), ("2", ALLOW), ("0", BLOCK)]
    scores_df = propagate_trust(
        spark.createDataFrame(
            [(str(a), str(b)) for a, b in links], "site string, linked string"
        ),
        spark.createDataFrame(seeds, "site string, verdict string"),
        PropagationConfig(damping=0.3),
    )
    actual = {int(row.site): (row.trust, row.distrust) for row in scores_df.collect()}
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    for score_index, (graph, seed_hosts) in enumerate(
        [(adjacency, [1, 2]), (adjacency.T, [0])]
    ):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.3 * transition_matrix.T,
            0.7 * np.isin(range(num_hosts), seed_hosts),
        )
        assert [
            actual.get(host, (0, 0))[score_index] for host in range(num_hosts)
        ] == pytest.approx(expected, abs=2e-4)


def test_handles_empty_input(spark):
    assert filter_urls(make_pages_df(spark, []), []).collect() == []
