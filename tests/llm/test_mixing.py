"""Tests that mixtures match their target marginals: exactly in expectation, closely when sampled."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm.mixing import mix_to_targets, with_tokens_and_topic
from reviewlens.llm.queries import sample_balanced_mixture
from reviewlens.llm.raking import PowerScaledTarget, rake
from reviewlens.session import BROADCAST_BYTES
from tests.llm.corpora import make_documents_df, edge_case_rows, split_words

TARGETS = {
    "source": {"web": 0.4, "books": 0.3, "news": 0.3},
    "lang": {"en": 5, "de": 3, None: 2},
    "topic": PowerScaledTarget(0),
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a corpus where one source has most of the tokens and language depends on source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' ELSE 'news' END AS source",
        "if(id % 7 < if(source = 'web', 5, 2), 'en', if(id % 7 < 6, 'de', NULL)) AS lang",
        "least(id % 11, 6) DIV 3 AS topic",
        "10 + id % 13 * 9 AS n_tokens",
    )


def token_proportions(mixed_pdf, group_col, weight_col):
    tokens = (
        (mixed_pdf.n_tokens * mixed_pdf[weight_col])
        .groupby(mixed_pdf[group_col].fillna("none"))
        .sum()
    )
    return (tokens / tokens.sum()).to_dict()


def test_mixture_matches_all_target_marginals(skewed):
    mixed_pdf = mix_to_targets(skewed, TARGETS, share=0.3).toPandas()
    assert np.average(
        mixed_pdf.probability, weights=mixed_pdf.n_tokens
    ) == pytest.approx(0.3)
    expected = TARGETS | {
        "lang": {"en": 0.5, "de": 0.3, "none": 0.2},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for column, target in expected.items():
        assert token_proportions(mixed_pdf, column, "probability") == pytest.approx(
            target, abs=1e-6
        )
        assert token_proportions(mixed_pdf, column, "selected") == pytest.approx(
            target, abs=0.02
        )


def test_sample_depends_on_seed_but_not_partitioning(skewed):
    def sample_doc_ids(documents_df, seed):
        return set(
            mix_to_targets(documents_df, TARGETS, seed=seed)
            .where("selected")
            .toPandas()
            .doc_id
        )

    assert (
        sample_doc_ids(skewed.repartition(7), 0)
        == sample_doc_ids(skewed, 0)
        != sample_doc_ids(skewed, 1)
    )


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(skewed):
    mixed_pdf = mix_to_targets(
        skewed, {"source": {"books": 9, "web": 1}}, share=0.5
    ).toPandas()
    rates = mixed_pdf.groupby("source").probability.mean().to_dict()
    assert rates == pytest.approx({"books": 1, "web": 0.5, "news": 0}, abs=1e-3)


@pytest.mark.parametrize(
    ("targets", "share"),
    [
        ({"lang": TARGETS["lang"], "topic": PowerScaledTarget(0.5)}, 0.3),
        ({"source": {"books": 9, "web": 1}}, 0.5),
        ({"source": {"books": 1}}, 0.9),
        ({"lang": {None: 1}}, 0.1),
    ],
    ids=["two_margins", "scarce_source", "nothing_left", "only_null"],
)
def test_sampling_rates_are_unchanged_above_broadcast_threshold(
    skewed, configure, targets, share
):
    def compute_rates():
        return (
            mix_to_targets(skewed, targets, share)
            .toPandas()
            .sort_values("doc_id")
            .probability
        )

    broadcast_rates = compute_rates()
    configure({BROADCAST_BYTES: "500"})
    np.testing.assert_allclose(compute_rates(), broadcast_rates, rtol=1e-9)


@pytest.mark.parametrize(
    "target", [{"web": -1}, {"web": np.nan}, PowerScaledTarget(np.inf)]
)
def test_rejects_negative_or_non_finite_weights(skewed, target):
    with pytest.raises(ValueError, match="finite and not negative"):
        mix_to_targets(skewed, {"source": target})


def test_raking_preserves_odds_ratio():
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    margins = [(rows, np.array([10.0, 10.0])), (columns, np.array([8.0, 12.0]))]
    rates = rake(np.array([80.0, 20.0, 30.0, 40.0]), margins)
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


def test_balances_sources_in_sample_documents(spark, sample_folder):
    mixed_pdf = sample_balanced_mixture(spark, sample_folder).toPandas()
    assert np.allclose(
        list(token_proportions(mixed_pdf, "source", "probability").values()),
        1 / 20,
        atol=1e-4,
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = edge_case_rows() + [(20, "Violin, violin and piano"), (21, "an old VIOLIN")]
    null_columns = dict.fromkeys(["source", "lang"], F.lit(None).cast("string"))
    enriched_df = with_tokens_and_topic(
        make_documents_df(spark, rows).withColumns(null_columns)
    )
    actual = mix_to_targets(enriched_df).collect()
    topics = {row.doc_id: row.topic for row in actual}
    assert (
        len(actual) == len(rows)
        and topics[1] is None
        and topics[20] == topics[21] is not None
    )
    assert all(
        row.n_tokens == len(split_words(row.text)) and 0 <= row.probability <= 1
        for row in actual
    )
    assert len({row.selected for row in actual if row.doc_id == 5}) == 1
    assert mix_to_targets(enriched_df.limit(0)).collect() == []
