"""URL filtering based on allow/block rules and link-based host reputation.

Trust propagates from trusted seeds along links, as a personalised PageRank (Gyöngyi et al.,
TrustRank, 2004). Distrust propagates from blocked seeds along reversed links (Krishnan and Raj,
Anti-Trust Rank, 2006). Both are computed in the same joins, using only DataFrame operations.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.link_graph import LinkGraph
from reviewlens.llm.rows import broadcast_if_small, unwrap_rows, wrap_rows
from reviewlens.operators.joins import lookup, measure_size
from reviewlens.workspace import bind_to_session, materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as gambling, adult, pharma spam, advertising or link-farm content.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    Each host propagates a `damping` fraction of its incoming score, for up to `steps` iterations.
    Propagation stops early once every update is below `tolerance`. All seeds have the same initial
    score, so scores stay comparable as the crawl grows. A host is blocked if its distrust exceeds
    its trust by more than `margin`.
    """

    damping: float = 0.85
    steps: int = 30
    tolerance: float = 1e-4
    margin: float = 0.01


DEFAULT_PROPAGATION = PropagationConfig()


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    config: PropagationConfig = DEFAULT_PROPAGATION,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust`, based on `url` and `html`.

    The longest matching rule applies, with ties broken by rule order. If none matches, host
    reputation determines the verdict, and unknown hosts are allowed. Hosts are seeded by a
    site-wide rule or, failing that, by one of `blocked_words` in their name. Additional
    (`host`, `verdict`) rows can be passed in `seeds`, which is preferred for long lists.

    A URL that is null or lacks `://` gets an empty host and path and is allowed. Null HTML has no
    links. Duplicate rows get the same verdict, since links are deduplicated per host pair. Pages
    are never truncated, empty input gives empty output, and same-named columns are overwritten.
    """
    links = materialize_to_parquet(extract_host_links(pages))
    sites = links.select(F.explode(F.array("site", "linked")).alias("site")).where(
        "site <> ''"
    )
    seed_sites = sites.withColumn(
        "verdict", _seed_verdict(F.col("site"), rules, blocked_words)
    )
    if seeds is not None:
        seed_sites = seed_sites.union(
            seeds.select(_normalize_host(F.col("host")), "verdict").where("host <> ''")
        )
    scores = propagate_trust(links.dropna(), seed_sites.dropna().distinct(), config)

    df = wrap_rows(
        pages,
        host=_extract_host(),
        path=_extract_url_part(2),
        site=_normalize_host(_extract_host()),
    )
    df = df.withColumn("fit", _match_longest_rule(F.col("host"), F.col("path"), rules))
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    reputation_verdict = F.when(distrust - trust > config.margin, BLOCK).otherwise(
        ALLOW
    )
    return unwrap_rows(
        df.join(broadcast_if_small(scores), "site", "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("fit.rule"),
        verdict=F.coalesce("fit.verdict", reputation_verdict),
        trust=trust,
        distrust=distrust,
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct (`site`, `linked`) pairs; `linked` is null for self-links or no links."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST)))
    links = pages.select(
        _normalize_host(_extract_host()).alias("site"),
        F.explode_outer(targets).alias("linked"),
    )
    target_host = _normalize_host(F.col("linked"))
    external_host = F.when(
        (target_host != F.col("site")) & (target_host != ""), target_host
    )
    return links.where("site <> ''").withColumn("linked", external_host).distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = DEFAULT_PROPAGATION
) -> DataFrame:
    """Compute `trust` and `distrust` for each `site` reachable from the (`site`, `verdict`) seeds.

    Scores are summed as a series: each iteration propagates only the previous iteration's deltas.
    Dangling nodes do not redistribute their score. Partial aggregation runs before each shuffle,
    so even a host with a very high in-degree costs only one row per task.
    """
    sites = links.select(F.explode(F.array("site", "linked"))).union(
        seeds.select("site")
    )
    site_ids = materialize_to_parquet(
        sites.toDF("site").distinct().withColumn("id", F.monotonically_increasing_id())
    )
    size = measure_size(site_ids)
    edges = lookup(links, site_ids, "site", size=size).drop("site")
    edges = lookup(edges, site_ids.toDF("linked", "other"), "linked", size=size).drop(
        "linked"
    )
    # Each site has two nodes: an even id for trust, and an odd id with reversed edges for distrust.
    edge_expr = "stack(2, 2 * id, 2 * other, 2 * other + 1, 2 * id + 1) AS (node, next)"
    graph = LinkGraph.of(materialize_to_parquet(edges).selectExpr(edge_expr))

    node = 2 * F.col("id") + (F.col("verdict") == BLOCK).cast("int")
    seed_sites = seeds.where(F.col("verdict").isin(ALLOW, BLOCK)).join(site_ids, "site")
    initial_score = F.lit(1.0 - config.damping)
    deltas = [
        graph.place(
            seed_sites.select(node.alias("node"), initial_score.alias("amount"))
        )
    ]
    for _ in range(config.steps):
        if deltas[-1].where(F.col("amount") >= config.tolerance).isEmpty():
            break
        deltas.append(graph.move(deltas[-1], config.damping))

    contributions = bind_to_session(reduce(DataFrame.union, deltas), links.sparkSession)
    scores = contributions.groupBy(F.expr("node DIV 2 AS id")).agg(
        F.expr("round(sum(if(node % 2 = 0, amount, 0)), 9) AS trust"),
        F.expr("round(sum(if(node % 2 = 1, amount, 0)), 9) AS distrust"),
    )
    return materialize_to_parquet(site_ids.join(scores, "id").drop("id"))


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)


def _extract_host() -> Column:
    return F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _normalize_host(host: Column) -> Column:
    """Normalize a host for the link graph: lowercase, with no user info, port or trailing dot."""
    return F.regexp_replace(F.lower(host), r"^.*@|\.?(:\d*)?$", "")


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `rule` name and `verdict` of the longest matching rule, or null."""
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _seed_verdict(
    site: Column, rules: Sequence[UrlRule], blocked_words: Sequence[str]
) -> Column:
    pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    keyword_verdict = F.when(site.rlike(f"(?<![a-z])(?:{pattern})(?![a-z])"), BLOCK)
    return F.coalesce(
        _match_longest_rule(site, F.lit("/"), rules).verdict, keyword_verdict
    )
