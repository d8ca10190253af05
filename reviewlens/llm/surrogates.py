"""Pseudonymization of personal data with keyed surrogates, using only DataFrame operations.

Mentions are deduplicated into entities, each entity is assigned a unique surrogate, and the
replacements are joined back to the affected texts. Other texts are left unchanged.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.personal_data import (
    is_female_title,
    canonicalize,
    extract_given_names,
    build_mention_pattern,
    extract_names,
    parse_mention,
)
from reviewlens.llm.rows import broadcast_if_small, unwrap_rows, wrap_rows
from reviewlens.llm.surrogate_values import generate_surrogate, apply_original_format
from reviewlens.operators.ordering import first_per_group
from reviewlens.workspace import materialize_to_parquet

_ENTITY_KEY = ["kind", "value"]
_SURROGATE_COLUMNS = ["kind", "surrogate"]
# Candidates per entity when retrying after a collision. The first round generates only one.
_CANDIDATES_PER_ROUND = 8
_FORMAT_PRESERVING_ROUNDS = 4
_MAX_ROUNDS = 16


def replace_personal_data(documents: DataFrame, secret: str) -> DataFrame:
    """Replace every mention in `text` with a surrogate and add the count as `n_mentions`.

    See `personal_data` for the detection rules. If a name appears in full or with a title, its
    standalone occurrences in that text are also replaced. Entities map one-to-one to surrogates
    across the corpus, regardless of formatting. Surrogates never match a value detected in the
    corpus, except that given names replace each other within the gender of their list or title.

    The result depends only on `secret` and the set of entities, so duplicate rows stay identical.
    Null text stays null with no mentions. Long texts are not truncated, empty input gives empty
    output, and an existing `n_mentions` column is overwritten. A key derived from the secret is
    visible in Spark's query plans.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    mention_parts = materialize_to_parquet(_parts(documents))
    is_female = F.max(is_female_title(F.col("cue"))).alias("is_female")
    entities = materialize_to_parquet(
        mention_parts.where("value <> ''").groupBy(*_ENTITY_KEY).agg(is_female)
    )
    surrogates = assign_surrogates(entities, secret)
    edits = materialize_to_parquet(
        _collect_replacements(mention_parts.join(surrogates, _ENTITY_KEY, "left"))
    )

    wrapped = wrap_rows(documents, digest=_text_digest()).join(
        broadcast_if_small(edits), "digest", "left"
    )
    text = F.col("row.text")
    replacements = F.col("replacements")
    segments = F.split(text, build_mention_pattern(F.col("names")))
    interleaved = F.zip_with(
        segments,
        replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return unwrap_rows(
        wrapped,
        text=F.when(replacements.isNull(), text).otherwise(
            F.concat_ws("", interleaved)
        ),
        n_mentions=F.coalesce("n_mentions", F.lit(0)),
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct pair of `kind` and canonical `value`.

    Each round generates candidates for the unassigned entities. Candidates already in use are
    rejected, and collisions between entities are resolved by attempt, then value. An optional
    `is_female` column supplies the gender of unlisted given names.
    """
    if "is_female" not in entities.columns:
        entities = entities.withColumn("is_female", F.lit(None).cast("boolean"))
    derived_key = hashlib.sha256(secret.encode()).hexdigest()
    originals = (
        entities.where("kind <> 'given_name'")
        .select(*_ENTITY_KEY)
        .toDF(*_SURROGATE_COLUMNS)
    )
    assigned = entities.select(*_ENTITY_KEY, F.col("value").alias("surrogate")).limit(0)
    pending = entities
    for round_idx in range(_MAX_ROUNDS):
        reserved = originals.union(assigned.select(*_SURROGATE_COLUMNS))
        available = _generate_candidates(pending, derived_key, round_idx).join(
            reserved, _SURROGATE_COLUMNS, "left_anti"
        )
        accepted = first_per_group(available, _SURROGATE_COLUMNS, ["attempt", "value"])
        if round_idx:
            accepted = first_per_group(accepted, _ENTITY_KEY, ["attempt"])
        accepted = materialize_to_parquet(accepted.drop("attempt"))
        assigned = assigned.unionByName(accepted)
        if accepted.count() == pending.count():
            return assigned
        pending = materialize_to_parquet(
            pending.join(accepted, _ENTITY_KEY, "left_anti")
        )
    raise RuntimeError(f"no free surrogate is left for {pending.count()} entities")


def _generate_candidates(
    entities: DataFrame, derived_key: str, round_idx: int
) -> DataFrame:
    def derive_seed(attempt: Column) -> Column:
        return F.sha2(
            F.concat_ws(
                " ", *_ENTITY_KEY, F.lit(round_idx), attempt, F.lit(derived_key)
            ),
            256,
        )

    seeds = F.transform(
        F.sequence(F.lit(1), F.lit(_CANDIDATES_PER_ROUND if round_idx else 1)),
        derive_seed,
    )
    extra_length = max(0, round_idx - _FORMAT_PRESERVING_ROUNDS + 1)
    kind, value, is_female = map(F.col, (*_ENTITY_KEY, "is_female"))
    candidates = F.transform(
        seeds,
        lambda seed: generate_surrogate(kind, value, is_female, seed, extra_length),
    )
    return entities.select(
        *_ENTITY_KEY, F.posexplode(candidates).alias("attempt", "surrogate")
    )


def _text_digest() -> Column:
    """Hash `text` into a join key, so duplicate texts share edits and ids need not be unique."""
    return F.unhex(F.sha2("text", 256))


def _evaluate_once(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return F.explode(F.array(expr))


def _parts(documents: DataFrame) -> DataFrame:
    """Return one row per mention part. `names` is populated only for a text's first mention."""
    matches = F.regexp_extract_all("text", build_mention_pattern(), 0)
    matches_with_bare_names = F.regexp_extract_all(
        "text", build_mention_pattern(F.col("names")), 0
    )
    mentions = F.when(F.size("names") > 0, matches_with_bare_names).otherwise(
        F.col("matches")
    )
    mention_parts = F.posexplode(parse_mention(F.col("mention"), F.col("given"))).alias(
        "half", "part"
    )
    return (
        documents.select("text", _evaluate_once(matches).alias("matches"))
        .where(F.size("matches") > 0)
        .withColumn("names", _evaluate_once(extract_names(F.col("matches"))))
        .withColumn("given", _evaluate_once(extract_given_names(F.col("matches"))))
        .withColumn("digest", _evaluate_once(_text_digest()))
        .select(
            "digest", "names", "given", F.posexplode(mentions).alias("place", "mention")
        )
        .withColumn("names", F.when(F.col("place") == 0, F.col("names")))
        .select("digest", "names", "place", mention_parts)
        .select("digest", "names", "place", "half", "part.*")
        .withColumn("value", canonicalize(F.col("kind"), F.col("written")))
        .distinct()
    )


def _collect_replacements(mention_parts: DataFrame) -> DataFrame:
    """Aggregate `names`, `n_mentions` and the ordered `replacements` by text `digest`."""

    def collect_sorted(order_col: str, value: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.struct(order_col, value.alias("value")))
        ).getField("value")

    formatted_surrogate = apply_original_format(
        *map(F.col, ("kind", "written", "value", "surrogate"))
    )
    names = F.first("names", ignorenulls=True).alias("names")
    mention = F.concat_ws(
        "", collect_sorted("half", F.concat_ws("", "cue", formatted_surrogate))
    )
    replacements = collect_sorted("place", F.col("mention"))
    return (
        mention_parts.repartition("digest")
        .groupBy("digest", "place")
        .agg(
            names, mention.alias("mention"), (F.count("surrogate") > 0).alias("changed")
        )
        .groupBy("digest")
        .agg(
            names,
            F.count_if("changed").alias("n_mentions"),
            replacements.alias("replacements"),
        )
    )
