"""Data quality and size profiling reports to review before conversion or training."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.strict_json import json_type, members
from reviewlens.operators.corpus import has_ids, has_text
from reviewlens.operators.ordering import top_per_group
from reviewlens.operators.tfidf import VOCABULARY_SIZE, without_stop_words

_STATES = ("no_text", "no_id", "no_rating", "usable")

_BATCHES_PER_MERGE = 50


def validate_dump_files(typed_lines: DataFrame) -> DataFrame:
    """Report each dump file's invalid line count, first invalid line and whether it is accepted."""
    is_invalid = ~F.col("is_record")
    return typed_lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_invalid).alias("bad_lines"),
        F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
        (F.count_if(is_invalid) == 0).alias("accepted"),
    )


def profile_fields(parsed: DataFrame) -> DataFrame:
    """Count records and files per top-level field and JSON type."""
    exploded_fields = F.explode(members(F.col("record"))).alias("field_name", "held")
    fields = parsed.select("file_name", exploded_fields)
    return fields.groupBy(
        "field_name", json_type(F.col("held")).alias("json_type")
    ).agg(
        F.count("*").alias("n_records"), F.count_distinct("file_name").alias("n_files")
    )


def audit(reviews: DataFrame) -> DataFrame:
    """Count, per category, the rows that cleaning drops and those that would bias training.

    Rows are pre-aggregated by reviewer and product so that the distinct counts shuffle only ids
    rather than full reviews.
    """
    state = (
        F.when(~has_text(), "no_text")
        .when(~has_ids(), "no_id")
        .when(F.col("overall").isNull(), "no_rating")
        .otherwise("usable")
    )
    pair_counts = reviews.groupBy(
        "category", state.alias("state"), "reviewer_id", "asin"
    ).agg(
        F.count("*").alias("n"),
        F.count_if(~F.col("overall").between(1, 5)).alias("off_scale"),
    )
    is_usable = F.col("state") == "usable"

    def sum_for_state(value: Column, state_name: str) -> Column:
        return F.sum(F.when(F.col("state") == state_name, value).otherwise(0))

    return pair_counts.groupBy("category").agg(
        F.sum("n").alias("n_reviews"),
        *(sum_for_state(F.col("n"), name).alias(name) for name in _STATES),
        sum_for_state(F.col("off_scale"), "usable").alias("off_scale"),
        F.count_distinct(F.when(is_usable, F.col("reviewer_id"))).alias("reviewers"),
        F.count_distinct(F.when(is_usable, F.col("asin"))).alias("products"),
        sum_for_state(F.col("n") - 1, "usable").alias("repeated_pairs"),
    )


def estimate_sizes(documents: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct reviewer, product and token counts per `scope` in one pass.

    There is one scope per category, plus 'all', which unions their HyperLogLog sketches.
    The standard error is about 1 / sqrt(2 ** precision).
    """
    token_rows = documents.select(
        "*", F.posexplode_outer("tokens").alias("place", "token")
    )
    is_first_row = F.coalesce("place", F.lit(0)) == 0
    values = {
        "reviewers": F.when(is_first_row, F.col("reviewer_id")),
        "products": F.when(is_first_row, F.col("asin")),
        "tokens": F.col("token"),
    }
    # The sketch skips empty strings, which are valid ids, so every value gets a prefix.
    sketches = token_rows.groupBy("category").agg(
        F.count_if(is_first_row).alias("n_reviews"),
        *(
            F.hll_sketch_agg(F.concat(F.lit("#"), v), precision).alias(n)
            for n, v in values.items()
        ),
    )
    scopes = F.array(F.concat(F.lit("category:"), "category"), F.lit("all"))
    global_scope = documents.sparkSession.range(1).select(F.lit("all").alias("scope"))
    return (
        sketches.withColumn("scope", F.explode(scopes))
        .unionByName(
            global_scope.withColumn("n_reviews", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("scope")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in values
            ),
        )
    )


def estimate_top_terms(
    documents: DataFrame,
    stop_words: DataFrame,
    k: int = VOCABULARY_SIZE,
    error: float = 1e-5,
) -> DataFrame:
    """Estimate the `k` most frequent terms and their `occurrences`.

    Each task keeps a fixed-size Misra-Gries summary instead of counting every distinct term, and
    only the summaries are aggregated. Estimates never exceed the true count and are accurate to
    within `error` times the total number of occurrences.
    """
    # A plain explode would add a filter on the array, which tokenizes each text twice more.
    terms = documents.select(F.explode_outer("tokens").alias("term")).dropna()
    summarize = partial(_summarize_frequent_terms, max(k, math.ceil(1 / error)))
    summaries = without_stop_words(terms, stop_words).mapInArrow(
        summarize, "term string, n long"
    )
    estimates = summaries.groupBy("term").agg(F.sum("n").alias("occurrences"))
    return top_per_group(estimates, [], [F.desc("occurrences"), "term"], k)


def _summarize_frequent_terms(
    tracked: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary of at most `tracked` terms.

    On overflow, the largest evicted count is subtracted from every retained count. Terms that
    reach 0 are kept while there is capacity, so uniform term frequencies still fill the summary.
    """
    summaries = []
    for chunk in iter(lambda: list(islice(batches, _BATCHES_PER_MERGE)), []):
        term_counts = pa.Table.from_batches(chunk)["term"].value_counts()
        combined = pa.concat_tables(
            [*summaries, pa.table(term_counts.flatten(), ["term", "n"])]
        )
        merged = combined.group_by("term", use_threads=False).aggregate([("n", "sum")])
        merged = merged.sort_by([("n_sum", "descending")])
        counts = merged["n_sum"].to_numpy()
        decrement = counts[tracked:].max(initial=0)
        summaries = [
            pa.table(
                {"term": merged["term"][:tracked], "n": counts[:tracked] - decrement}
            )
        ]
    for summary in summaries:
        yield from summary.to_batches()
