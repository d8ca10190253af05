"""Persistent tables that are updated incrementally, without reprocessing earlier data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import merging
from reviewlens.operators.corpus import has_ids, prepare_corpus, tokenize
from reviewlens.operators.dictionaries import IdDictionaries
from reviewlens.operators.joins import lookup
from reviewlens.operators.tfidf import (
    Vocabulary,
    add_statistics,
    compare_vocabularies,
    term_statistics,
)
from reviewlens.sources import dumps
from reviewlens.sources.increments import IncrementalTable
from reviewlens.workspace import materialize

_FIRST = "first"
# Identifies a group of 64 consecutive lines that share one bitmask.
_LINE_RUN_KEY = ("file_name", "run")


class ReviewStore:
    """Stores the latest review for each reviewer and product."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = IncrementalTable(
            spark, path, merging.latest_reviews, merging.PAIR_KEY
        )

    def create(self, reviews: DataFrame) -> None:
        """Write the initial load of reviews. No-op if the store is already initialized."""
        self._table.add(merging.existing_versions(reviews), _FIRST)

    def upsert(self, lines: DataFrame) -> None:
        """Upsert reviews from numbered dump lines. Replaying lines leaves the reviews unchanged."""
        parsed = dumps.type_lines(lines)
        # Prune columns first: a checkpoint computes every column, even those never read later.
        parsed = parsed.select(
            "file_name", "line_no", "line", "is_record", *merging.REVIEW_COLUMNS
        )
        parsed = materialize(
            parsed.withColumn("line", F.when(~has_ids(), F.col("line")))
        )
        reason = (
            F.when(F.col("is_record"), "no_id").otherwise("bad_line").alias("reason")
        )
        rejected = parsed.where(~has_ids()).select(
            "file_name", "line_no", "line", reason
        )
        self._table.add(merging.incoming_versions(parsed), quarantine=rejected)

    def read(self) -> DataFrame:
        """Return the current reviews, each with its merge `outcome`."""
        return merging.with_merge_outcome(self._table.read())

    def quarantine(self) -> DataFrame:
        """Return the input lines that were malformed or missing IDs, each with its `reason`."""
        return self._table.read_notes("quarantine").distinct()


class TermStatisticsStore:
    """Stores counts for *all* terms in a growing corpus, as any may enter the vocabulary later."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = IncrementalTable(spark, path, add_statistics)

    def create(self, reviews: DataFrame) -> None:
        """Count the terms in the initial reviews. No-op if the store is already initialized."""
        empty_df = reviews.sparkSession.range(0).selectExpr(
            "'' AS file_name", "id AS run", "id AS counted"
        )
        self._table.add(_count_terms(reviews), _FIRST, counted_lines=empty_df)

    def refresh(self, lines: DataFrame, stop_words: DataFrame) -> DataFrame:
        """Add term counts from unprocessed numbered dump `lines` and return the vocabulary changes.

        Each term in the old or new vocabulary has its `status`, `old_idf`, `new_idf` and current
        `occurrences`. Processed lines are tracked in a bitmask, so a file may arrive in parts.
        """
        old_vocabulary = Vocabulary.from_statistics(self._table.read(), stop_words)
        new_lines = self._uncounted(lines)
        bitmasks = new_lines.groupBy(*_LINE_RUN_KEY).agg(
            F.bit_or("bit").alias("counted")
        )
        self._table.add(_count_terms(dumps.records(new_lines)), counted_lines=bitmasks)
        changes = compare_vocabularies(old_vocabulary, self.vocabulary(stop_words))
        return self._table.read().drop("df").join(changes, "term")

    def vocabulary(self, stop_words: DataFrame) -> Vocabulary:
        """Return the current vocabulary, equivalent to a full refit on all processed data."""
        return Vocabulary.from_statistics(self._table.read(), stop_words)

    def _uncounted(self, lines: DataFrame) -> DataFrame:
        grouped = self._table.read_notes("counted_lines").groupBy(*_LINE_RUN_KEY)
        bitmasks = materialize(grouped.agg(F.bit_or("counted").alias("counted")))
        keyed_lines = lines.selectExpr(
            "*", "line_no >> 6 AS run", "1L << int(line_no & 63) AS bit"
        )
        return lookup(keyed_lines, bitmasks, _LINE_RUN_KEY, "left").where(
            "(bit & nvl(counted, 0)) = 0"
        )


def _count_terms(reviews: DataFrame) -> DataFrame:
    return term_statistics(tokenize(prepare_corpus(reviews).select("text")))


class DictionaryStore:
    """Stores append-only ID dictionaries, so assigned indices remain stable."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = IncrementalTable(spark, path, merge=lambda entries: entries)

    def create(self, ratings: DataFrame) -> None:
        """Index the IDs in the initial ratings. No-op if the store is already initialized."""
        if not self._table.has(_FIRST):
            entries = IdDictionaries.fit(ratings).entries
            self._table.add(entries.withColumn("is_new", F.lit(False)), _FIRST)

    def extend(self, ratings: DataFrame) -> None:
        """Append the IDs in `ratings` that have no index yet."""
        new_entries = self.read().additions(ratings)
        if not new_entries.isEmpty():
            self._table.add(new_entries.withColumn("is_new", F.lit(True)))

    def read(self) -> IdDictionaries:
        """Return the current dictionaries. `is_new` marks the entries added after `create`."""
        return IdDictionaries(self._table.read())
