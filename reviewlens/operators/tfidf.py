"""TF-IDF keyword model: term statistics, vocabulary, postings and cosine similarity.

A *documents* DataFrame has a `tokens` array column. Its other columns must uniquely identify the
document and are passed through to the output.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.batches import (
    get_list_lengths,
    map_lists,
    get_parent_indices,
    to_lists,
)
from reviewlens.functions.string_index import StringIndex
from reviewlens.functions.vectors import SPARSE_VECTOR, norm
from reviewlens.operators.joins import TableSize, lookup, measure_size
from reviewlens.operators.ordering import top_per_group
from reviewlens.sources import files
from reviewlens.workspace import materialize

VOCABULARY_SIZE = 5000

_STATISTICS_SCHEMA = "term string, occurrences bigint, df bigint"


def term_statistics(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each term's `occurrences` and document frequency (`df`) in a single shuffle.

    A null sentinel term is counted once per document, so its `df` is the document count. This
    makes the statistics additive across corpora; see `add_statistics`.
    """
    if not by:
        return add_statistics(
            documents.select("tokens").mapInArrow(_count_terms, _STATISTICS_SCHEMA)
        )
    distinct_terms = F.array_append(
        F.array_distinct("tokens"), F.lit(None).cast("string")
    )
    exploded = documents.select(
        *by,
        F.array_size("tokens").alias("n_tokens"),
        F.posexplode(F.concat("tokens", distinct_terms)).alias("place", "term"),
    )
    is_occurrence = F.col("place") < F.col("n_tokens")
    return exploded.groupBy(*by, "term").agg(
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("df"),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch so that Spark sums one row per term instead of two per token."""
    for batch in batches:
        documents = batch["tokens"].drop_null()
        if not len(documents):
            continue
        encoded = documents.flatten().dictionary_encode("encode")
        terms = pa.concat_arrays(
            [encoded.dictionary, pa.nulls(1, encoded.dictionary.type)]
        )
        term_ids = encoded.indices.to_numpy()
        pairs = np.sort(
            get_parent_indices(get_list_lengths(documents)) * len(terms) + term_ids
        )
        doc_freq = np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] % len(terms), minlength=len(terms)
        )
        doc_freq[-1] = len(documents)
        occurrences = np.bincount(term_ids, minlength=len(terms))
        yield pa.record_batch(
            {"term": terms, "occurrences": occurrences, "df": doc_freq}
        )


def add_statistics(parts: DataFrame) -> DataFrame:
    """Sum the unioned statistics of several corpora by term."""
    return parts.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("df").alias("df")
    )


def inverse_document_frequency(n_documents: Column) -> Column:
    """Return the smoothed IDF from the `df` column; 0 for a term that is in every document."""
    return F.log((n_documents + 1) / (F.col("df") + 1))


def without_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose `term` matches a `word` in `stop_words`."""
    return lookup(
        terms, stop_words.select(F.col("word").alias("term")), "term", "left_anti"
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """Count occurrences per document and term. Empty documents get one row with a null `term`."""
    exploded = documents.select(
        *_non_token_columns(documents), F.explode_outer("tokens").alias("term")
    )
    return exploded.groupBy(*exploded.columns).agg(F.count("*").alias("term_count"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms of a corpus, or of each corpus when grouped by the `by` columns.

    `terms` has `term`, `term_index`, `occurrences`, `df`, `idf` and `n_documents`. Vectors have
    one dimension per term, unless terms share indices and an explicit `width` is given.
    """

    terms: DataFrame
    by: tuple[str, ...] = ()
    width: int | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        stop_words: DataFrame,
        size: int = VOCABULARY_SIZE,
        by: Sequence[str] = (),
    ) -> "Vocabulary":
        """Fit a vocabulary of the `size` most frequent terms, breaking ties in code-point order."""
        return cls.from_statistics(term_statistics(documents, by), stop_words, size, by)

    @classmethod
    def from_statistics(
        cls,
        statistics: DataFrame,
        stop_words: DataFrame,
        size: int = VOCABULARY_SIZE,
        by: Sequence[str] = (),
    ) -> "Vocabulary":
        """Fit a vocabulary from precomputed `term_statistics`, without reading the documents."""
        is_term = F.col("term").isNotNull()
        order_by = [is_term, F.desc("occurrences"), "term"]
        # An anti join would be pushed below the aggregation and evaluated once per token.
        joined = statistics.join(stop_words, F.col("term") == F.col("word"), "left")
        candidates = joined.where(F.col("word").isNull())
        # The null sentinel term sorts first and has the maximum `df`, which is the document count.
        top_terms = top_per_group(candidates, by, order_by, size + 1)
        terms = (
            top_terms.withColumn(
                "n_documents", F.max("df").over(Window.partitionBy(*by))
            )
            .where(is_term)
            .select(
                *by,
                "term",
                (F.col("rank") - 2).alias("term_index"),
                "occurrences",
                "df",
                inverse_document_frequency(F.col("n_documents")).alias("idf"),
                "n_documents",
            )
        )
        return cls(materialize(terms), tuple(by))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a vocabulary written by `save`."""
        terms = spark.read.parquet(path)
        return cls(terms, tuple(terms.columns[: terms.columns.index("term")]))

    def save(self, path: str) -> None:
        """Write the terms, their weights and the corpus size to a new folder."""
        files.publish_table(self.terms, path)

    @cached_property
    def size(self) -> TableSize:
        return measure_size(self.terms)

    def weigh(self, counts: DataFrame, how: str = "inner") -> DataFrame:
        """Add each `term_count`'s TF-IDF `weight`, plus `term` or `term_index` if missing.

        Out-of-vocabulary terms are dropped, or get nulls if `how` is "left". If `counts` lacks
        the `by` columns, each row is weighted once per corpus.
        """
        weights = self.terms.select(*self.by, "term", "term_index", "idf")
        join_keys = [name for name in weights.columns if name in counts.columns]
        joined = lookup(counts, weights, join_keys, how, self.size)
        return joined.withColumn("weight", F.col("term_count") * F.col("idf")).drop(
            "idf"
        )

    def vectorize(self, documents: DataFrame, with_counts: bool = False) -> DataFrame:
        """Replace `tokens` with a sparse TF-IDF `vector` and, optionally, the term `counts`.

        Broadcasting the vocabulary avoids shuffling the documents. If it is too large, this falls
        back to a join and an aggregation by document.
        """
        if not self.size.fits_broadcast(documents.sparkSession):
            weighted = self.weigh(term_counts(documents), "left")
            vectors = self.gather_vectors(weighted, _non_token_columns(documents))
            return vectors if with_counts else vectors.drop("counts")
        broadcast_terms = self._shared
        width = self.width or self.size.rows
        return map_lists(
            documents.withColumn("_corpus", self._corpus) if self.by else documents,
            ["tokens", "_corpus"],
            f"vector {SPARSE_VECTOR}"
            + (", counts array<bigint>" if with_counts else ""),
            lambda: partial(_compute_tfidf_vectors, *broadcast_terms.value, width),
        )

    def postings(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and term, with its `weight` and the document's `norm`."""
        return self.unpack_vectors(self.vectorize(documents, with_counts=True))

    def unpack_vectors(self, vectors: DataFrame) -> DataFrame:
        """Explode precomputed `vector` and `counts` columns into `postings` rows."""
        id_columns = vectors.drop("vector", "counts").columns
        entries = F.inline(F.arrays_zip("vector.indices", "counts"))
        with_norm = vectors.withColumn("norm", norm(F.col("vector.values")))
        counts = with_norm.select(
            *id_columns, "norm", entries.alias("term_index", "term_count")
        )
        return self.weigh(counts)

    def gather_vectors(
        self, weighted: DataFrame, id_columns: Sequence[str]
    ) -> DataFrame:
        """Aggregate each document's rows (at most one per term) into `vector` and `counts`."""
        entry = F.when(
            F.col("weight").isNotNull(), F.struct("term_index", "term_count", "weight")
        )
        entries = F.sort_array(F.collect_list(entry))
        vector = F.struct(
            F.lit(self.width or self.size.rows).alias("width"),
            entries["term_index"].alias("indices"),
            entries["weight"].alias("values"),
        )
        counts = entries["term_count"].alias("counts")
        return weighted.groupBy(*id_columns).agg(vector.alias("vector"), counts)

    @property
    def _corpus(self) -> Column:
        return F.to_json(F.struct(*self.by)) if self.by else F.lit("")

    @cached_property
    def _shared(self) -> Broadcast:
        terms = self.terms.select(
            F.concat(self._corpus, "term").alias("key"), "term_index", "idf"
        )
        table = terms.toArrow().combine_chunks()
        index = StringIndex(table["key"].combine_chunks())
        return terms.sparkSession.sparkContext.broadcast(
            (index, table.drop_columns("key"))
        )


def shared_terms(
    documents: DataFrame, questions: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each weighted `term` a question shares with a document, with its cosine contribution.

    Postings are joined on the term, so documents with no query term produce no rows. A document
    that already has a question key is matched against that question only.
    """
    question_keys = [*_non_token_columns(questions), *vocabulary.by]
    weight = F.col("weight")
    question_norm = F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy(*question_keys))
    )
    query_terms = materialize(
        vocabulary.weigh(term_counts(questions))
        .where(weight > 0)
        .select(
            *question_keys, "term_index", (weight / question_norm).alias("asked_weight")
        )
    )
    postings = vocabulary.postings(documents)
    pairs = lookup(
        postings,
        query_terms,
        [name for name in query_terms.columns if name in postings.columns],
    )
    return pairs.withColumn(
        "contribution", weight / F.col("norm") * F.col("asked_weight")
    )


def match_scores(
    documents: DataFrame, questions: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the cosine `score` and `shared_terms` count of question-document pairs that match."""
    return (
        shared_terms(documents, questions, vocabulary)
        .groupBy(*_non_token_columns(documents), *_non_token_columns(questions))
        .agg(
            F.count("*").cast("int").alias("shared_terms"),
            F.sum("contribution").alias("score"),
        )
    )


def compare_vocabularies(old: Vocabulary, new: Vocabulary) -> DataFrame:
    """Return every term in either vocabulary with its `status`: 'stayed', 'entered' or 'left'."""
    old_terms = old.terms.select("term", F.col("idf").alias("old_idf"))
    new_terms = new.terms.select("term", F.col("idf").alias("new_idf"))
    status = (
        F.when(F.col("old_idf").isNull(), "entered")
        .when(F.col("new_idf").isNull(), "left")
        .otherwise("stayed")
    )
    return old_terms.join(new_terms, "term", "full").withColumn("status", status)


def _non_token_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "tokens"]


def _compute_tfidf_vectors(
    index: StringIndex, terms: pa.Table, width: int, documents: pa.RecordBatch
) -> dict[str, pa.Array]:
    keys = documents["tokens"].flatten()
    doc_indices = get_parent_indices(get_list_lengths(documents["tokens"]))
    if "_corpus" in documents.column_names:
        keys = pc.binary_join_element_wise(
            documents["_corpus"].take(doc_indices), keys, ""
        )
    positions = index.places(keys)
    pairs, counts = np.unique(
        (doc_indices * len(terms) + positions)[positions >= 0], return_counts=True
    )
    doc_indices, positions = np.divmod(pairs, len(terms))
    lengths = np.bincount(doc_indices, minlength=len(documents))
    vector_fields = {
        "width": np.full(len(documents), width, np.int32),
        "indices": to_lists(terms["term_index"].to_numpy()[positions], lengths),
        "values": to_lists(counts * terms["idf"].to_numpy()[positions], lengths),
    }
    vectors = pa.record_batch(vector_fields).to_struct_array()
    return {"vector": vectors, "counts": to_lists(counts, lengths)}
