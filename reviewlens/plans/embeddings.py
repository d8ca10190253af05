"""Queries for word embeddings, sentence segmentation and sentence embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.sentences import RULE_BASED_BOUNDARY
from reviewlens.operators import sentences
from reviewlens.operators.corpus import prepare_corpus, tokenize
from reviewlens.operators.encoders import SentenceEncoder
from reviewlens.operators.ranking import cosine_distances
from reviewlens.operators.search import question_texts
from reviewlens.operators.word2vec import learn_word_vectors
from reviewlens.operators.word_vectors import WordVectors
from reviewlens.plans.inputs import load_default_encoder
from reviewlens.sources.tables import TableReader
from reviewlens.workspace import materialize, scratch_path


def word2vec_fit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train Word2Vec on the reviews and save a vector for every token."""
    vectors = _train_word_vectors(TableReader(spark, folder))
    vectors.save(output or scratch_path(spark, "word-vectors"))
    return vectors.table


def word2vec_similar_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten most similar words for each word in the questions."""
    tables = TableReader(spark, folder)
    questions = tokenize(question_texts(tables.read("questions")))
    words = questions.select(F.explode("tokens").alias("token"))
    neighbours = _train_word_vectors(tables).similar_words(words)
    return neighbours.select("token", "rank", "neighbour", "score")


def mean_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Average the pretrained word vectors per review, treating unknown words as zero vectors."""
    tables = TableReader(spark, folder)
    pretrained = WordVectors(tables.read("encoder_tokens"))
    return pretrained.embed(tokenize(_read_texts(tables)))


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Split each cleaned review into the sentences used by sentence search."""
    return sentences.split(_read_texts(TableReader(spark, folder)))


def detect_sentences_by_language_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Split each review's title and body into sentences using rule-based boundary detection.

    Handles abbreviations, initials, numbers, lists, quotations and ellipses. The rules need the
    short words that cleaning removes, so offsets refer to the raw field named by `part`.
    """
    reviews = prepare_corpus(
        TableReader(spark, folder).read_spread("reviews"), keep_partial=True
    )
    parts = reviews.unpivot("review_id", ["summary", "review_text"], "part", "text")
    return sentences.split(parts.dropna(subset="text"), RULE_BASED_BOUNDARY)


def embed_sentences(
    spark: SparkSession, folder: str, encoder: SentenceEncoder | None = None
) -> DataFrame:
    """Encode every review sentence, using the pretrained token table by default."""
    tables = TableReader(spark, folder)
    return sentences.encode_sentence_rows(
        _read_balanced_texts(tables), encoder or load_default_encoder(tables)
    )


def collect_sentence_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each review's sentence vectors into an array, in sentence order."""
    tables = TableReader(spark, folder)
    encoded = sentences.encode_sentence_lists(
        _read_balanced_texts(tables), load_default_encoder(tables)
    )
    return encoded.select(
        "review_id", F.array_size("vectors").alias("n_sentences"), "vectors"
    )


def cosine_first_sentence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cosine distance between the first sentences of every question-review pair."""
    tables = TableReader(spark, folder)
    encoder = load_default_encoder(tables)
    question_vectors = sentences.pool_sentence_vectors(
        question_texts(tables.read("questions")), encoder
    )
    return cosine_distances(
        question_vectors, sentences.pool_sentence_vectors(_read_texts(tables), encoder)
    )


def _read_texts(tables: TableReader) -> DataFrame:
    return prepare_corpus(tables.read_spread("reviews")).select("review_id", "text")


def _read_balanced_texts(tables: TableReader) -> DataFrame:
    return prepare_corpus(tables.read_balanced("reviews")).select("review_id", "text")


def _train_word_vectors(tables: TableReader) -> WordVectors:
    return learn_word_vectors(materialize(tokenize(_read_texts(tables))))
