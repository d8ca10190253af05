"""Named queries that apply each corpus operator to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.html_extraction import extract_main_text
from reviewlens.llm.minmax_hashing import SimilarityConfig
from reviewlens.llm.mixing import mix_to_targets, with_tokens_and_topic
from reviewlens.llm.near_duplicates import group_near_duplicates
from reviewlens.llm.packing import split_into_chunks, assign_chunks_to_sequences
from reviewlens.llm.quality_classifier import QualityClassifier, is_held_out
from reviewlens.llm.quality_rules import apply_quality_rules
from reviewlens.llm.repeats import remove_repeats
from reviewlens.llm.surrogates import replace_personal_data
from reviewlens.llm.tables import CorpusTables
from reviewlens.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

SURROGATE_SECRET = "spark.reviewlens.surrogateSecret"

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to host reputation."""
    pages = CorpusTables(spark, data_dir).read("pages").select("page_id", "url", "html")
    return filter_urls(pages, URL_RULES).drop("url", "html")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(CorpusTables(spark, data_dir).read_spread("pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def sample_balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a source-balanced mix."""
    documents = CorpusTables(spark, data_dir).read_spread("documents")
    annotated = with_tokens_and_topic(
        documents.select("doc_id", "text", "source", "lang")
    )
    return mix_to_targets(annotated).drop("text")


def measure_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication stats (100-byte window) and a hash of the remaining text."""
    deduplicated = remove_repeats(_load_texts(spark, data_dir), window=100)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.array_size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    documents = _load_texts(spark, data_dir)
    scored = QualityClassifier.fit(
        documents, load_training_labels(spark, data_dir)
    ).score(documents)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 80% similarity on four-word shingles."""
    return group_near_duplicates(
        _load_texts(spark, data_dir), SimilarityConfig(words=4, percent=80)
    )


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it resembles the documents labelled good."""
    trusted = load_training_labels(spark, data_dir).where("quality = 1")
    return apply_quality_rules(_load_texts(spark, data_dir), trusted).drop("text")


def pack_document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = split_into_chunks(_load_texts(spark, data_dir), capacity=1024, end_id=2)
    checksummed_chunks = chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return assign_chunks_to_sequences(checksummed_chunks, capacity=1024)


def mask_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in each document's text with surrogate values."""
    return replace_personal_data(
        _load_texts(spark, data_dir), get_surrogate_secret(spark)
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out test split."""
    return CorpusTables(spark, data_dir).read("labels").where(~is_held_out())


def get_surrogate_secret(spark: SparkSession) -> str:
    """Read `SURROGATE_SECRET` from the session. The default is public, so use it only for testing."""
    return spark.conf.get(SURROGATE_SECRET, "trial")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        CorpusTables(spark, data_dir).read_spread("documents").select("doc_id", "text")
    )
