"""Convert raw documents to packed training sequences in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the input columns, including extra columns of any name or type, and
return empty output for empty input. Null text is treated as empty; if retained, it stays null until
it is packed as a single end token. Long texts are never truncated. The second stage removes
duplicate rows, and a null language or source is treated as a separate category.

Usage: spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.mixing import mix_to_targets, with_tokens_and_topic
from reviewlens.llm.near_duplicates import drop_near_duplicates
from reviewlens.llm.packing import pack_documents
from reviewlens.llm.quality_classifier import QualityClassifier
from reviewlens.llm.queries import get_surrogate_secret, load_training_labels
from reviewlens.llm.rows import unwrap_rows, wrap_rows
from reviewlens.llm.surrogates import replace_personal_data
from reviewlens.llm.tables import CorpusTables
from reviewlens.session import build_session
from reviewlens.sources import files
from reviewlens.workspace import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return QualityClassifier.fit(docs, load_training_labels(spark, sf_dir)).keep_good(
        docs
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute `n_chars` for modified rows."""
    masked_df = replace_personal_data(
        wrap_rows(docs, text=F.col("text")), get_surrogate_secret(spark)
    )
    is_changed = F.col("n_mentions") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return unwrap_rows(masked_df.withColumn("row", row))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance sources and flatten the language and topic distributions."""
    required_cols = {name: F.col(name) for name in ("doc_id", "text", "lang", "source")}
    return unwrap_rows(
        mix_to_targets(with_tokens_and_topic(wrap_rows(docs, **required_cols))).where(
            "selected"
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_personal_data),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage's result is written as Parquet under `output_dir`, by default a new directory under
    `spark.checkpoint.dir`. A rerun with the same `output_dir` resumes after the last completed stage.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    files.claim_folder(
        spark, output_dir, {"tables": sf_dir, "stages": [name for name, _ in STAGES]}
    )
    docs = CorpusTables(spark, sf_dir).read_spread("documents")
    for name, stage in STAGES:
        if not files.exists(spark, path := f"{output_dir}/{name}"):
            files.publish_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
