"""Five-stage pipeline that turns raw documents into a packing layout for training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also
contains the `labels` and `benchmark` tables. Every stage except the last preserves its input
columns, regardless of their names. All columns are nullable, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.frames import unique_column_name
from pricetide.llm.decontamination import drop_contaminated
from pricetide.llm.jaccard.join import JaccardJoin
from pricetide.llm.quality import drop_low_quality, fit_quality_model
from pricetide.llm.queries import create_ledger, packing_layout, read_table
from pricetide.llm.secrets import redact_secrets
from pricetide.workspace import materialize_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Duplicates get the same result."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return JaccardJoin(docs).representatives()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars` for changed texts. All rows are kept."""
    original_hash_col = unique_column_name("original", docs)
    redacted_df = redact_secrets(
        docs.withColumn(original_hash_col, F.xxhash64("text")), create_ledger(spark)
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = F.xxhash64("text") != F.col(original_hash_col)
        redacted_df = redacted_df.withColumn(
            "n_chars", F.coalesce(F.when(is_changed, text_length), "n_chars")
        )
    return redacted_df.drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences. A null or empty text contributes only its end token."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs
