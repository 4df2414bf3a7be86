"""Named queries that apply each operator to a full table in a data folder."""

import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.errors import ConfigurationError
from pricetide.llm import quality, secrets, toxicity
from pricetide.llm.decontamination import find_contamination
from pricetide.llm.jaccard.join import JaccardJoin
from pricetide.llm.markup.extract import extract_text
from pricetide.llm.packing import place_pieces
from pricetide.llm.pii.replace import replace_personal_data
from pricetide.llm.tokenizing import tokenize_and_chunk
from pricetide.llm.warc.read import read_records
from pricetide.llm.warc.write import write_archive
from pricetide.sources.data_folder import RUN_TIME, DataFolder
from pricetide.workspace import materialize_as_table, new_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.pricetide.surrogateSecret"
# Makes trial runs reproducible. This key is public and provides no security.
TRIAL_SURROGATE_KEY = "trial"

logger = logging.getLogger(__name__)


def equivalent_sql(query_name: str) -> str:
    """Return DuckDB SQL that produces the named query's rows from the data folder's tables."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(DataFolder(spark, data_dir).location(name))


def create_ledger(
    spark: SparkSession, rules: Sequence[secrets.Rule] = secrets.RULES
) -> secrets.BlobLedger:
    """Create an empty secret scan ledger in the shared workspace."""
    return secrets.BlobLedger(spark, new_work_folder(spark, "secret_ledger"), rules)


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in 1,024-token sequences and a checksum of its token IDs."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    tokenizer_file = Path(folder, TOKENIZER_FILE)
    chunks = tokenize_and_chunk(
        documents, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return place_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and the benchmark items matched."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity on 5-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the trained model."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(documents, model).select(
        "doc_id", *quality.REPORTED_COUNTS, "base_failed", "kept", "quality_score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the generic findings.

    Generic rules report the full match, so an assignment's span starts at the variable name.
    """
    generic_kinds = [rule.kind for rule in secrets.GENERIC_RULES]
    whole_match_rules = [
        replace(rule, whole_match=True) for rule in secrets.GENERIC_RULES
    ]
    ledger = create_ledger(spark, [*whole_match_rules, *secrets.FORMAT_RULES])

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return secrets.find_secrets(
        read_table(spark, data_dir, "documents"), ledger
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_findings(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after best-fit packing."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    if key == TRIAL_SURROGATE_KEY:
        logger.warning(
            "anyone can undo these surrogates unless %s is set", SURROGATE_KEY_SETTING
        )
    pseudonymized = replace_personal_data(
        read_table(spark, data_dir, "documents"), key.encode()
    )
    n_entities = F.size("entities").cast("long").alias("n_entities")
    return pseudonymized.select("doc_id", "text", n_entities, "entities")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, holding out a third of the labels from training and calibration."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    model, out_of_fold = toxicity.fit_toxicity_model(documents, train_labels)
    scored = toxicity.score_toxicity(documents, model).select("doc_id", "lang", "score")
    scored = materialize_as_table(scored, "toxicity_scores")
    thresholds = toxicity.calibrate_thresholds(scored, train_labels, out_of_fold)
    return toxicity.flag_toxic(scored, thresholds).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "flagged",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text and title of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "text", "title"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, then read back each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    return read_records(
        write_archive(pages, new_work_folder(spark, "web_archive"), RUN_TIME)
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
