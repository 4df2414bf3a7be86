"""Streaming ingestion of typed observations and product dimension updates into the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricetide.functions.predicates import exceeds_max_length
from pricetide.operators.cleaning import (
    ORIGINAL_COLUMN,
    clean_keeping_original,
    clean_observations,
    is_storable,
)
from pricetide.operators.dimensions import (
    plan_dimension_upserts,
    get_product_row_counts,
    sightings,
)
from pricetide.plans.warehouse import create_missing_tables, current_run_time
from pricetide.schema import (
    ARRIVALS_SCHEMA,
    DIM_PRODUCT,
    HISTORY_SCHEMA,
    PRODUCT_COLUMNS,
)
from pricetide.sources.store import Snapshot, TableStore, Transaction
from pricetide.streaming.runner import (
    PRODUCT_KEY,
    publish_batches,
    create_checkpointed_writer,
    read_product_rows,
)
from pricetide.workspace import materialize_as_table

INGESTED_FOLDER = "ingested"
OBSERVATIONS_TABLE = "observations"
QUARANTINE_TABLE = "quarantine"
INGESTED_SCHEMAS = {
    OBSERVATIONS_TABLE: StructType([ARRIVALS_SCHEMA["delivered_at"], *HISTORY_SCHEMA]),
    QUARANTINE_TABLE: ARRIVALS_SCHEMA,
}

MAX_PRODUCT_KEY_NOTE = "largest_product_key"


def ingest_arrivals(
    arrivals: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append each incoming row exactly once to one of two tables under `root`.

    Valid rows are cleaned and written to `observations`. Rows with no valid date, a blank required
    label or a label over the length limit go to `quarantine` unchanged. The tables are partitions
    of one folder, so each input file is read once and each batch commits to both atomically.
    """
    target_table = F.when(is_storable(), OBSERVATIONS_TABLE).otherwise(QUARANTINE_TABLE)
    payloads = {
        OBSERVATIONS_TABLE: F.struct(*INGESTED_SCHEMAS[OBSERVATIONS_TABLE].names),
        QUARANTINE_TABLE: F.col(ORIGINAL_COLUMN),
    }
    columns = [
        F.when(F.col("outcome") == name, payload).alias(name)
        for name, payload in payloads.items()
    ]
    routed_df = clean_keeping_original(arrivals).withColumn("outcome", target_table)
    writer = create_checkpointed_writer(
        routed_df.select(*columns, "outcome"), root, INGESTED_FOLDER, every
    )
    return (
        writer.partitionBy("outcome")
        .format("parquet")
        .start(f"{root}/{INGESTED_FOLDER}")
    )


def read_ingested(
    spark: SparkSession, root: str, name: str = OBSERVATIONS_TABLE
) -> DataFrame:
    """Read a table written by `ingest_arrivals`, ignoring files from uncommitted batches."""
    schema = StructType().add(name, INGESTED_SCHEMAS[name]).add("outcome", "string")
    df = spark.read.schema(schema).parquet(f"{root}/{INGESTED_FOLDER}")
    return df.where(F.col("outcome") == name).select(f"{name}.*")


def _get_max_product_key(snapshot: Snapshot) -> int:
    """Return the maximum product surrogate key.

    Uses the value cached by the last batch, unless another job has since written to the dimension.
    """
    cached_folder, cached_max_key = snapshot.notes.get(
        MAX_PRODUCT_KEY_NOTE, (None, None)
    )
    if cached_folder == snapshot.stored[DIM_PRODUCT.name].folders[-1]:
        return cached_max_key
    return snapshot[DIM_PRODUCT.name].agg(F.max(DIM_PRODUCT.key)).first()[0] or 0


def upsert_products(
    arrivals: DataFrame,
    store: TableStore,
    every: str | None = None,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Upsert incoming products into the store's product dimension.

    Surrogate keys never change, and first/last seen date ranges only widen. The published table is
    the only state, so replaying a batch is idempotent. The table is sorted once at startup, after
    which a small batch reads only the products it references.
    """
    name = DIM_PRODUCT.name
    create_missing_tables(store, [DIM_PRODUCT])
    with store.transaction() as setup_transaction:
        setup_transaction.arrange(name, PRODUCT_KEY)

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        observed_df = materialize_as_table(
            sightings(batch_df, [DIM_PRODUCT]), "sightings"
        )
        existing_dimensions = {
            name: read_product_rows(
                get_product_row_counts(observed_df), transaction, name
            )
        }
        max_key = _get_max_product_key(transaction)
        audit_time = run_time or current_run_time()
        (change,) = plan_dimension_upserts(
            existing_dimensions, observed_df, audit_time, [DIM_PRODUCT], {name: max_key}
        )
        if not change.is_empty:
            transaction.upsert(name, change.rows, PRODUCT_KEY)
        last_folder = transaction.stored[name].folders[-1]
        transaction.notes[MAX_PRODUCT_KEY_NOTE] = [
            last_folder,
            max_key + change.inserted,
        ]

    valid_df = clean_observations(arrivals).where(
        ~exceeds_max_length(DIM_PRODUCT.length_limits)
    )
    # Spark does not prune columns across the micro-batch boundary, so drop unused ones here.
    products_df = valid_df.select("date", *PRODUCT_COLUMNS)
    return publish_batches(products_df, store, name, upsert_batch, every, "append")
