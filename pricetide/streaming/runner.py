"""Helpers for running streaming queries with checkpoints stored alongside their output tables.

No job sets a watermark, because observations can arrive years late and must still be counted. State
is retained for every key as running aggregates, combined before the shuffle, and never as raw rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricetide.operators.joins import prefilter_by_keys
from pricetide.session import STATE_STORE_SETTINGS, default_settings
from pricetide.sources.store import Snapshot, TableStore, Transaction
from pricetide.workspace import scratch_space

CHECKPOINTS_FOLDER = "_checkpoints"

# Key for product tables. Files are sorted by it, so the more selective column comes first.
PRODUCT_KEY = ("model_name", "product_category")
# Maximum number of model names to push down to the Parquet reader as a filter.
MAX_PUSHDOWN_NAMES = 1000


def create_checkpointed_writer(
    stream: DataFrame, root: str, checkpoint_name: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from the named checkpoint under `root`.

    `every` is the trigger interval, such as `5 minutes`. Without it, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{root}/{CHECKPOINTS_FOLDER}/{checkpoint_name}"
    return stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint_path
    )


def publish_batches(
    stream: DataFrame,
    store: TableStore,
    checkpoint_name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Apply each micro-batch to the store in a separate transaction.

    Spark may replay the last batch after a restart, so `apply_batch` must be idempotent.
    Its intermediate tables are deleted after each batch. State is stored in RocksDB unless the
    session configures another state store provider.
    """

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_space(store.spark), store.transaction() as transaction:
            apply_batch(transaction, batch)

    writer = create_checkpointed_writer(stream, store.root, checkpoint_name, every)
    with default_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        return writer.outputMode(output_mode).foreachBatch(publish_batch).start()


def publish_updates(
    aggregates: DataFrame,
    store: TableStore,
    table_name: str,
    key_columns: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Sync a table with a streaming aggregation, upserting only the groups that change."""
    store.declare(table_name, aggregates.schema)
    return publish_batches(
        aggregates,
        store,
        table_name,
        lambda transaction, batch: transaction.upsert(table_name, batch, key_columns),
        every,
    )


def read_product_rows(
    products: DataFrame, snapshot: Snapshot, table_name: str
) -> DataFrame:
    """Read a superset of the rows for `products` from a table sorted by `PRODUCT_KEY`.

    For a few products, predicate pushdown skips Parquet pages that cannot match. A large set of
    products would touch most pages, so the whole table is scanned instead.
    """
    model_column = PRODUCT_KEY[0]
    model_names = [
        name
        for (name,) in products.select(model_column)
        .distinct()
        .take(MAX_PUSHDOWN_NAMES + 1)
    ]
    if len(model_names) > MAX_PUSHDOWN_NAMES:
        return prefilter_by_keys(snapshot[table_name], products.select(model_column))
    return snapshot.stored[table_name].read(
        snapshot.spark, F.col(model_column).isin(model_names)
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
