"""Named queries that run the streaming jobs over a data folder.

Each query streams all available data into a new store in the shared workspace and returns the
resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.dimensions import flag_new_members
from pricetide.schema import DIM_PRODUCT
from pricetide.sources.data_folder import RUN_TIME, DataFolder, create_scratch_store
from pricetide.streaming import ingest, monitors
from pricetide.streaming.runner import await_all
from pricetide.workspace import new_work_folder


def stream_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned arrivals that are valid for the warehouse, quarantining the rest."""
    root = new_work_folder(spark, "ingest")
    await_all(
        ingest.ingest_arrivals(DataFolder(spark, data_dir).arrivals_stream(), root)
    )
    return ingest.read_ingested(spark, root)


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after upserting products from the arrivals stream."""
    data_folder = DataFolder(spark, data_dir)
    store = data_folder.warehouse_copy([DIM_PRODUCT])
    existing_products = store.read(DIM_PRODUCT.name)
    await_all(
        ingest.upsert_products(data_folder.arrivals_stream(), store, run_time=RUN_TIME)
    )
    products = flag_new_members(
        DIM_PRODUCT, existing_products, store.read(DIM_PRODUCT.name)
    )
    return products.drop("created_at", "updated_at")


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each listing in the arrivals stream."""
    store = create_scratch_store(spark, monitors.LATEST_PRICES_TABLE)
    await_all(
        monitors.track_latest_prices(
            DataFolder(spark, data_dir).arrivals_stream(), store
        )
    )
    return store.read(monitors.LATEST_PRICES_TABLE)


def stream_event_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount and stockout metrics per day, platform and sale event."""
    store = create_scratch_store(spark, monitors.DAILY_EVENT_METRICS_TABLE)
    await_all(
        monitors.track_event_stockouts(
            DataFolder(spark, data_dir).history_stream(), store
        )
    )
    return store.read(monitors.DAILY_EVENT_METRICS_TABLE)


def stream_monthly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly means and month-over-month changes per category."""
    store = create_scratch_store(spark, monitors.MONTHLY_METRICS_TABLE)
    await_all(
        monitors.track_monthly_changes(
            DataFolder(spark, data_dir).history_stream(), store
        )
    )
    return store.read(monitors.MONTHLY_METRICS_TABLE)


def stream_time_to_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each product first reached a 20% discount."""
    store = create_scratch_store(spark, monitors.MILESTONES_TABLE)
    await_all(
        monitors.track_markdowns(DataFolder(spark, data_dir).history_stream(), store)
    )
    return store.read(monitors.MILESTONES_TABLE)
