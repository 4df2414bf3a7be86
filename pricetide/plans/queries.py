"""Batch jobs exposed as named queries over a data folder.

Each job runs against a new store in the shared workspace and reports on what it published there.
The store starts either empty or as a copy of the existing tables.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import jobs
from pricetide.frames import union_all
from pricetide.operators.cleaning import ACCEPTED_DATE_LAYOUTS
from pricetide.operators.dimensions import flag_new_members
from pricetide.operators.facts import denormalize_fact
from pricetide.plans import comparisons, deliveries, increments, repair, views
from pricetide.plans.recovery_drill import simulate_crash_recovery
from pricetide.plans.warehouse import (
    create_missing_tables,
    load_warehouse,
    refresh_dimensions,
)
from pricetide.quality.constraints import count_table_rows
from pricetide.schema import (
    ARRIVALS_TABLE,
    BLANK_EVENT,
    DIM_CONDITION,
    DIM_DATE,
    DIM_PLATFORM,
    DIM_PRODUCT,
    DIM_SALE_EVENT,
    DIM_STOCK_STATUS,
    DIMENSIONS,
    HISTORY_TABLE,
    RAW_TABLE,
    STAR_SCHEMA,
    Table,
)
from pricetide.session import clone_session
from pricetide.sources.data_folder import RUN_TIME, DataFolder, create_scratch_store
from pricetide.sources.store import TableStore
from pricetide.workspace import new_work_folder

# The incremental load runs twice, and the first run processes only deliveries before this cutoff.
FIRST_INCREMENT_END = datetime(2025, 12, 1, tzinfo=UTC)


def _load_new_warehouse(data: DataFolder) -> TableStore:
    """Create a warehouse and load the raw source into it."""
    store = create_scratch_store(data.spark, "warehouse")
    jobs.load(data.spark, data.location(RAW_TABLE), store.root, run_time=RUN_TIME)
    return store


def _refresh_dimension_copies(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> list[DataFrame]:
    """Refresh and return copies of the given dimensions, skipping label length validation."""
    data = DataFolder(spark, data_dir)
    store = data.warehouse_copy(tables)
    before = store.snapshot()
    refresh_dimensions(data.raw(), store, RUN_TIME, tables, check_lengths=False)
    after = store.snapshot()
    return [
        flag_new_members(table, before[table.name], after[table.name])
        for table in tables
    ]


def init_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a warehouse with only dates and products, and count rows."""
    store = DataFolder(spark, data_dir).warehouse_copy([DIM_DATE, DIM_PRODUCT])
    was_created = F.col("table_name").isin(create_missing_tables(store))
    counts = count_table_rows(store.snapshot(), STAR_SCHEMA)
    return counts.select("table_name", was_created.alias("created"), "row_count")


def dim_date_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after extending it to cover the raw source."""
    (dates,) = _refresh_dimension_copies(spark, data_dir, [DIM_DATE])
    return dates.drop("is_new")


def dim_product_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after extending date ranges and inserting new products."""
    (products,) = _refresh_dimension_copies(spark, data_dir, [DIM_PRODUCT])
    return products.drop("is_new")


def dim_sale_event_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale event dimension after inserting new events, mapping blanks to `No Event`."""
    (events,) = _refresh_dimension_copies(spark, data_dir, [DIM_SALE_EVENT])
    return events


def lookup_dimensions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform, condition and stock status dimensions after inserting new members."""
    tables = [DIM_PLATFORM, DIM_CONDITION, DIM_STOCK_STATUS]
    columns = ("table_name", "member_key", "member_name", "created_at", "is_new")
    return union_all(
        members.select(F.lit(table.name), "*").toDF(*columns)
        for table, members in zip(
            tables, _refresh_dimension_copies(spark, data_dir, tables)
        )
    )


def refresh_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six dimensions from the raw source and count the changes in each."""
    data = DataFolder(spark, data_dir)
    store = data.warehouse_copy(DIMENSIONS)
    return jobs.refresh(spark, data.location(RAW_TABLE), store.root, run_time=RUN_TIME)


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw source into an empty warehouse and return source and table row counts."""
    source = DataFolder(spark, data_dir).location(RAW_TABLE)
    return jobs.load(
        spark, source, new_work_folder(spark, "warehouse"), run_time=RUN_TIME
    )


def fact_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the existing warehouse from the raw source and return the denormalized fact table."""
    data = DataFolder(spark, data_dir)
    store = data.warehouse_copy()
    load_warehouse(data.raw(), store, RUN_TIME)
    return denormalize_fact(store.snapshot())


def warehouse_new_data_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw source, then ingest the arrivals and report the changes to each product."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark, "warehouse")
    source = data.raw()
    load_warehouse(source, store, RUN_TIME)
    initial_snapshot = store.snapshot()
    deliveries.load_new_data(source, data.arrivals(), store, RUN_TIME)
    return comparisons.compare_products(initial_snapshot, store.snapshot())


def delivery_refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the existing dimensions one delivery at a time, rolling back failed deliveries."""
    data = DataFolder(spark, data_dir)
    store = data.warehouse_copy(DIMENSIONS)
    return jobs.refresh_per_delivery(
        spark, data.location(ARRIVALS_TABLE), store.root, RUN_TIME
    )


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart a warehouse reload, reporting committed row counts after each attempt."""
    data = DataFolder(spark, data_dir)
    return simulate_crash_recovery(data.raw(), data.warehouse_copy().root, RUN_TIME)


def analyst_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results of the seven analyst queries and return their control totals."""
    source = DataFolder(spark, data_dir).location(HISTORY_TABLE)
    return jobs.analyst_report(spark, source, new_work_folder(spark, "analyst_report"))


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw source into an empty warehouse and publish its key metrics."""
    source = DataFolder(spark, data_dir).location(RAW_TABLE)
    return jobs.findings_report(
        spark, source, new_work_folder(spark, "warehouse"), run_time=RUN_TIME
    )


def warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, publish its fifteen reports, and return their control totals."""
    store = _load_new_warehouse(DataFolder(spark, data_dir))
    return jobs.warehouse_reports(spark, store.root, new_work_folder(spark, "reports"))


def warehouse_recovery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload with four date formats and a default for blank events, and count recovered rows."""
    data = DataFolder(spark, data_dir)
    store = _load_new_warehouse(data)
    initial_snapshot = store.snapshot()
    lenient_options = {
        "date_layouts": ACCEPTED_DATE_LAYOUTS,
        "blank_event": BLANK_EVENT,
    }
    jobs.load(
        spark,
        data.location(RAW_TABLE),
        store.root,
        run_time=RUN_TIME,
        **lenient_options
    )
    return comparisons.count_recovered_rows(initial_snapshot, store.snapshot())


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the arrivals to the fact table in two overlapping runs and return product totals."""
    data = DataFolder(spark, data_dir)
    store = data.warehouse_copy()
    before = store.snapshot()
    first_batch = data.arrivals().where(F.col("delivered_at") < FIRST_INCREMENT_END)
    increments.append_deliveries(first_batch, store, RUN_TIME)
    jobs.append_deliveries(spark, data.location(ARRIVALS_TABLE), store.root, RUN_TIME)
    return comparisons.summarize_appended_rows(before, store.snapshot())


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with duplicates and orphans removed, unique keys and corrected ages."""
    store = DataFolder(spark, data_dir).warehouse_copy()
    jobs.repair(spark, store.root, RUN_TIME)
    return repair.fact_with_old_keys(store.snapshot())


def label_case_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, merge members that differ only in case, and list those that remain."""
    return jobs.merge_case_variants(
        spark, _load_new_warehouse(DataFolder(spark, data_dir)).root, RUN_TIME
    )


def lasting_lifecycle_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the persisted lifecycle view in new sessions, before and after loading new data."""
    data = DataFolder(spark, data_dir)
    totals_store = create_scratch_store(spark, "view_totals")
    store = _load_new_warehouse(data)

    def publish_view_totals(phase: str) -> None:
        session = clone_session(spark)
        views.register_sql_views(session, store.root)
        totals = views.view_totals(session.table(views.LIFECYCLE_VIEW))
        totals_store.publish({phase: totals.select(F.lit(phase).alias("phase"), "*")})

    jobs.define_lifecycle_view(spark, store.root)
    publish_view_totals("first_load")
    source = data.location(RAW_TABLE)
    arrivals = data.location(ARRIVALS_TABLE)
    jobs.load_new_data(spark, source, arrivals, store.root, run_time=RUN_TIME)
    publish_view_totals("new_data")
    return union_all(totals_store.snapshot().values())
