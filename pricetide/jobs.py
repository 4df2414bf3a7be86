"""Scheduler and CLI entry points. Each takes data locations and runs one job end to end.

Every job validates its source before writing, publishes atomically, and is safe to rerun after a
failure. Batch jobs return a small summary report, read from the published output.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricetide.frames import create_literal_df
from pricetide.functions.conversions import ISO_DATE
from pricetide.operators.cleaning import convert_values
from pricetide.plans import (
    case_merge,
    deliveries,
    increments,
    reports,
    views,
    warehouse,
)
from pricetide.plans.repair import repair_warehouse
from pricetide.quality.constraints import (
    enforce_dimension_constraints,
    enforce_fact_constraints,
    count_table_rows,
)
from pricetide.schema import (
    ARRIVALS_SCHEMA,
    DIMENSIONS,
    HISTORY_SCHEMA,
    RAW_TABLE,
    STAR_SCHEMA,
)
from pricetide.sources.data_folder import DataFolder
from pricetide.sources.observations import read_arrivals, read_source, stream_source
from pricetide.sources.store import TableStore
from pricetide.streaming import ingest, monitors
from pricetide.streaming.runner import await_all
from pricetide.workspace import materialize_as_table, scratch_space

# Maps each stream name to the function that starts it and the schema of its input files.
STREAMS = {
    "products": (ingest.upsert_products, ARRIVALS_SCHEMA),
    "latest-prices": (monitors.track_latest_prices, ARRIVALS_SCHEMA),
    "event-stockouts": (monitors.track_event_stockouts, HISTORY_SCHEMA),
    "monthly-changes": (monitors.track_monthly_changes, HISTORY_SCHEMA),
    "markdowns": (monitors.track_markdowns, HISTORY_SCHEMA),
}


def _build_load_report(
    table_store: TableStore, result: warehouse.FactLoadResult
) -> DataFrame:
    counts = count_table_rows(table_store.snapshot(), STAR_SCHEMA)
    source_count = create_literal_df(
        table_store.spark, [(RAW_TABLE, result.source_rows)], counts.schema
    )
    return counts.unionByName(source_count)


def _materialize_if_csv(df: DataFrame, source_format: str) -> DataFrame:
    """Materialize CSV input, since each of a job's column-pruned scans would reread it in full."""
    return materialize_as_table(df, "source") if source_format == "csv" else df


def load(
    spark: SparkSession,
    source: str,
    store: str,
    source_format: str = "parquet",
    run_time: datetime | None = None,
    line_breaks_in_values: bool = True,
    date_layouts: Sequence[str] = (ISO_DATE,),
    blank_event: str | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Create missing tables, refresh the dimensions and rebuild the fact table."""
    source_config = views.SourceConfig(
        source, source_format, line_breaks_in_values, date_layouts, blank_event
    )
    table_store = TableStore(spark, store)
    with scratch_space(spark):
        source_df = _materialize_if_csv(source_config.read(spark), source_format)
        result = warehouse.load_warehouse(
            source_df,
            table_store,
            run_time,
            blank_event,
            date_layouts,
            ignore_case,
            alongside=source_config.note,
        )
    return _build_load_report(table_store, result)


def adopt(spark: SparkSession, data: str, store: str) -> DataFrame:
    """Initialize a store from a data folder's star schema, without moving or changing its files."""
    existing_tables = DataFolder(spark, data).warehouse()
    counts = count_table_rows(existing_tables, STAR_SCHEMA)
    TableStore(spark, store).adopt(existing_tables.stored)
    return counts


def check(spark: SparkSession, store: str) -> DataFrame:
    """Validate the published star schema and fail on any constraint violation."""
    snapshot = TableStore(spark, store).snapshot()
    enforce_dimension_constraints(snapshot)
    enforce_fact_constraints(snapshot)
    return count_table_rows(snapshot, STAR_SCHEMA)


def repair(
    spark: SparkSession, store: str, run_time: datetime | None = None
) -> DataFrame:
    """Quarantine duplicate and orphaned fact rows, make fact keys unique and fix product ages."""
    table_store = TableStore(spark, store)
    repair_warehouse(table_store, run_time)
    return count_table_rows(table_store.snapshot(), STAR_SCHEMA)


def merge_case_variants(
    spark: SparkSession, store: str, run_time: datetime | None = None
) -> DataFrame:
    """Merge dimension members that differ only in case, and make later loads case-insensitive."""
    table_store = TableStore(spark, store)
    case_merge.merge_case_variants(table_store, run_time)
    return case_merge.summarize_merged_members(table_store.snapshot())


def refresh(
    spark: SparkSession,
    source: str,
    store: str,
    source_format: str = "parquet",
    only: Sequence[str] = (),
    run_time: datetime | None = None,
    line_breaks_in_values: bool = True,
    date_layouts: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Refresh all or selected dimensions, leaving the fact table unchanged."""
    source_df = read_source(
        spark, source, source_format, line_breaks_in_values=line_breaks_in_values
    )
    table_store = TableStore(spark, store)
    dims_by_name = {table.name: table for table in DIMENSIONS}
    dimensions = [dims_by_name[name] for name in dict.fromkeys(only or dims_by_name)]
    with scratch_space(spark):
        typed_df = convert_values(
            _materialize_if_csv(source_df, source_format), date_layouts
        )
        changes = warehouse.refresh_dimensions(
            typed_df, table_store, run_time, dimensions
        )
    return warehouse.build_refresh_report(changes, table_store.snapshot())


def refresh_per_delivery(
    spark: SparkSession, arrivals: str, store: str, run_time: datetime | None = None
) -> DataFrame:
    """Refresh the dimensions from each delivery in order, rolling back failed deliveries."""
    arrivals_df = read_arrivals(spark, arrivals)
    return deliveries.refresh_per_delivery(
        arrivals_df, TableStore(spark, store), run_time
    )


def load_new_data(
    spark: SparkSession,
    source: str,
    arrivals: str,
    store: str,
    source_format: str = "parquet",
    run_time: datetime | None = None,
    line_breaks_in_values: bool = True,
    date_layouts: Sequence[str] = (ISO_DATE,),
    blank_event: str | None = None,
) -> DataFrame:
    """Load the source together with new arrivals, quarantining arrivals that cannot be stored."""
    source_config = views.SourceConfig(
        source,
        source_format,
        line_breaks_in_values,
        date_layouts,
        blank_event,
        arrivals,
    )
    arrivals_df = read_arrivals(spark, arrivals)
    table_store = TableStore(spark, store)
    with scratch_space(spark):
        source_df = _materialize_if_csv(source_config.read(spark), source_format)
        result = deliveries.load_new_data(
            source_df,
            arrivals_df,
            table_store,
            run_time,
            blank_event,
            date_layouts,
            alongside=source_config.note,
        )
    return _build_load_report(table_store, result)


def append_deliveries(
    spark: SparkSession, arrivals: str, store: str, run_time: datetime | None = None
) -> DataFrame:
    """Append unprocessed deliveries to the fact table and list all processed deliveries."""
    table_store = TableStore(spark, store)
    increments.append_deliveries(read_arrivals(spark, arrivals), table_store, run_time)
    return table_store.read(increments.DELIVERIES).orderBy("delivered_at")


def define_lifecycle_view(
    spark: SparkSession, store: str, view: str = views.LIFECYCLE_VIEW
) -> None:
    """Persist the lifecycle view in a loaded warehouse so later sessions can query it with SQL."""
    views.define_lifecycle_view(TableStore(spark, store), view)


def analyst_report(
    spark: SparkSession,
    source: str,
    store: str,
    source_format: str = "parquet",
    line_breaks_in_values: bool = True,
) -> DataFrame:
    """Publish the results of the seven analyst queries and return their control totals."""
    source_df = read_source(
        spark, source, source_format, reports.ANALYST_COLUMNS, line_breaks_in_values
    )
    with scratch_space(spark):
        history = _materialize_if_csv(convert_values(source_df), source_format)
        published_reports = reports.publish_analyst_report(
            history, TableStore(spark, store)
        )
    return reports.compute_control_totals(published_reports)


def warehouse_reports(
    spark: SparkSession, store: str, answers: str, report: Sequence[str] = ()
) -> DataFrame:
    """Publish all or selected warehouse reports and return their control totals."""
    names = report or list(reports.WAREHOUSE_REPORTS)
    snapshot = TableStore(spark, store).snapshot()
    published_reports = reports.publish_warehouse_reports(
        snapshot, TableStore(spark, answers), names
    )
    control_columns = {
        name: reports.WAREHOUSE_REPORTS[name].control_column for name in names
    }
    return reports.compute_control_totals(published_reports, control_columns)


def findings_report(
    spark: SparkSession,
    source: str,
    store: str,
    source_format: str = "parquet",
    run_time: datetime | None = None,
    line_breaks_in_values: bool = True,
) -> DataFrame:
    """Load the warehouse and publish its summary KPIs."""
    load(spark, source, store, source_format, run_time, line_breaks_in_values)
    return reports.publish_findings(TableStore(spark, store))


def ingest_arrivals(
    spark: SparkSession, arrivals: str, store: str, every: str | None = None
) -> None:
    """Stream arrivals into a typed observations table and a quarantine table."""
    arrivals_df = stream_source(spark, arrivals, ARRIVALS_SCHEMA)
    await_all(ingest.ingest_arrivals(arrivals_df, store, every))


def track(
    spark: SparkSession, stream: str, source: str, store: str, every: str | None = None
) -> None:
    """Incrementally update a table from new Parquet files in the source folder."""
    start_stream, schema = STREAMS[stream]
    await_all(
        start_stream(
            stream_source(spark, source, schema), TableStore(spark, store), every
        )
    )
