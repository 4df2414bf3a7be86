"""Ingest new deliveries of observations into a live warehouse."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricetide.errors import LabelTooLongError, NoValidDateError
from pricetide.frames import create_literal_df, union_all
from pricetide.functions.conversions import ISO_DATE
from pricetide.functions.predicates import exceeds_max_length
from pricetide.operators.cleaning import clean_observations, convert_values
from pricetide.operators.dimensions import sightings
from pricetide.plans.warehouse import (
    FactLoadResult,
    create_missing_tables,
    current_run_time,
    load_warehouse,
    refresh_from_observed_members,
)
from pricetide.quality.constraints import count_table_rows
from pricetide.schema import DIMENSIONS, METRIC_TYPE, MAX_LABEL_LENGTHS, SOURCE_COLUMNS
from pricetide.session import run_concurrently
from pricetide.sources.store import TableStore, Transaction
from pricetide.workspace import materialize_as_table

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "over_long_arrivals"
COMMITTED = "committed"
FAILURE_STATUSES = {
    NoValidDateError: "no_valid_date",
    LabelTooLongError: "label_too_long",
}


def _refresh_one_delivery(
    observed_members: DataFrame,
    delivery_micros: int,
    store: TableStore,
    run_time: datetime,
) -> str:
    try:
        refresh_from_observed_members(
            observed_members.where(F.col("delivery") == delivery_micros),
            store,
            run_time,
        )
    except tuple(FAILURE_STATUSES) as error:
        delivered_at = datetime.fromtimestamp(delivery_micros / 1e6, UTC)
        logger.warning("delivery of %s rolled back: %s", delivered_at, error)
        return FAILURE_STATUSES[type(error)]
    return COMMITTED


def _count_dimension_rows(warehouse: Mapping[str, DataFrame]) -> list[int]:
    row_counts = dict(count_table_rows(warehouse, DIMENSIONS).collect())
    return [row_counts[table.name] for table in DIMENSIONS]


def refresh_per_delivery(
    arrivals: DataFrame, store: TableStore, run_time: datetime | None = None
) -> DataFrame:
    """Refresh the dimensions from each delivery, oldest first, and report each status.

    A delivery is all rows with the same `delivered_at`. A failed delivery is rolled back and does
    not block later ones. The report includes the committed dimension row counts after each one.
    All deliveries are aggregated in one pass, and each refresh reads only its own aggregate.
    """
    run_time = run_time or current_run_time()
    create_missing_tables(store, DIMENSIONS)
    cleaned_df = clean_observations(arrivals).withColumn(
        "delivery", F.unix_micros("delivered_at")
    )
    observed_members = materialize_as_table(
        sightings(cleaned_df, per=["delivery"]), "sightings", ["delivery"]
    )

    results, snapshots = [], []
    for delivery_micros, source_count in sorted(
        cleaned_df.groupBy("delivery").count().collect()
    ):
        status = _refresh_one_delivery(
            observed_members, delivery_micros, store, run_time
        )
        results.append((delivery_micros, status, source_count))
        snapshots.append(store.snapshot())

    dimension_counts = run_concurrently(store.spark, _count_dimension_rows, snapshots)
    counts_schema = ", ".join(
        f"{table.name.removeprefix('dim_')}_count long" for table in DIMENSIONS
    )
    report = create_literal_df(
        store.spark,
        [(*result, *counts) for result, counts in zip(results, dimension_counts)],
        f"delivered_at long, status string, source_rows long, {counts_schema}",
    )
    return report.withColumn("delivered_at", F.timestamp_micros("delivered_at"))


def union_source_and_arrivals(
    source: DataFrame,
    arrivals: DataFrame,
    date_formats: Sequence[str] = (ISO_DATE,),
    discount_type: DecimalType = METRIC_TYPE,
) -> DataFrame:
    """Cast and union the source and arrivals, excluding arrivals whose labels are too long."""
    input_dfs = (source, arrivals.where(~exceeds_max_length(MAX_LABEL_LENGTHS)))
    return union_all(
        convert_values(df.select(*SOURCE_COLUMNS), date_formats, discount_type)
        for df in input_dfs
    )


def load_new_data(
    source: DataFrame,
    arrivals: DataFrame,
    store: TableStore,
    run_time: datetime | None = None,
    blank_event: str | None = None,
    date_formats: Sequence[str] = (ISO_DATE,),
    alongside: Callable[[Transaction], object] | None = None,
) -> FactLoadResult:
    """Load the source and all later arrivals, recomputing ages affected by late-arriving rows.

    Dimension keys are preserved. Arrivals with a label over the length limit would fail the whole
    load, so they go to a quarantine table that is committed with the fact table. See
    `load_warehouse` for the options.
    """

    def quarantine_arrivals(transaction: Transaction) -> None:
        transaction.replace(
            QUARANTINE_TABLE, arrivals.where(exceeds_max_length(MAX_LABEL_LENGTHS))
        )
        if alongside:
            alongside(transaction)

    observations = union_source_and_arrivals(source, arrivals, date_formats)
    return load_warehouse(
        observations, store, run_time, blank_event, alongside=quarantine_arrivals
    )
