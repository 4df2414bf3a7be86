"""The warehouse load: create the tables, refresh the dimensions, rebuild the fact table.

Each step commits atomically and relies on no state other than the published tables, so a load
that fails at any point can be recovered by rerunning it.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricetide.errors import LabelTooLongError
from pricetide.frames import create_literal_df
from pricetide.functions.conversions import ISO_DATE
from pricetide.functions.predicates import all_non_empty
from pricetide.operators.cleaning import clean_observations
from pricetide.operators.dimensions import (
    DimensionUpsert,
    plan_dimension_upserts,
    get_product_row_counts,
    sightings,
    normalize_member_case,
)
from pricetide.operators.facts import fact_rows, add_fact_key_and_load_time
from pricetide.quality.constraints import (
    enforce_dimension_constraints,
    enforce_fact_constraints,
    count_table_rows,
)
from pricetide.schema import (
    BLANK_EVENT,
    DIMENSIONS,
    FACT,
    REQUIRED_LABEL_COLUMNS,
    STAR_SCHEMA,
    Table,
)
from pricetide.session import run_concurrently, run_steps_concurrently
from pricetide.sources.store import Snapshot, TableStore, Transaction
from pricetide.workspace import materialize_as_table, scratch_space

logger = logging.getLogger(__name__)

# Once this property is set on a store, its loads match labels case-insensitively.
IGNORE_CASE_PROPERTY = "ignores_case"
# Tables that track incrementally appended deliveries, which a rebuilt fact table does not contain.
APPENDED_TABLES = ("deliveries_taken", "accepted_arrivals", "refused_arrivals")


class FactLoadResult(NamedTuple):
    """Counts of rows read and written by a fact load. The difference is the number dropped."""

    source_rows: int
    fact_rows: int


def current_run_time() -> datetime:
    """Return the audit timestamp for a run that starts now."""
    return datetime.now(UTC).replace(microsecond=0)


def fact_partitions() -> dict[str, Column]:
    """Return the fact table's partition columns, which let a `date_key` filter skip most files."""
    return {"snapshot_year": F.year("date_key")}


def create_missing_tables(
    store: TableStore, tables: Sequence[Table] = STAR_SCHEMA
) -> list[str]:
    """Create any missing tables as empty tables and return their names."""
    existing = store.snapshot()
    missing = [table for table in tables if table.name not in existing]
    store.publish(
        {
            table.name: create_literal_df(store.spark, [], table.schema)
            for table in missing
        }
    )
    return [table.name for table in missing]


def _validate_label_lengths(upserts: Sequence[DimensionUpsert]) -> None:
    for upsert in upserts:
        if upsert.inserted_over_long:
            raise LabelTooLongError(
                f"{upsert.inserted_over_long} new members of {upsert.table.name} have labels "
                f"longer than {upsert.table.length_limits}"
            )


def _rewrite_dimension(transaction: Transaction, upsert: DimensionUpsert) -> None:
    """Rewrite the dimension with the upsert applied, rebalancing to avoid small files."""
    name = upsert.table.name
    transaction.replace(name, upsert.applied_to(transaction[name]).hint("rebalance"))


def upsert_dimensions(
    transaction: Transaction,
    observed_members: DataFrame,
    run_time: datetime,
    dimensions: Sequence[Table] = DIMENSIONS,
    check_lengths: bool = True,
    used_keys: Mapping[str, int] | None = None,
) -> list[DimensionUpsert]:
    """Upsert the members from `sightings` and validate the dimensions, within a transaction."""
    labelled_dimensions = [table for table in dimensions if table.labels]
    if labelled_dimensions and IGNORE_CASE_PROPERTY in transaction.notes:
        observed_members = normalize_member_case(
            observed_members, transaction, labelled_dimensions
        )
    upserts = plan_dimension_upserts(
        transaction, observed_members, run_time, dimensions, used_keys
    )
    if check_lengths:
        _validate_label_lengths(upserts)
    non_empty_upserts = [upsert for upsert in upserts if not upsert.is_empty]
    run_concurrently(
        transaction.spark,
        lambda upsert: _rewrite_dimension(transaction, upsert),
        non_empty_upserts,
    )
    enforce_dimension_constraints(transaction, dimensions)
    for upsert in upserts:
        logger.info(
            "%s: %d new, %d updated", upsert.table.name, upsert.inserted, upsert.updated
        )
    return upserts


def refresh_from_observed_members(
    observed_members: DataFrame,
    store: TableStore,
    run_time: datetime,
    dimensions: Sequence[Table] = DIMENSIONS,
    check_lengths: bool = True,
) -> list[DimensionUpsert]:
    """Like `refresh_dimensions`, but for a source already aggregated by `sightings`."""
    create_missing_tables(store, dimensions)
    with store.transaction() as transaction:
        return upsert_dimensions(
            transaction, observed_members, run_time, dimensions, check_lengths
        )


def refresh_dimensions(
    source: DataFrame,
    store: TableStore,
    run_time: datetime | None = None,
    dimensions: Sequence[Table] = DIMENSIONS,
    check_lengths: bool = True,
    blank_event: str = BLANK_EVENT,
) -> list[DimensionUpsert]:
    """Atomically refresh the dimensions from the source.

    Only tables that change are rewritten, so a second run publishes nothing. Raises
    `NoValidDateError`, `LabelTooLongError` (unless `check_lengths` is off) or `ConstraintError`.
    """
    observed_members = sightings(
        clean_observations(source), dimensions, blank_event=blank_event
    )
    return refresh_from_observed_members(
        observed_members,
        store,
        run_time or current_run_time(),
        dimensions,
        check_lengths,
    )


def build_refresh_report(
    upserts: Sequence[DimensionUpsert], refreshed: Snapshot
) -> DataFrame:
    """Return each dimension's row counts before and after a refresh, with inserts and updates."""
    row_counts = dict(
        count_table_rows(refreshed, [upsert.table for upsert in upserts]).collect()
    )
    rows = []
    for upsert in upserts:
        name = upsert.table.name
        inserted = upsert.inserted
        rows.append(
            (
                name,
                row_counts[name] - inserted,
                inserted,
                upsert.updated,
                row_counts[name],
            )
        )
    counts_schema = (
        "rows_before long, rows_inserted long, rows_updated long, rows_after long"
    )
    return create_literal_df(
        refreshed.spark, rows, f"table_name string, {counts_schema}"
    )


def _clean_source(
    source: DataFrame, blank_event: str | None, date_formats: Sequence[str]
) -> DataFrame:
    df = clean_observations(source, date_formats)
    return df.fillna(blank_event.strip(" "), "sale_event") if blank_event else df


def reload_fact(
    source: DataFrame,
    store: TableStore,
    run_time: datetime | None = None,
    blank_event: str | None = None,
    date_formats: Sequence[str] = (ISO_DATE,),
    observed_members: DataFrame | None = None,
    alongside: Callable[[Transaction], object] | None = None,
) -> FactLoadResult:
    """Overwrite the fact table from the source, resolving keys against the published dimensions.

    This is a full reload rather than an append because a single late-arriving row can move a
    product's first-seen date and change the age on all of its rows. Raises `ConstraintError`,
    leaving the existing table in place, if the new data violates a constraint.

    `observed_members`, the output of `sightings` for the source, saves a scan if the product
    dimension cannot be broadcast. `alongside` is a pre-commit callback whose writes are committed
    atomically with the fact table.
    """
    observations = _clean_source(source, blank_event, date_formats)
    write_metrics = Observation()
    with store.transaction() as transaction:
        resolved = fact_rows(
            observations.where(all_non_empty(*REQUIRED_LABEL_COLUMNS)),
            transaction,
            product_counts=observed_members
            and get_product_row_counts(observed_members),
            ignore_case=IGNORE_CASE_PROPERTY in transaction.notes,
        )
        fact = add_fact_key_and_load_time(resolved, run_time or current_run_time())
        fact_with_metrics = fact.observe(write_metrics, F.count("*").alias("rows"))
        write_fact = partial(
            transaction.replace, FACT.name, fact_with_metrics, fact_partitions()
        )
        source_row_count, _ = run_steps_concurrently(
            store.spark, source.count, write_fact
        )
        enforce_fact_constraints(transaction)
        for name in APPENDED_TABLES:
            transaction.stored.pop(name, None)
        if alongside:
            alongside(transaction)
    result = FactLoadResult(source_row_count, write_metrics.get["rows"])
    logger.info("%s: %d source rows gave %d fact rows", FACT.name, *result)
    return result


def load_warehouse(
    source: DataFrame,
    store: TableStore,
    run_time: datetime | None = None,
    blank_event: str | None = None,
    date_formats: Sequence[str] = (ISO_DATE,),
    ignore_case: bool = False,
    alongside: Callable[[Transaction], object] | None = None,
) -> FactLoadResult:
    """Run a full load into an empty or previously loaded store.

    Dates may use any of the `date_formats`. `blank_event` is the label for a blank sale event in
    both the dimension and the fact table. Without it, a blank creates the member `No Event` but
    is looked up as `None`, so its row is dropped if no event has that name. With `ignore_case`,
    this load and all later ones match labels case-insensitively. See `reload_fact` for `alongside`.
    """
    run_time = run_time or current_run_time()

    def find_members() -> DataFrame:
        observations = _clean_source(source, blank_event, date_formats)
        return materialize_as_table(sightings(observations), "sightings")

    with scratch_space(store.spark):
        observed_members, _ = run_steps_concurrently(
            store.spark, find_members, lambda: create_missing_tables(store)
        )
        with store.transaction() as transaction:
            if ignore_case:
                transaction.notes[IGNORE_CASE_PROPERTY] = True
            upsert_dimensions(transaction, observed_members, run_time)
        return reload_fact(
            source,
            store,
            run_time,
            blank_event,
            date_formats,
            observed_members,
            alongside,
        )
