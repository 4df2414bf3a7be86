"""Append each delivery to the fact table exactly once, without rereading the original source."""

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.errors import SourceError
from pricetide.frames import alias_columns
from pricetide.functions.predicates import all_not_null
from pricetide.operators.cleaning import (
    ORIGINAL_COLUMN,
    clean_keeping_original,
    clean_observations,
    is_storable,
)
from pricetide.operators.dimensions import get_product_row_counts, sightings
from pricetide.operators.facts import (
    fact_rows,
    has_age_mismatches,
    apply_recomputed_ages,
    add_fact_key_and_load_time,
    with_recomputed_ages,
)
from pricetide.operators.joins import join_dimension
from pricetide.plans.warehouse import (
    APPENDED_TABLES,
    IGNORE_CASE_PROPERTY,
    upsert_dimensions,
    create_missing_tables,
    current_run_time,
    fact_partitions,
)
from pricetide.quality.constraints import enforce_fact_constraints
from pricetide.schema import (
    DIM_PRODUCT,
    DIMENSIONS,
    FACT,
    KEYED_DIMENSIONS,
    ORDINARY_EVENT,
)
from pricetide.sources.store import Snapshot, TableStore, Transaction
from pricetide.workspace import materialize_as_table, scratch_space

DELIVERIES, ACCEPTED, QUARANTINE = APPENDED_TABLES


def _filter_unprocessed_arrivals(arrivals: DataFrame, tables: Snapshot) -> DataFrame:
    if not arrivals.where(~all_not_null("delivered_at")).isEmpty():
        raise SourceError("a row without delivered_at belongs to no delivery")
    if DELIVERIES not in tables:
        return arrivals
    processed_deliveries = tables[DELIVERIES].select("delivered_at", "taken_at")
    joined_df = join_dimension(arrivals, processed_deliveries, ["delivered_at"], "left")
    return joined_df.where(~all_not_null("taken_at")).select(*arrivals.columns)


def _restate_ages(
    transaction: Transaction, products_before: DataFrame, changed_products: DataFrame
) -> None:
    """Rewrite the fact table only if an updated `first_seen_date` changes a product age."""
    previous_first_seen = products_before.select(
        DIM_PRODUCT.key, F.col("first_seen_date").alias("earlier")
    )
    first_seen_updates = materialize_as_table(
        changed_products.join(previous_first_seen, DIM_PRODUCT.key)
        .where(~F.col("first_seen_date").eqNullSafe(F.col("earlier")))
        .select(DIM_PRODUCT.key, "first_seen_date"),
        "moved_products",
    )
    if first_seen_updates.isEmpty():
        return
    recomputed_df = with_recomputed_ages(transaction[FACT.name], first_seen_updates)
    if has_age_mismatches(recomputed_df):
        transaction.replace(
            FACT.name, apply_recomputed_ages(recomputed_df), fact_partitions()
        )


def _add_observations(
    transaction: Transaction, accepted_df: DataFrame, run_time: datetime
) -> None:
    # Existing fact rows may have orphaned foreign keys, which must not be assigned to new members.
    max_key_exprs = {
        table.name: F.max(table.key) for table in (*KEYED_DIMENSIONS, FACT)
    }
    max_used_keys = (
        transaction[FACT.name].agg(*alias_columns(**max_key_exprs)).first().asDict()
    )
    products_before = transaction[DIM_PRODUCT.name]
    observed_members = materialize_as_table(sightings(accepted_df), "sightings")
    changes = upsert_dimensions(
        transaction, observed_members, run_time, used_keys=max_used_keys
    )
    _restate_ages(
        transaction, products_before, changes[DIMENSIONS.index(DIM_PRODUCT)].rows
    )

    new_facts = fact_rows(
        accepted_df,
        transaction,
        product_counts=get_product_row_counts(observed_members),
        ignore_case=IGNORE_CASE_PROPERTY in transaction.notes,
    )
    keyed_facts = add_fact_key_and_load_time(
        new_facts, run_time, first_key=(max_used_keys[FACT.name] or 0) + 1
    )
    appended_facts = transaction.append(FACT.name, keyed_facts, fact_partitions())
    enforce_fact_constraints(ChainMap({FACT.name: appended_facts}, transaction))


def append_deliveries(
    arrivals: DataFrame, store: TableStore, run_time: datetime | None = None
) -> None:
    """Append unprocessed deliveries and record them in `deliveries_taken`.

    Raw rows are stored in `accepted_arrivals` or `refused_arrivals`. Accepted rows refresh the
    dimensions and become fact rows, with blank sale events labeled `None`. Existing fact rows are
    left unchanged, even if invalid, except that ages are recomputed when a product's first seen
    date changes. The load is atomic and idempotent, so it can be rerun at any time.
    """
    run_time = run_time or current_run_time()
    create_missing_tables(store)
    with scratch_space(store.spark), store.transaction() as transaction:
        cleaned_df = clean_keeping_original(
            _filter_unprocessed_arrivals(arrivals, transaction)
        )
        audit_cols = alias_columns(
            taken_at=F.lit(run_time),
            accepted_rows=F.count_if(is_storable()),
            refused_rows=F.count_if(~is_storable()),
        )
        delivery_log = materialize_as_table(
            cleaned_df.groupBy("delivered_at").agg(*audit_cols), DELIVERIES
        )
        if DELIVERIES in transaction and delivery_log.isEmpty():
            return
        transaction.append(DELIVERIES, delivery_log)
        transaction.append(
            QUARANTINE, cleaned_df.where(~is_storable()).select(f"{ORIGINAL_COLUMN}.*")
        )
        accepted_df = transaction.append(
            ACCEPTED, cleaned_df.where(is_storable()).select(f"{ORIGINAL_COLUMN}.*")
        )
        if not accepted_df.isEmpty():
            observations = clean_observations(accepted_df).fillna(
                ORDINARY_EVENT, "sale_event"
            )
            _add_observations(transaction, observations, run_time)
