"""Repair constraint violations in a warehouse whose source data is no longer available.

Violations are rare, so the offending keys are identified first. Only rows with those keys are
deduplicated and rekeyed; all other rows pass straight through to the new fact table.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.errors import ConstraintError
from pricetide.frames import alias_columns, union_all
from pricetide.functions.exact import total
from pricetide.functions.predicates import all_not_null
from pricetide.operators.dimensions import sightings, widened, widens_range
from pricetide.operators.facts import (
    KEY_RESOLUTION_ORDER,
    has_age_mismatches,
    apply_recomputed_ages,
    with_recomputed_ages,
)
from pricetide.operators.joins import join_dimension
from pricetide.operators.ranking import with_row_number
from pricetide.plans.warehouse import (
    upsert_dimensions,
    current_run_time,
    fact_partitions,
)
from pricetide.quality.constraints import (
    enforce_dimension_constraints,
    enforce_fact_constraints,
    find_duplicate_fact_keys,
    unmatched_keys,
)
from pricetide.schema import DIM_DATE, DIM_PRODUCT, FACT, KEYED_DIMENSIONS
from pricetide.sources.store import TableStore, Transaction
from pricetide.workspace import materialize_as_table, scratch_space

QUARANTINE_TABLE = "removed_fact_rows"
REKEYED_ROWS_TABLE = "rekeyed_fact_rows"
OLD_KEY_COLUMN = "old_snapshot_key"
DUPLICATE_REASON = "copy"


def _with_removal_reason(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add a removal `reason` to fact rows, which is null unless a foreign key is invalid."""
    unmatched_df = materialize_as_table(unmatched_keys(tables), "unmatched_keys")
    fact_df = tables[FACT.name]
    reasons = [F.when(~all_not_null(DIM_DATE.key), f"no {DIM_DATE.key}")]
    for key in (table.key for table in KEY_RESOLUTION_ORDER):
        orphaned_keys = unmatched_df.where(F.col("foreign_key") == key)
        violation = F.lit(f"unknown {key}").alias(f"{key}_fault")
        fact_df = join_dimension(
            fact_df,
            orphaned_keys.select(F.col("key_value").alias(key), violation),
            [key],
            "left",
        )
        reasons += F.when(~all_not_null(key), f"no {key}"), F.col(f"{key}_fault")
    return fact_df.select(*FACT.columns, F.coalesce(*reasons).alias("reason"))


def _split_by_key_uniqueness(
    df: DataFrame, fact_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return rows with a unique non-null key and the deduplicated rest, both with `row_count`."""
    duplicate_keys = materialize_as_table(
        find_duplicate_fact_keys(fact_df), "repeated_keys"
    )
    joined_df = join_dimension(df, duplicate_keys, [FACT.key], "left")
    has_unique_key = all_not_null(FACT.key) & ~all_not_null("row_count")
    unique_df = joined_df.where(has_unique_key).withColumn(
        "row_count", F.lit(1).cast("long")
    )
    conflicting_df = (
        joined_df.where(~has_unique_key)
        .groupBy(*df.columns)
        .agg(*alias_columns(row_count=F.count("*")))
    )
    return unique_df, materialize_as_table(conflicting_df, "versions")


def _reassign_duplicate_keys(conflicting_df: DataFrame, max_key: int) -> DataFrame:
    """Keep each key on one row and rekey the rest above `max_key`, recording all original keys."""
    numbered_df = with_row_number(conflicting_df, FACT.columns, "position")
    first_positions = numbered_df.groupBy(FACT.key).agg(
        F.min("position").alias("first")
    )
    key, position = F.col(FACT.key), F.col("position")
    new_key = F.when(position == F.col("first"), key).otherwise(max_key + position)
    joined_df = join_dimension(
        numbered_df,
        materialize_as_table(first_positions, "first_rows"),
        [FACT.key],
        "left",
    )
    return joined_df.withColumns({OLD_KEY_COLUMN: key, FACT.key: new_key})


def _extend_date_ranges(
    transaction: Transaction, retained_df: DataFrame, run_time: datetime
) -> None:
    """Extend the date dimension and product date ranges to cover the retained fact rows."""
    date_bounds = alias_columns(
        earliest=F.min(DIM_DATE.key), latest=F.max(DIM_DATE.key)
    )
    date_ranges = materialize_as_table(
        retained_df.groupBy(DIM_PRODUCT.key).agg(*date_bounds), "ranges"
    )
    if date_ranges.isEmpty():
        return
    dates = date_ranges.select(F.explode(F.array("earliest", "latest")).alias("date"))
    upsert_dimensions(transaction, sightings(dates, [DIM_DATE]), run_time, [DIM_DATE])
    products = transaction[DIM_PRODUCT.name].join(date_ranges, DIM_PRODUCT.key, "left")
    if not products.where(widens_range()).isEmpty():
        updated_products = widened(products, run_time).select(*DIM_PRODUCT.columns)
        transaction.replace(DIM_PRODUCT.name, updated_products)


def _append_repair_log(
    transaction: Transaction, table_name: str, df: DataFrame
) -> DataFrame:
    """Append rows to a repair log table, skipping empty writes if the table already exists."""
    df = materialize_as_table(df, table_name)
    if table_name not in transaction or not df.isEmpty():
        transaction.append(table_name, df)
    return df


def repair_warehouse(store: TableStore, run_time: datetime | None = None) -> None:
    """Remove duplicate and orphaned fact rows, make fact keys unique and correct product ages.

    Distinct removed rows go to `removed_fact_rows` with their `reason` and `row_count`. A date
    missing from the date dimension does not orphan a row: that dimension and the product date
    ranges are extended to cover the retained rows. `rekeyed_fact_rows` maps new keys to old ones.
    All changes are validated and committed atomically, and a valid warehouse is left unchanged.
    """
    with scratch_space(store.spark), store.transaction() as transaction:
        fact_df = transaction[FACT.name]
        is_valid = ~all_not_null("reason")
        row_count = F.col("row_count")
        original_count, max_key = fact_df.agg(F.count("*"), F.max(FACT.key)).first()
        unique_df, conflicting_df = _split_by_key_uniqueness(
            _with_removal_reason(transaction), fact_df
        )
        duplicate_audit_cols = {
            "reason": F.lit(DUPLICATE_REASON),
            "row_count": row_count - 1,
        }
        duplicates_df = conflicting_df.where(row_count > 1).withColumns(
            duplicate_audit_cols
        )
        deduplicated_df = unique_df.unionByName(
            conflicting_df.withColumn("row_count", F.lit(1))
        )
        removed_df = _append_repair_log(
            transaction,
            QUARANTINE_TABLE,
            duplicates_df.unionByName(deduplicated_df.where(~is_valid)),
        )
        (removed_count,) = removed_df.agg(total(row_count)).first()

        rekeyed_df = _reassign_duplicate_keys(
            conflicting_df.where(is_valid), max_key or 0
        )
        has_new_key = ~F.col(OLD_KEY_COLUMN).eqNullSafe(F.col(FACT.key))
        key_mapping = _append_repair_log(
            transaction,
            REKEYED_ROWS_TABLE,
            rekeyed_df.where(has_new_key).select(FACT.key, OLD_KEY_COLUMN),
        )
        retained_df = union_all(
            df.select(*FACT.columns) for df in (unique_df.where(is_valid), rekeyed_df)
        )
        _extend_date_ranges(transaction, retained_df, run_time or current_run_time())
        recomputed_df = with_recomputed_ages(retained_df, transaction[DIM_PRODUCT.name])
        if (
            removed_count
            or not key_mapping.isEmpty()
            or has_age_mismatches(recomputed_df)
        ):
            transaction.replace(
                FACT.name, apply_recomputed_ages(recomputed_df), fact_partitions()
            )

        enforce_dimension_constraints(transaction, KEYED_DIMENSIONS)
        enforce_fact_constraints(transaction)
        if (
            reconciled_count := transaction[FACT.name].count() + removed_count
        ) != original_count:
            raise ConstraintError(
                f"the repair accounts for {reconciled_count} of {original_count} rows"
            )


def fact_with_old_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the repaired fact table with each row's original key."""
    joined_df = join_dimension(
        tables[FACT.name], tables[REKEYED_ROWS_TABLE], [FACT.key], "left"
    )
    return joined_df.select(
        FACT.key,
        F.coalesce(OLD_KEY_COLUMN, FACT.key).alias(OLD_KEY_COLUMN),
        *FACT.columns[1:],
    )
