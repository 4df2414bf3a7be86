"""Build fact rows from cleaned observations, and denormalize them back to labels."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.frames import alias_columns, union_all
from pricetide.functions.conversions import fold_case
from pricetide.functions.periods import months_elapsed
from pricetide.functions.predicates import all_not_null
from pricetide.operators.joins import join_dimension
from pricetide.schema import (
    DIM_PRODUCT,
    FACT,
    KEYED_DIMENSIONS,
    LOOKUP_DIMENSIONS,
    MEASURES,
    ORDINARY_EVENT,
    Table,
)
from pricetide.workspace import materialize_as_table

# Join products last, so any shuffle for that join carries keys instead of the other labels.
KEY_RESOLUTION_ORDER = (*LOOKUP_DIMENSIONS, DIM_PRODUCT)


def lowercase_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Lowercase the given label columns."""
    return df.withColumns({label: fold_case(label) for label in labels})


def deduplicate_members(table: Table, members: DataFrame) -> DataFrame:
    """Deduplicate members by natural key, keeping the row with the smallest surrogate key."""
    attributes = [
        name for name in members.columns if name not in (table.key, *table.natural_key)
    ]
    first_member = F.min(F.struct(table.key, *attributes)).alias("first")
    deduplicated = (
        members.groupBy(*table.natural_key)
        .agg(first_member)
        .select(*table.natural_key, "first.*")
    )
    return materialize_as_table(deduplicated, table.name)


def deduplicate_dimensions(dimensions: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply `deduplicate_members` to each unvalidated dimension that has duplicate natural keys."""

    def select_natural_keys(table: Table) -> DataFrame:
        columns = alias_columns(
            table_name=F.lit(table.name), labels=F.array(*table.natural_key)
        )
        return dimensions[table.name].select(*columns)

    members = union_all(map(select_natural_keys, KEYED_DIMENSIONS))
    duplicates = members.groupBy(*members.columns).count().where(F.col("count") > 1)
    tables_with_duplicates = {
        name for (name,) in duplicates.select("table_name").distinct().collect()
    }
    deduplicated = {table.name: dimensions[table.name] for table in KEYED_DIMENSIONS}
    for table in KEYED_DIMENSIONS:
        if table.name in tables_with_duplicates:
            deduplicated[table.name] = deduplicate_members(
                table, deduplicated[table.name]
            )
    return deduplicated


def resolve_keys(
    observations: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    blank_event: str = ORDINARY_EVENT,
    tables: Sequence[Table] = KEY_RESOLUTION_ORDER,
    product_counts: DataFrame | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Add surrogate keys from `tables` and the product's `first_seen_date` to cleaned observations.

    With `how="left"`, unmatched rows are kept with a null key. A blank sale event is looked up as
    `blank_event`, which defaults to the source's label for a non-event day, not the member that a
    dimension refresh creates for blanks. `product_counts` lets a shuffle join identify hot product
    keys without an extra scan.
    """
    df = observations.fillna(blank_event, "sale_event")
    for table in tables:
        attributes = ["first_seen_date"] if table == DIM_PRODUCT else []
        key_counts = product_counts if table == DIM_PRODUCT else None
        members = dimensions[table.name].select(
            table.key, *table.natural_key, *attributes
        )
        if ignore_case:
            members = deduplicate_members(
                table, lowercase_labels(members, table.natural_key)
            )
            df = lowercase_labels(df, table.labels)
            key_counts = key_counts and lowercase_labels(key_counts, table.labels)
        members = members.withColumnsRenamed(dict(zip(table.natural_key, table.labels)))
        df = join_dimension(df, members, table.labels, how, key_counts)
    return df


def fact_rows(
    observations: DataFrame,
    dimensions: Mapping[str, DataFrame],
    blank_event: str = ORDINARY_EVENT,
    product_counts: DataFrame | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Build one fact row per dated observation that matches every dimension, keeping duplicates.

    Product age counts calendar months since the product was first seen, not since its launch.
    """
    resolved = resolve_keys(
        observations.where(all_not_null("date")),
        dimensions,
        blank_event=blank_event,
        product_counts=product_counts,
        ignore_case=ignore_case,
    )
    return resolved.select(
        F.col("date").alias("date_key"),
        *(table.key for table in KEYED_DIMENSIONS),
        months_elapsed("first_seen_date", "date").alias("product_age_month"),
        *MEASURES,
    )


def add_fact_key_and_load_time(
    df: DataFrame, run_time: datetime, first_key: int = 1
) -> DataFrame:
    """Add the fact's surrogate key and load timestamp.

    Keys are unique but not consecutive, which avoids shuffling the whole fact table. Write the
    result directly, so each task generates keys in its own range and a retry regenerates only those.
    """
    new_columns = {
        FACT.key: F.monotonically_increasing_id() + first_key,
        "loaded_at": F.lit(run_time),
    }
    return df.withColumns(new_columns).select(*FACT.columns)


def with_recomputed_ages(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Add `true_age`, computed from `first_seen_date` in `products`.

    Falls back to the stored age if the product is unmatched or either date is null.
    """
    first_seen_dates = products.select(DIM_PRODUCT.key, "first_seen_date")
    age = F.coalesce(months_elapsed("first_seen_date", "date_key"), "product_age_month")
    return join_dimension(fact, first_seen_dates, [DIM_PRODUCT.key], "left").withColumn(
        "true_age", age
    )


def has_age_mismatches(df: DataFrame) -> bool:
    """Return whether any stored age differs from the `true_age` added by `with_recomputed_ages`."""
    return not df.where(
        ~F.col("true_age").eqNullSafe(F.col("product_age_month"))
    ).isEmpty()


def apply_recomputed_ages(df: DataFrame) -> DataFrame:
    """Overwrite the stored age with the `true_age` added by `with_recomputed_ages`."""
    return df.withColumn("product_age_month", F.col("true_age")).select(*FACT.columns)


def denormalize_fact(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the fact table with dimension labels in place of their surrogate keys."""
    df = warehouse[FACT.name]
    for table in KEYED_DIMENSIONS:
        members = warehouse[table.name].select(table.key, *table.natural_key)
        df = join_dimension(df, members, [table.key])
    labels = [name for table in KEYED_DIMENSIONS for name in table.natural_key]
    return df.select(FACT.key, "date_key", *labels, "product_age_month", *MEASURES)
