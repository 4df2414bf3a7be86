"""Dry-run checks for rows that a load would drop or restate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exact import total
from pricetide.functions.periods import month_index, months_elapsed
from pricetide.functions.predicates import all_non_empty, all_not_null
from pricetide.operators.cleaning import (
    ORIGINAL_COLUMN,
    clean_keeping_original,
    clean_observations,
)
from pricetide.operators.dimensions import get_product_date_ranges
from pricetide.operators.facts import resolve_keys, deduplicate_dimensions
from pricetide.schema import (
    DIM_PRODUCT,
    DIM_SALE_EVENT,
    FACT,
    KEYED_DIMENSIONS,
    LOOKUP_DIMENSIONS,
    ORDINARY_EVENT,
    PRODUCT_COLUMNS,
    REQUIRED_LABEL_COLUMNS,
)

# Maps each reject reason to the column that must be non-null for a row to load, in check order.
LOAD_REQUIREMENTS = {"date": "date"} | {
    table.key.removesuffix("_key"): table.key for table in KEYED_DIMENSIONS
}


def rejected_rows(source: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw rows that a load against these dimensions would reject, with the reason."""
    resolved = resolve_keys(
        clean_keeping_original(source), deduplicate_dimensions(dimensions), how="left"
    )
    failures = [
        F.when(~all_not_null(column), reason)
        for reason, column in LOAD_REQUIREMENTS.items()
    ]
    with_reason = resolved.select(
        f"{ORIGINAL_COLUMN}.*", F.coalesce(*failures).alias("reject_reason")
    )
    return with_reason.where(all_not_null("reject_reason"))


def reconcile_load(source: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile source and expected fact row counts, with and without a dimension refresh.

    A refresh creates a member for every non-blank label. Rows with a blank event are the exception:
    they look up `ORDINARY_EVENT`, which is a member only if it appears in the warehouse or source.
    """
    dimensions = deduplicate_dimensions(dimensions)
    observations = clean_observations(source).withColumn(
        "stated_event", F.col("sale_event")
    )
    is_complete = all_not_null("date") & all_non_empty(*REQUIRED_LABEL_COLUMNS)
    # Aggregate first so that only one row per product is joined to the product dimension.
    product_counts = (
        resolve_keys(observations, dimensions, how="left", tables=LOOKUP_DIMENSIONS)
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_complete).alias("complete"),
            F.count_if(is_complete & all_not_null("stated_event")).alias(
                "complete_with_event"
            ),
            F.count_if(F.col("stated_event") == ORDINARY_EVENT).alias("ordinary"),
            F.count_if(
                all_not_null("date", *(table.key for table in LOOKUP_DIMENSIONS))
            ).alias("resolved"),
        )
        .join(dimensions[DIM_PRODUCT.name], list(PRODUCT_COLUMNS), "left")
    )
    stored_ordinary_event = dimensions[DIM_SALE_EVENT.name].where(
        F.col("sale_event_name") == ORDINARY_EVENT
    )
    has_ordinary_event = F.lit(not stored_ordinary_event.isEmpty()) | (
        total("ordinary") > 0
    )
    fact_row_count = F.when(has_ordinary_event, total("complete")).otherwise(
        total("complete_with_event")
    )
    return product_counts.agg(
        total("rows").alias("raw_row_count"),
        fact_row_count.alias("fact_row_count"),
        (total("rows") - fact_row_count).alias("lost_row_count"),
        total("resolved", all_not_null("product_key")).alias("stale_fact_row_count"),
    )


def age_restatement(
    arrivals: DataFrame, warehouse: Mapping[str, DataFrame]
) -> DataFrame:
    """Count fact rows to restate for each stored product whose first-seen date `arrivals` backdate.

    A fact row's date minus its age gives the product's implied first-seen month. That month is
    nearly constant within a product, so the fact table aggregates to a few rows per product
    before the join.
    """
    old_date = F.col("old_first_seen_date")
    new_date = F.col("new_first_seen_date")
    date_ranges = get_product_date_ranges(clean_observations(arrivals))
    backdated_products = (
        warehouse[DIM_PRODUCT.name]
        .select(
            "product_key",
            *PRODUCT_COLUMNS,
            F.col("first_seen_date").alias("old_first_seen_date"),
        )
        .join(
            date_ranges.withColumnRenamed("first_seen_date", "new_first_seen_date"),
            list(PRODUCT_COLUMNS),
        )
        .where(old_date.isNull() | (new_date < old_date))
    )
    implied_start_months = (
        warehouse[FACT.name]
        .groupBy(
            "product_key",
            all_not_null("date_key").alias("is_dated"),
            (month_index("date_key").cast("long") - F.col("product_age_month")).alias(
                "start"
            ),
        )
        .count()
    )
    needs_restatement = F.col("is_dated") & ~F.col("start").eqNullSafe(
        month_index(new_date)
    )
    return (
        backdated_products.join(implied_start_months, "product_key", "left")
        .groupBy(
            "product_key",
            *PRODUCT_COLUMNS,
            old_date,
            new_date,
            months_elapsed(new_date, old_date).alias("month_shift"),
        )
        .agg(
            total("count").alias("fact_rows"),
            total("count", needs_restatement).alias("restated_rows"),
        )
    )
