"""Per-product comparisons of the warehouse snapshots from before and after a job."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.functions.predicates import all_not_null
from pricetide.operators.dimensions import SEEN_RANGE
from pricetide.operators.joins import join_dimension
from pricetide.schema import (
    BLANK_EVENT,
    DIM_PRODUCT,
    DIM_SALE_EVENT,
    FACT,
    PRODUCT_COLUMNS,
)

Warehouse = Mapping[str, DataFrame]


def _with_totals(
    products: DataFrame, fact_df: DataFrame, **aggregations: Column
) -> DataFrame:
    """Join per-product fact aggregates to `products`, filling null aggregates with 0."""
    product_totals = fact_df.groupBy(DIM_PRODUCT.key).agg(
        *alias_columns(**aggregations)
    )
    return products.join(product_totals, DIM_PRODUCT.key, "left").fillna(
        0, list(aggregations)
    )


def compare_products(before: Warehouse, after: Warehouse) -> DataFrame:
    """Classify each product as new, widened or unchanged after a load, and add fact aggregates."""
    seen_range = F.struct(*SEEN_RANGE)
    previous_ranges = before[DIM_PRODUCT.name].select(
        DIM_PRODUCT.key, seen_range.alias("range_before")
    )
    change_kind = (
        F.when(~all_not_null("range_before"), "new")
        .when(F.col("range_before").eqNullSafe(seen_range), "unchanged")
        .otherwise("widened")
    )
    aggregations = {
        "fact_rows": F.count("*"),
        "age_month_sum": F.sum("product_age_month"),
    }
    products = after[DIM_PRODUCT.name].join(previous_ranges, DIM_PRODUCT.key, "left")
    return _with_totals(products, after[FACT.name], **aggregations).select(
        *PRODUCT_COLUMNS, *SEEN_RANGE, change_kind.alias("change_kind"), *aggregations
    )


def count_recovered_rows(before: Warehouse, after: Warehouse) -> DataFrame:
    """Count each product's fact rows before and after a reload, and those now without an event."""
    events = after[DIM_SALE_EVENT.name].select(DIM_SALE_EVENT.key, "sale_event_name")
    aggregations = {
        "rows_after": F.count("*"),
        "no_event_rows": F.count_if(F.col("sale_event_name") == BLANK_EVENT),
        "age_month_sum": F.sum("product_age_month"),
    }
    products = _with_totals(
        after[DIM_PRODUCT.name], before[FACT.name], rows_before=F.count("*")
    )
    fact_df = join_dimension(after[FACT.name], events, [DIM_SALE_EVENT.key])
    return _with_totals(products, fact_df, **aggregations).select(
        *PRODUCT_COLUMNS, *SEEN_RANGE, "rows_before", *aggregations
    )


def summarize_appended_rows(before: Warehouse, after: Warehouse) -> DataFrame:
    """Count each product's existing and appended fact rows, and sum their ages and prices."""
    (previous_max_key,) = before[FACT.name].agg(F.max(FACT.key)).first()
    added_count = F.count_if(F.col(FACT.key) > (previous_max_key or 0))
    aggregations = {
        "old_rows": F.count("*") - added_count,
        "added_rows": added_count,
        "age_month_sum": F.sum("product_age_month"),
        "price_sum_usd": F.sum("current_price_usd"),
    }
    return _with_totals(
        after[DIM_PRODUCT.name], after[FACT.name], **aggregations
    ).select(DIM_PRODUCT.key, *PRODUCT_COLUMNS, *SEEN_RANGE, *aggregations)
