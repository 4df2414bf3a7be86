"""Fact table aggregations by dimension attributes, used to build the warehouse reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.functions.sums import Aggregates
from pricetide.operators.joins import fits_broadcast, join_dimension
from pricetide.schema import (
    BLANK_EVENT,
    DIM_DATE,
    DIM_PRODUCT,
    FACT,
    LOOKUP_DIMENSIONS,
    ORDINARY_EVENT,
    PRODUCT_COLUMNS,
    Table,
)

AGE_COLUMN = "product_age_month"


def fact_aggregates(warehouse: Mapping[str, DataFrame]) -> Aggregates:
    """Return aggregate expressions for the fact table, whether or not it is pre-aggregated."""
    return Aggregates(warehouse[FACT.name])


def _get_attribute_columns(table: Table, by: Sequence[str]) -> list[str]:
    return [column for column in by if column in table.columns and column != table.key]


def _aggregate_by_dimensions(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    by: Sequence[str],
    aggregations: dict,
) -> DataFrame:
    """Aggregate the fact table by low-cardinality dimension attributes, such as category or year.

    `dimensions` maps join keys to dimensions. Small dimensions are broadcast. For the others, the
    fact table is pre-aggregated by join key first, which prevents skew from hot keys.
    """
    large_dims = {}
    for key, dim_df in dimensions.items():
        if fits_broadcast(dim_df):
            fact = fact.join(F.broadcast(dim_df), key)
        else:
            large_dims[key] = dim_df
    if not large_dims:
        return fact.groupBy(*by).agg(*alias_columns(**aggregations))

    grain = [column for column in fact.columns if column in by or column in large_dims]
    subtotals = fact.groupBy(*grain).agg(*alias_columns(**aggregations))
    for key, dim_df in large_dims.items():
        subtotals = subtotals.join(dim_df, key)
    return subtotals.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in aggregations)
    )


def aggregate_fact_totals(
    warehouse: Mapping[str, DataFrame],
    by: Sequence[str],
    where: Column | None = None,
    **aggregations: Column,
) -> DataFrame:
    """Compute sums and counts of fact rows matching `where`, grouped by fact or dimension columns.

    Only dimensions with an attribute in `by` are joined, and fact rows with a null or unmatched
    key for any of them are dropped. Lookup dimensions are grouped by key, and their labels are
    joined after aggregation.
    """

    def select_dimension(table: Table) -> DataFrame:
        return warehouse[table.name].select(
            table.key, *_get_attribute_columns(table, by)
        )

    fact = warehouse[FACT.name] if where is None else warehouse[FACT.name].where(where)
    dimensions = {
        t.key: select_dimension(t)
        for t in (DIM_DATE, DIM_PRODUCT)
        if _get_attribute_columns(t, by)
    }
    lookups = {
        name: table
        for table in LOOKUP_DIMENSIONS
        for name in _get_attribute_columns(table, by)
    }
    grain = [lookups[column].key if column in lookups else column for column in by]
    result = _aggregate_by_dimensions(fact, dimensions, grain, aggregations)
    for table in lookups.values():
        result = join_dimension(result, select_dimension(table), [table.key])
    return result.select(*by, *aggregations)


def with_product_labels(
    product_metrics: DataFrame, warehouse: Mapping[str, DataFrame]
) -> DataFrame:
    """Join product labels to per-product metrics on `product_key`, dropping unmatched keys."""
    labels = warehouse[DIM_PRODUCT.name].select(DIM_PRODUCT.key, *PRODUCT_COLUMNS)
    return labels.join(product_metrics, DIM_PRODUCT.key)


def is_sale_event() -> Column:
    """Check whether `sale_event_name` is a campaign rather than the non-event or blank member."""
    return ~F.col("sale_event_name").isin(ORDINARY_EVENT, BLANK_EVENT)


def has_valid_age() -> Column:
    """Check whether a fact row's product age is non-null and non-negative."""
    return F.col(AGE_COLUMN) >= 0
