"""Summary KPIs for the warehouse. Means are computed over fact rows, including duplicates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.analytics.star import (
    fact_aggregates,
    aggregate_fact_totals,
    with_product_labels,
)
from pricetide.functions.exact import mean_of, mean_parts, total
from pricetide.operators.ranking import top_rows
from pricetide.schema import AMOUNT_TYPE, METRIC_TYPE, PRODUCT_COLUMNS, RATING_TYPE

# Maps each KPI measure to the output column name and data type of its mean.
HEADLINE_MEANS = {
    "current_price_usd": ("avg_price_usd", AMOUNT_TYPE),
    "discount_pct": ("avg_discount_pct", METRIC_TYPE),
    "rating": ("avg_rating", RATING_TYPE),
}
DASHBOARD_FILTERS = ("year", "product_category", "platform_name", "sale_event_name")


def _total_columns(
    warehouse: Mapping[str, DataFrame], *measures: str
) -> dict[str, Column]:
    aggs = fact_aggregates(warehouse)
    return {"snapshot_count": aggs.count()} | aggs.mean_parts(*measures)


def _mean_columns(*measures: str) -> list[Column]:
    return [
        mean_of(measure).rounded(data_type).alias(name)
        for measure, (name, data_type) in HEADLINE_MEANS.items()
        if measure in measures
    ]


def _rollup_columns() -> list[Column]:
    """Build aggregate expressions that roll up KPI totals from a finer grain."""
    sum_cols = [F.sum(name).alias(name) for name in mean_parts(*HEADLINE_MEANS)]
    return [total("snapshot_count").alias("snapshot_count"), *sum_cols]


def overview_kpis(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return overall snapshot and distinct product counts, and mean price, discount and rating."""
    product_totals_df = aggregate_fact_totals(
        warehouse, ["product_key"], **_total_columns(warehouse, *HEADLINE_MEANS)
    )
    grand_totals_df = product_totals_df.agg(
        F.count("product_key").alias("product_count"), *_rollup_columns()
    )
    return grand_totals_df.select(
        "snapshot_count", "product_count", *_mean_columns(*HEADLINE_MEANS)
    )


def seasonal_trend(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the mean price and discount per year and quarter of the date dimension."""
    measures = ("current_price_usd", "discount_pct")
    group_cols = ("year", "quarter_number")
    quarterly_totals_df = aggregate_fact_totals(
        warehouse, group_cols, **_total_columns(warehouse, *measures)
    )
    return quarterly_totals_df.select(
        *group_cols, "snapshot_count", *_mean_columns(*measures)
    )


def top_priced_models(warehouse: Mapping[str, DataFrame], count: int = 10) -> DataFrame:
    """Return the top `count` products by rounded mean price, breaking ties by product labels."""
    price_col = "current_price_usd"
    has_price = fact_aggregates(warehouse).has(price_col)
    totals_df = aggregate_fact_totals(
        warehouse, ["product_key"], has_price, **_total_columns(warehouse, price_col)
    )
    products_df = with_product_labels(totals_df, warehouse)
    mean_prices_df = products_df.select(
        *PRODUCT_COLUMNS, "snapshot_count", *_mean_columns(price_col)
    )
    ranked_df = top_rows(
        mean_prices_df, [F.desc("avg_price_usd"), *PRODUCT_COLUMNS], count, "price_rank"
    )
    return ranked_df.select("price_rank", *mean_prices_df.columns)


def _expand_filter_combinations(df: DataFrame, *filter_cols: str) -> DataFrame:
    """Emit each row once per subset of `filter_cols`, setting the other filter columns to null.

    Unlike `cube`, this preserves partitioning, so the rows can be grouped without another shuffle.
    """
    for name in filter_cols:
        df = df.withColumn(name, F.explode(F.array(name, F.lit(None))))
    return df


def dashboard_cube(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the overview KPIs for every combination of dashboard filters; null means all values.

    A standard cube with a distinct count would expand each fact row 16 times. Instead, measures
    are aggregated once and then expanded to the grouping sets, and each product is expanded within
    its own partition. A product belongs to exactly one category, so product counts are additive
    across categories.
    """
    non_category_filters = [
        name for name in DASHBOARD_FILTERS if name != "product_category"
    ]
    measures_df = aggregate_fact_totals(
        warehouse, DASHBOARD_FILTERS, **_total_columns(warehouse, *HEADLINE_MEANS)
    )
    product_slices_df = aggregate_fact_totals(
        warehouse, ["product_key", *DASHBOARD_FILTERS], rows=F.count("*")
    )
    product_counts_df = (
        _expand_filter_combinations(
            product_slices_df.repartition("product_key"), *non_category_filters
        )
        .groupBy(*DASHBOARD_FILTERS)
        .agg(F.count_distinct("product_key").alias("product_count"))
    )
    slices_df = product_counts_df.unionByName(
        _expand_filter_combinations(measures_df, *non_category_filters),
        allowMissingColumns=True,
    )
    return (
        _expand_filter_combinations(slices_df, "product_category")
        .groupBy(*DASHBOARD_FILTERS)
        .agg(total("product_count").alias("product_count"), *_rollup_columns())
        .select(
            *DASHBOARD_FILTERS,
            "snapshot_count",
            "product_count",
            *_mean_columns(*HEADLINE_MEANS)
        )
    )
