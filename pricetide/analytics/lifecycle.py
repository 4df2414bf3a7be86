"""Discount and price trends by product age.

Age is the number of calendar months since the product was first seen. Rows with a null or negative
age are excluded. Means are computed over rows, including duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricetide.analytics.star import (
    AGE_COLUMN,
    fact_aggregates,
    aggregate_fact_totals,
    has_valid_age,
)
from pricetide.frames import alias_columns
from pricetide.functions.conversions import fold_case
from pricetide.functions.exact import Ratio, mean, mean_of, percentage
from pricetide.functions.periods import age_bucket, months_elapsed
from pricetide.functions.predicates import all_not_null
from pricetide.functions.sums import Aggregates
from pricetide.operators.cleaning import clean_observations
from pricetide.operators.joins import fits_broadcast
from pricetide.operators.ranking import global_window
from pricetide.schema import (
    AMOUNT_TYPE,
    BLANK_EVENT,
    FACT,
    METRIC_TYPE,
    PRECISE_METRIC_TYPE,
    LOOKUP_DIMENSIONS,
    PRODUCT_COLUMNS,
)

LIFECYCLE_VIEW = "product_lifecycle"

# The lifecycle view reads discounts with four decimal places; the fact table stores only two.
VIEW_DISCOUNT_TYPE = DecimalType(10, 4)

# Inclusive bounds in months: (maximum early-phase age, minimum late-phase age).
DISCOUNT_PHASE_BOUNDS = (6, 25)
PRICE_PHASE_BOUNDS = (12, 37)


def product_lifecycle(
    source_df: DataFrame,
    dim_product_df: DataFrame,
    blank_event: str = BLANK_EVENT,
    ignore_case: bool = False,
) -> DataFrame:
    """Return the daily mean discount and product age per offer for products in the dimension.

    An offer is a combination of platform, condition, sale event and stock status. Unlike the fact
    table, this keeps rows with a blank platform, condition or stock status. `ignore_case` applies
    to the product join keys.

    Rows are aggregated by day before the join, so the date range limits skew from hot products.
    """
    offer_column_map = {
        dimension.labels[0]: dimension.natural_key[0] for dimension in LOOKUP_DIMENSIONS
    }
    join_keys = {
        f"{name}_match": fold_case(name) if ignore_case else F.col(name)
        for name in PRODUCT_COLUMNS
    }
    daily_df = (
        clean_observations(source_df, discount_type=VIEW_DISCOUNT_TYPE)
        .where(all_not_null("date", "discount_pct"))
        .fillna(blank_event, "sale_event")
        .withColumnsRenamed({"date": "snapshot_date", **offer_column_map})
        .groupBy(
            "snapshot_date", *alias_columns(**join_keys), *offer_column_map.values()
        )
        .agg(
            mean("discount_pct")
            .rounded(PRECISE_METRIC_TYPE)
            .alias("daily_discount_pct"),
            F.count("*").alias("source_row_count"),
        )
    )
    dimension_cols = ("product_key", *PRODUCT_COLUMNS, "first_seen_date")
    products_df = dim_product_df.select(*dimension_cols, *alias_columns(**join_keys))
    can_broadcast = fits_broadcast(products_df)
    if ignore_case:
        first_product = F.min(F.struct(*dimension_cols)).alias("first")
        products_df = (
            products_df.groupBy(*join_keys)
            .agg(first_product)
            .select(*join_keys, "first.*")
        )
    age = months_elapsed("first_seen_date", "snapshot_date")
    return (
        daily_df.join(
            F.broadcast(products_df) if can_broadcast else products_df, list(join_keys)
        )
        .select(
            "snapshot_date",
            "product_key",
            *PRODUCT_COLUMNS,
            *offer_column_map.values(),
            "first_seen_date",
            age.alias(AGE_COLUMN),
            age_bucket(age).alias("product_age_bucket"),
            "daily_discount_pct",
            "source_row_count",
        )
        .where(has_valid_age())
    )


def register_lifecycle_view(
    source_df: DataFrame, dim_product_df: DataFrame, view_name: str = LIFECYCLE_VIEW
) -> DataFrame:
    """Create or replace a session-scoped temp view of `product_lifecycle` and return it."""
    product_lifecycle(source_df, dim_product_df).createOrReplaceTempView(view_name)
    return source_df.sparkSession.table(view_name)


def lifecycle_stage_summary(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, mean discount and mean price per age bucket."""
    aggs = fact_aggregates(warehouse)
    return (
        warehouse[FACT.name]
        .where(has_valid_age())
        .groupBy(age_bucket(F.col(AGE_COLUMN)).alias("product_age_bucket"))
        .agg(
            aggs.count().alias("snapshot_count"),
            aggs.mean("discount_pct").rounded(METRIC_TYPE).alias("avg_discount_pct"),
            aggs.mean("current_price_usd").rounded(AMOUNT_TYPE).alias("avg_price_usd"),
        )
    )


def _phase_means(
    aggs: Aggregates, measure: str, phase_bounds: tuple[int, int]
) -> tuple[Ratio, Ratio]:
    age, (max_early_age, min_late_age) = F.col(AGE_COLUMN), phase_bounds
    return aggs.mean(measure, age <= max_early_age), aggs.mean(
        measure, age >= min_late_age
    )


def early_late_erosion(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Compare mean discount and price between the early and late lifecycle phases."""
    aggs = fact_aggregates(warehouse)
    early_discount, late_discount = _phase_means(
        aggs, "discount_pct", DISCOUNT_PHASE_BOUNDS
    )
    early_price, late_price = _phase_means(
        aggs, "current_price_usd", PRICE_PHASE_BOUNDS
    )
    metrics = {
        "early_discount_pct": early_discount,
        "late_discount_pct": late_discount,
        "discount_change_pp": late_discount - early_discount,
        "discount_change_pct": late_discount.percent_change_from(early_discount),
        "early_price_usd": early_price,
        "late_price_usd": late_price,
        "price_change_usd": late_price - early_price,
        "price_change_pct": late_price.percent_change_from(early_price),
    }
    metric_cols = [
        metric.rounded(AMOUNT_TYPE).alias(name) for name, metric in metrics.items()
    ]
    return warehouse[FACT.name].where(has_valid_age()).agg(*metric_cols)


def _price_index(warehouse: Mapping[str, DataFrame], age_filter: Column) -> DataFrame:
    aggs = fact_aggregates(warehouse)
    totals_df = aggregate_fact_totals(
        warehouse,
        ["product_category", AGE_COLUMN],
        age_filter & aggs.has("current_price_usd", "launch_price_usd"),
        snapshot_count=aggs.count(),
        current_sum=aggs.sum("current_price_usd"),
        launch_sum=aggs.sum("launch_price_usd"),
    )
    price_index = percentage(F.col("current_sum"), F.col("launch_sum")).rounded(
        AMOUNT_TYPE
    )
    return totals_df.select(
        "product_category",
        AGE_COLUMN,
        "snapshot_count",
        price_index.alias("price_index"),
    )


def lifecycle_price_index(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return summed current prices as a percentage of summed launch prices, per category and age."""
    return _price_index(warehouse, has_valid_age())


def category_retention_gap(
    warehouse: Mapping[str, DataFrame], age: int = 36
) -> DataFrame:
    """Return each category's price index at the given age and its gap to the highest index."""
    price_index = F.col("price_index")
    gap = (F.max(price_index).over(global_window()) - price_index).cast(AMOUNT_TYPE)
    price_index_df = _price_index(warehouse, F.col(AGE_COLUMN) == age)
    return price_index_df.select(
        "product_category", price_index, gap.alias("gap_to_best")
    )


def rolling_discount(warehouse: Mapping[str, DataFrame], months: int = 3) -> DataFrame:
    """Return the mean discount per category and age, with a trailing mean over `months` months.

    The rolling mean is weighted by row count, so ages with no rows contribute nothing.
    """
    aggs = fact_aggregates(warehouse)
    age_totals_df = aggregate_fact_totals(
        warehouse,
        ["product_category", AGE_COLUMN],
        has_valid_age() & aggs.has("discount_pct"),
        **aggs.mean_parts("discount_pct"),
    )
    rolling_window = (
        Window.partitionBy("product_category")
        .orderBy(AGE_COLUMN)
        .rangeBetween(1 - months, 0)
    )
    mean_discount = mean_of("discount_pct")
    rolling_mean = mean_discount.pooled().over(rolling_window)
    return age_totals_df.select(
        "product_category",
        AGE_COLUMN,
        mean_discount.rounded(METRIC_TYPE).alias("avg_discount_pct"),
        rolling_mean.denominator.alias("rolling_row_count"),
        rolling_mean.rounded(METRIC_TYPE).alias("rolling_discount_pct"),
    )
