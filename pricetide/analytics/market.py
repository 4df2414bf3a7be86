"""Price and discount metrics by model, marketplace and month, computed from the typed source data.

Labels are compared as stored and rows are not deduplicated. Apply `clean_observations` to the
source first to merge labels that differ only in leading or trailing spaces.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.functions.exact import mean, mean_of, percentage, total
from pricetide.functions.periods import month_start
from pricetide.functions.predicates import all_non_empty, all_not_null
from pricetide.functions.sums import Aggregates
from pricetide.operators.listings import listing_window, with_listing_hash
from pricetide.operators.ranking import top_dense_ranks
from pricetide.operators.spellings import matches_label, canonicalize_labels
from pricetide.schema import (
    AMOUNT_TYPE,
    METRIC_TYPE,
    LISTING_COLUMNS,
    MAIN_PLATFORMS,
    PRODUCT_COLUMNS,
)


def _column_prefix(platform: str) -> str:
    return re.sub(r"\W+", "_", platform.lower())


def _monthly_listing_prices(history_df: DataFrame) -> DataFrame:
    """Return the rounded mean of positive prices per listing and month."""
    return (
        history_df.where(
            all_not_null("date", *LISTING_COLUMNS) & (F.col("current_price_usd") > 0)
        )
        .groupBy(*LISTING_COLUMNS, month_start("date").alias("month_start"))
        .agg(mean("current_price_usd").rounded(AMOUNT_TYPE).alias("price"))
    )


def dataset_profile(
    history_df: DataFrame, models: DataFrame | None = None
) -> DataFrame:
    """Return the row count, date range and distinct category, model and platform counts.

    Models are counted by name only. Pass `models` if `history_df` is pre-aggregated without them.
    """
    # Multiple distinct counts expand the input rows, so count the high-cardinality model names
    # separately and the other two labels over their few combinations. No column is scanned twice.
    model_count_df = (models or history_df).agg(F.count_distinct("model_name"))
    category_platform_df = history_df.groupBy("product_category", "platform").agg(
        *alias_columns(
            rows=Aggregates(history_df).count(),
            first_date=F.min("date"),
            last_date=F.max("date"),
        )
    )
    return category_platform_df.agg(
        total("rows").alias("total_rows"),
        F.min("first_date").alias("begin_date"),
        F.max("last_date").alias("end_date"),
        F.count_distinct("product_category").alias("total_category"),
        model_count_df.scalar().alias("total_models"),
        F.count_distinct("platform").alias("total_platforms"),
    )


def top_discounted_models(
    history_df: DataFrame, max_rank: int = 10, min_observations: int | None = None
) -> DataFrame:
    """Dense-rank products by rounded mean discount, highest first, and keep ranks up to `max_rank`.

    If `min_observations` is set, products with fewer observations are dropped before ranking and
    the result includes `observation_count`.
    """
    aggs = Aggregates(history_df)
    models = (
        history_df.where(aggs.has("discount_pct"))
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            aggs.count().alias("observation_count"),
            aggs.mean("discount_pct").rounded(METRIC_TYPE).alias("avg_discount_pct"),
        )
    )
    if min_observations is None:
        models = models.drop("observation_count")
    else:
        models = models.where(F.col("observation_count") >= min_observations)
    label = F.concat_ws(
        " - ", *(F.coalesce(name, F.lit("")) for name in PRODUCT_COLUMNS)
    )
    return (
        top_dense_ranks(models, "avg_discount_pct", max_rank, "discount_rank")
        .select(label.alias("model_label"), *models.columns, "discount_rank")
        .orderBy("discount_rank", "model_name", "product_category")
    )


def platform_comparison(
    history_df: DataFrame, platforms: Sequence[str] = MAIN_PLATFORMS
) -> DataFrame:
    """Return mean price, mean discount and row count per category and condition, pivoted by platform."""
    platform_filters = {
        _column_prefix(name): F.col("platform") == name for name in platforms
    }
    metric_builders = {
        "avg_price": lambda predicate: mean_of("current_price_usd")
        .pooled(predicate)
        .rounded(METRIC_TYPE),
        "avg_discount_pct": lambda predicate: mean_of("discount_pct")
        .pooled(predicate)
        .rounded(METRIC_TYPE),
        "count": lambda predicate: total("rows", predicate),
    }
    metric_cols = [
        build_metric(predicate).alias(f"{prefix}_{suffix}")
        for suffix, build_metric in metric_builders.items()
        for prefix, predicate in platform_filters.items()
    ]
    group_cols = ["product_category", "condition"]
    aggs = Aggregates(history_df)
    partial_aggs = alias_columns(
        rows=aggs.count(), **aggs.mean_parts("current_price_usd", "discount_pct")
    )
    platform_totals_df = history_df.groupBy(*group_cols, "platform").agg(*partial_aggs)
    return (
        platform_totals_df.groupBy(*group_cols).agg(*metric_cols).orderBy(*group_cols)
    )


def platform_same_day_gap(
    history_df: DataFrame, platforms: tuple[str, str] = MAIN_PLATFORMS
) -> DataFrame:
    """Compare two platforms' lowest prices for the same product, condition and day.

    The gap is the first platform's price minus the second's.
    """
    price = F.col("current_price_usd")
    first_price, second_price = (
        F.min(F.when(F.col("platform") == name, price)) for name in platforms
    )
    is_valid = all_not_null("date", *PRODUCT_COLUMNS, "condition") & (price > 0)
    daily_gaps_df = (
        history_df.where(is_valid & F.col("platform").isin(*platforms))
        .groupBy("date", *PRODUCT_COLUMNS, "condition")
        .agg((first_price - second_price).alias("gap"))
        .where(all_not_null("gap"))
    )
    first_prefix, second_prefix = map(_column_prefix, platforms)
    gap = F.col("gap")
    return daily_gaps_df.groupBy("product_category", "condition").agg(
        F.count("*").alias("pair_count"),
        F.count_distinct("model_name").alias("model_count"),
        F.count_if(gap < 0).alias(f"{first_prefix}_cheaper_count"),
        F.count_if(gap > 0).alias(f"{second_prefix}_cheaper_count"),
        F.count_if(gap == 0).alias("equal_count"),
        mean(gap).rounded(AMOUNT_TYPE).alias("avg_gap_usd"),
    )


def condition_price_gap(
    history_df: DataFrame, base_condition: str = "New"
) -> DataFrame:
    """Return a price index per category and condition, where `base_condition` is 100.

    Mean prices are compared only within the same product, platform and month, because an unmatched
    mean would mostly reflect that used items are older models. Spelling variants of a category or
    condition are mapped to the canonical label.
    """
    join_keys = (*PRODUCT_COLUMNS, "platform", "month_start")
    canonical_df = canonicalize_labels(history_df, "product_category", "condition")
    prices_df = _monthly_listing_prices(
        canonical_df.where(all_non_empty(*LISTING_COLUMNS))
    )
    is_base = matches_label("condition", base_condition)
    base_prices_df = prices_df.where(is_base).select(
        *join_keys, F.col("price").alias("base_price")
    )
    return (
        prices_df.where(~is_base)
        .join(base_prices_df, list(join_keys))
        .groupBy("product_category", "condition")
        .agg(
            F.count("*").alias("comparison_count"),
            F.count_if(F.col("price") >= F.col("base_price")).alias(
                "not_cheaper_count"
            ),
            percentage(F.sum("price"), F.sum("base_price"))
            .rounded(AMOUNT_TYPE)
            .alias("price_index"),
        )
    )


def monthly_means(history_df: DataFrame) -> DataFrame:
    """Return the rounded mean price and discount per category and month. Supports streaming."""
    aggs = Aggregates(history_df)
    return history_df.groupBy(
        "product_category", month_start("date").alias("month_start")
    ).agg(
        aggs.mean("current_price_usd")
        .rounded(METRIC_TYPE)
        .alias("avg_current_price_usd"),
        aggs.mean("discount_pct").rounded(METRIC_TYPE).alias("avg_discount_pct"),
    )


def add_month_over_month_changes(monthly_df: DataFrame) -> DataFrame:
    """Add changes since the previous observed month to `monthly_means` output, even across gaps."""
    month_window = Window.partitionBy("product_category").orderBy("month_start")
    price = F.col("avg_current_price_usd")
    discount = F.col("avg_discount_pct")
    previous_price = F.lag(price).over(month_window)
    return monthly_df.withColumns(
        {
            "price_mom_pct": percentage(price - previous_price, previous_price).rounded(
                METRIC_TYPE
            ),
            "discount_mom_change_pp": (
                discount - F.lag(discount).over(month_window)
            ).cast(METRIC_TYPE),
        }
    )


def monthly_price_change(history_df: DataFrame) -> DataFrame:
    """Return monthly means and changes per category. Null dates form a month that sorts first."""
    return add_month_over_month_changes(monthly_means(history_df)).orderBy(
        "product_category", "month_start"
    )


def matched_monthly_price_change(history_df: DataFrame) -> DataFrame:
    """Return the month-over-month price change for listings priced in both months.

    Unlike a category's mean price, this metric is unaffected by product launches and retirements.
    """
    month_window = listing_window("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    price = F.col("price")
    previous_price = F.col("price_before")
    change_pct = percentage(F.sum(price - previous_price), F.sum(previous_price))
    return (
        with_listing_hash(_monthly_listing_prices(history_df))
        .withColumn(
            "price_before", F.when(is_consecutive, F.lag(price).over(month_window))
        )
        .groupBy("product_category", "month_start")
        .agg(
            F.count("*").alias("listing_count"),
            F.count(previous_price).alias("matched_listing_count"),
            F.count_if(price < previous_price).alias("cut_listing_count"),
            change_pct.rounded(AMOUNT_TYPE).alias("matched_change_pct"),
        )
    )
