"""Time for products to reach a discount threshold, computed from the typed source data.

Durations start at a product's first appearance in the data, which may differ from its launch date.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricetide.frames import alias_columns
from pricetide.functions.exact import mean
from pricetide.functions.periods import months_elapsed
from pricetide.functions.predicates import all_not_null
from pricetide.schema import DIM_PRODUCT, FACT, METRIC_TYPE, PRODUCT_COLUMNS

MARKDOWN_THRESHOLD_PCT = 20


def _daily_discount() -> Column:
    """Average the discount across platforms and conditions, rounding so that 19.995 counts as 20."""
    return mean("discount_pct").rounded(METRIC_TYPE)


def _month_statistics(months: Column) -> list[Column]:
    """Build aggregate expressions for model counts and the median months to markdown.

    Spark's median keeps a counter per distinct value, so its state is bounded by the date range.
    """
    return alias_columns(
        model_count=F.count("*"),
        reached_model_count=F.count(months),
        first_month_model_count=F.count_if(months == 0),
        median_months=F.median(months).cast(DecimalType(10, 1)),
    )


def product_days(
    history_df: DataFrame,
    threshold: int = MARKDOWN_THRESHOLD_PCT,
    key_cols: Sequence[str] = PRODUCT_COLUMNS,
) -> DataFrame:
    """Flag whether each product's daily mean discount reaches the threshold. Supports streaming."""
    meets_threshold = _daily_discount() >= threshold
    return history_df.groupBy(*key_cols, "date").agg(
        meets_threshold.alias("is_marked_down")
    )


def compute_markdown_milestones(
    daily_df: DataFrame, key_cols: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Return each product's first-seen, first markdown and last-seen dates from `product_days`."""
    return daily_df.groupBy(*key_cols).agg(
        F.min("date").alias("first_seen_date"),
        F.min(F.when(F.col("is_marked_down"), F.col("date"))).alias("markdown_date"),
        F.max("date").alias("last_seen_date"),
    )


def markdown_date_column(threshold: int) -> str:
    """Return the output column name for the first markdown date."""
    return f"first_{threshold}pct_discount_date"


def add_milestone_metrics(
    milestones_df: DataFrame, threshold: int = MARKDOWN_THRESHOLD_PCT
) -> DataFrame:
    """Add durations and a status to the output of `compute_markdown_milestones`.

    The markdown date and duration column names include the threshold.
    """
    first_seen_date = F.col("first_seen_date")
    markdown_date = F.col("markdown_date")
    status = F.when(markdown_date.isNotNull(), f"Reached {threshold}%").otherwise(
        f"Never reached {threshold}% Discount"
    )
    return milestones_df.select(
        *PRODUCT_COLUMNS,
        first_seen_date,
        markdown_date.alias(markdown_date_column(threshold)),
        F.datediff(markdown_date, first_seen_date).alias(
            f"day_to_{threshold}pct_discount"
        ),
        months_elapsed(first_seen_date, markdown_date).alias(
            f"month_to_{threshold}pct_discount"
        ),
        status.alias("markdown_status"),
    )


def time_to_discount(
    history_df: DataFrame, threshold: int = MARKDOWN_THRESHOLD_PCT
) -> DataFrame:
    """Return days and months until each product first reaches the threshold, or null if it never does."""
    metrics_df = add_milestone_metrics(
        compute_markdown_milestones(product_days(history_df, threshold)), threshold
    )
    return metrics_df.orderBy(f"month_to_{threshold}pct_discount", *PRODUCT_COLUMNS)


def median_months_to_discount(
    history_df: DataFrame, threshold: int = MARKDOWN_THRESHOLD_PCT
) -> DataFrame:
    """Return the exact median months to the threshold among products that reach it."""
    months = months_elapsed("first_seen_date", "markdown_date")
    return compute_markdown_milestones(product_days(history_df, threshold)).agg(
        *_month_statistics(months)
    )


def median_months_in_fact(
    warehouse: Mapping[str, DataFrame], threshold: int = MARKDOWN_THRESHOLD_PCT
) -> DataFrame:
    """Compute `median_months_to_discount` from the fact table for products in the dimension."""
    key_cols = [DIM_PRODUCT.key]
    fact_df = warehouse[FACT.name].withColumnRenamed("date_key", "date")
    milestones_df = compute_markdown_milestones(
        product_days(fact_df, threshold, key_cols), key_cols
    )
    matched_df = milestones_df.join(warehouse[DIM_PRODUCT.name], key_cols, "left_semi")
    return matched_df.agg(
        *_month_statistics(months_elapsed("first_seen_date", "markdown_date"))
    )


def markdown_ladder(
    history_df: DataFrame, thresholds: Sequence[int] = (10, 20, 30, 40)
) -> DataFrame:
    """Return product counts and median months to markdown per category and threshold.

    A single threshold is uninformative when most products start above it or never reach it. All
    thresholds are evaluated in one pass.
    """
    daily_df = history_df.groupBy(*PRODUCT_COLUMNS, "date").agg(
        _daily_discount().alias("discount")
    )

    def build_threshold_struct(threshold: int) -> Column:
        markdown_date = F.min(F.when(F.col("discount") >= threshold, F.col("date")))
        months = months_elapsed(F.min("date"), markdown_date)
        return F.struct(*alias_columns(threshold_pct=F.lit(threshold), months=months))

    return (
        daily_df.groupBy(*PRODUCT_COLUMNS)
        .agg(F.array(*map(build_threshold_struct, thresholds)).alias("rungs"))
        .select("product_category", F.inline("rungs"))
        .groupBy("product_category", "threshold_pct")
        .agg(*_month_statistics(F.col("months")))
    )


def markdown_survival(
    history_df: DataFrame, threshold: int = MARKDOWN_THRESHOLD_PCT
) -> DataFrame:
    """Estimate the share of products not yet marked down per category and age (Kaplan-Meier).

    Products that never reach the threshold are right-censored at their last-seen date, so newer
    products do not make markdowns look earlier or rarer than they are.
    """
    milestones_df = compute_markdown_milestones(
        product_days(
            history_df.where(all_not_null("date", *PRODUCT_COLUMNS)), threshold
        )
    )
    duration = months_elapsed(
        "first_seen_date", F.coalesce("markdown_date", "last_seen_date")
    )
    exit_counts_df = milestones_df.groupBy(
        "product_category", duration.alias("age_month")
    ).agg(
        F.count("markdown_date").alias("marked_down"),
        F.count_if(~all_not_null("markdown_date")).alias("censored"),
    )
    category_window = Window.partitionBy("product_category")
    exit_count = F.col("marked_down") + F.col("censored")
    at_risk = F.sum(exit_count).over(category_window.orderBy(F.desc("age_month")))
    conditional_survival = 1 - F.col("marked_down") / F.col("at_risk")
    return exit_counts_df.select(
        "product_category",
        "age_month",
        at_risk.alias("at_risk"),
        "marked_down",
        "censored",
    ).withColumn(
        "surviving_share",
        F.product(conditional_survival).over(category_window.orderBy("age_month")),
    )
