"""Recommend promotion timing per category and allocate the sale event budget."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.analytics.star import (
    AGE_COLUMN,
    aggregate_fact_totals,
    has_valid_age,
    is_sale_event,
)
from pricetide.functions.periods import age_bucket
from pricetide.functions.predicates import all_not_null
from pricetide.models.erosion import discount_moments, fit_knees
from pricetide.operators.ranking import global_window
from pricetide.workspace import materialize

MARKET_COLUMNS = ("product_category", "platform_name")
PLACEMENT_COLUMNS = (*MARKET_COLUMNS, "sale_event_name")

PROMOTE = "promote from onset"
HOLD = "hold premium price"
UNDECIDED = "too little history"


def _sum_moments(moments: DataFrame, *group_cols: str) -> DataFrame:
    return moments.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in discount_moments())
    )


def _recommend_timing(moments: DataFrame, steep_slope_pp: float) -> DataFrame:
    knees = fit_knees(_sum_moments(moments, "product_category", AGE_COLUMN))
    slope_after = F.col("slope_after_pp")
    is_steep = (slope_after > F.col("slope_before_pp")) & (
        slope_after >= steep_slope_pp
    )
    return knees.select(
        "product_category",
        F.when(is_steep, PROMOTE)
        .when(~is_steep, HOLD)
        .otherwise(UNDECIDED)
        .alias("strategy"),
        F.when(is_steep, F.col("onset_age_month")).alias("promote_from_age_month"),
        slope_after.alias("late_erosion_pp_per_month"),
    )


def _estimate_placement_lift(moments: DataFrame) -> DataFrame:
    """Estimate each placement's lift and its standard error.

    The baseline is the non-event rows in the same market and age bucket.
    """
    bucketed = _sum_moments(
        moments.withColumn("stage", age_bucket(F.col(AGE_COLUMN))),
        *PLACEMENT_COLUMNS,
        "stage",
    )
    market_window = Window.partitionBy(*MARKET_COLUMNS)
    stratum_window = Window.partitionBy(*MARKET_COLUMNS, "stage")
    baseline_count, baseline_sum, baseline_sum_sq = (
        F.sum(F.when(~is_sale_event(), F.col(name))).over(stratum_window)
        for name in discount_moments()
    )
    row_count = F.col("rows")
    variance = F.try_divide(
        F.abs(baseline_sum_sq - baseline_sum**2 / baseline_count), baseline_count - 1
    )
    with_excess = bucketed.withColumn(
        "market_rows", F.sum(row_count).over(market_window)
    ).withColumns(
        {
            "excess": F.col("discount_sum") - row_count * baseline_sum / baseline_count,
            "excess_variance": variance * (row_count + row_count**2 / baseline_count),
        }
    )
    return (
        with_excess.where(is_sale_event() & all_not_null("excess_variance"))
        .groupBy(*PLACEMENT_COLUMNS, "market_rows")
        .agg(
            F.sum(row_count).alias("event_rows"),
            (F.sum("excess") / F.sum(row_count)).alias("event_lift_pp"),
            (F.sqrt(F.sum("excess_variance")) / F.sum(row_count)).alias(
                "lift_standard_error"
            ),
        )
    )


def promotion_plan(
    warehouse: Mapping[str, DataFrame],
    steep_slope_pp: float = 0.5,
    z_score: float = 2.0,
) -> DataFrame:
    """Return one recommendation per category, platform and sale event, largest budget share first.

    Timing: recommend promoting a category from the onset of its markdown phase if its discount
    then grows faster than before and by at least `steep_slope_pp` per month. Otherwise recommend
    holding the price.

    Budget: shares sum to 100. Each is proportional to the market's observation count times the
    lower confidence bound of the event's lift (the lift minus `z_score` standard errors, floored
    at 0). The warehouse has no sales or margins, so this ranks promotional response, not profit.
    """
    is_valid = has_valid_age() & all_not_null("discount_pct")
    moments = materialize(
        aggregate_fact_totals(
            warehouse, [*PLACEMENT_COLUMNS, AGE_COLUMN], is_valid, **discount_moments()
        )
    )
    lower_bound = F.col("event_lift_pp") - z_score * F.col("lift_standard_error")
    dependable_lift = F.greatest(lower_bound, F.lit(0.0))
    weight = dependable_lift * F.col("market_rows")
    budgets = _estimate_placement_lift(moments).select(
        *PLACEMENT_COLUMNS,
        "market_rows",
        "event_rows",
        "event_lift_pp",
        dependable_lift.alias("dependable_lift_pp"),
        F.try_divide(100 * weight, F.sum(weight).over(global_window())).alias(
            "budget_share_pct"
        ),
    )
    return (
        budgets.fillna(0.0, "budget_share_pct")
        .join(_recommend_timing(moments, steep_slope_pp), "product_category", "right")
        .orderBy(F.desc("budget_share_pct"), *PLACEMENT_COLUMNS)
    )
