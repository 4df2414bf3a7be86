"""Raw discount lift of sale events, computed from the warehouse tables.

Lift is the mean discount of event rows minus that of non-event rows. It does not control for
confounders; see `promotions` for the like-for-like comparison.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.analytics.star import (
    fact_aggregates,
    aggregate_fact_totals,
    is_sale_event,
)
from pricetide.functions.exact import Mean, mean_of, share_of, total
from pricetide.operators.ranking import global_window
from pricetide.schema import AMOUNT_TYPE, METRIC_TYPE


def _aggregate_event_totals(
    warehouse: Mapping[str, DataFrame], by: Sequence[str]
) -> DataFrame:
    aggs = fact_aggregates(warehouse)
    partial_aggs = aggs.mean_parts("discount_pct")
    return aggregate_fact_totals(
        warehouse, [*by, "sale_event_name"], aggs.has("discount_pct"), **partial_aggs
    )


def _lift_columns(event_mean: Mean, baseline_mean: Mean) -> list[Column]:
    return [
        event_mean.rounded(METRIC_TYPE).alias("event_discount_pct"),
        baseline_mean.rounded(METRIC_TYPE).alias("non_event_discount_pct"),
        (event_mean - baseline_mean).rounded(AMOUNT_TYPE).alias("event_lift_pp"),
    ]


def _compute_overall_event_lift(
    warehouse: Mapping[str, DataFrame], by: Sequence[str]
) -> DataFrame:
    mean_discount = mean_of("discount_pct")
    return (
        _aggregate_event_totals(warehouse, by)
        .groupBy(*by)
        .agg(
            total(mean_discount.denominator, is_sale_event()).alias("event_rows"),
            total(mean_discount.denominator, ~is_sale_event()).alias("non_event_rows"),
            *_lift_columns(
                mean_discount.pooled(is_sale_event()),
                mean_discount.pooled(~is_sale_event()),
            ),
        )
    )


def _compute_lift_per_event(
    warehouse: Mapping[str, DataFrame], by: Sequence[str]
) -> DataFrame:
    mean_discount = mean_of("discount_pct")
    baseline_mean = mean_discount.pooled(~is_sale_event()).over(
        Window.partitionBy(*by) if by else global_window()
    )
    lift_df = _aggregate_event_totals(warehouse, by).select(
        *by,
        "sale_event_name",
        mean_discount.denominator.alias("event_rows"),
        *_lift_columns(mean_discount, baseline_mean),
    )
    return lift_df.where(is_sale_event())


def event_lift_overall(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the combined lift of all sale events."""
    return _compute_overall_event_lift(warehouse, by=[])


def event_lift_by_category(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the combined lift of all sale events per category."""
    return _compute_overall_event_lift(warehouse, by=["product_category"])


def event_lift_by_event(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return each event's lift over the global non-event baseline and its gap to the highest lift."""
    lift = F.col("event_lift_pp")
    gap = (F.max(lift).over(global_window()) - lift).cast(AMOUNT_TYPE)
    return _compute_lift_per_event(warehouse, by=[]).withColumn("gap_to_best_pp", gap)


def event_lift_by_platform(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return each event's lift per platform, relative to that platform's non-event baseline."""
    return _compute_lift_per_event(warehouse, by=["platform_name"])


def event_coverage(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the percentage of fact rows in a sale event, including rows without a discount."""
    total_count = total("rows")
    event_count = total("rows", is_sale_event())
    return aggregate_fact_totals(
        warehouse, ["sale_event_name"], rows=fact_aggregates(warehouse).count()
    ).agg(
        total_count.alias("snapshot_count"),
        event_count.alias("event_rows"),
        share_of(event_count, total_count)
        .rounded(METRIC_TYPE)
        .alias("event_coverage_pct"),
    )
