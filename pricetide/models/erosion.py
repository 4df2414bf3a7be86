"""Regressions of price and discount on product age.

Age has low cardinality, so the fact table is aggregated by age in a single pass. Least squares on
these sufficient statistics gives the same fit as on the individual rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pricetide.analytics.star import AGE_COLUMN, aggregate_fact_totals, has_valid_age
from pricetide.frames import alias_columns
from pricetide.functions.predicates import all_not_null

# Minimum number of distinct ages on each side of a knee (the breakpoint of a piecewise fit).
AGES_PER_SIDE = 3
# Candidate knees tie if their squared errors differ by less than TIE_TOLERANCE times the minimum
# error, plus NOISE_TOLERANCE times the total variation to allow for floating-point error.
TIE_TOLERANCE = 1e-9
NOISE_TOLERANCE = 1e-12


def price_erosion_fit(
    warehouse: Mapping[str, DataFrame], horizon: int = 36
) -> DataFrame:
    """Fit an exponential decay of price relative to launch price, per category and condition.

    The model is log(current / launch) = intercept + slope * age. A `monthly_retention` of 0.99
    means the price drops 1% per month. The fit is null with fewer than two distinct ages.
    """
    group_keys = ["product_category", "condition_name"]
    current_price = F.col("current_price_usd")
    launch_price = F.col("launch_price_usd")
    age_totals = aggregate_fact_totals(
        warehouse,
        [*group_keys, AGE_COLUMN],
        has_valid_age() & (current_price > 0) & (launch_price > 0),
        rows=F.count("*"),
        log_sum=F.sum(
            F.log(current_price.cast("double") / launch_price.cast("double"))
        ),
    )
    row_count = F.col("rows")
    centered_age = F.col(AGE_COLUMN) - F.col("mean_age")
    window = Window.partitionBy(*group_keys)
    mean_age = F.sum(row_count * F.col(AGE_COLUMN)).over(window) / F.sum(
        row_count
    ).over(window)
    slope = F.when(
        F.count("*") > 1,
        F.sum(centered_age * F.col("log_sum")) / F.sum(row_count * centered_age**2),
    )
    intercept = F.sum("log_sum") / F.sum(row_count) - slope * F.max("mean_age")
    return (
        age_totals.withColumn("mean_age", mean_age)
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("row_count"),
            (100 * F.exp(intercept)).alias("initial_price_index"),
            F.exp(slope).alias("monthly_retention"),
            (100 * F.exp(intercept + slope * horizon)).alias(
                f"price_index_at_{horizon}"
            ),
        )
    )


def discount_moments() -> dict[str, Column]:
    """Return aggregate expressions for the count, sum and sum of squares of the discounts."""
    discount = F.col("discount_pct").cast("double")
    return {
        "rows": F.count(discount),
        "discount_sum": F.sum(discount),
        "discount_squares": F.sum(discount * discount),
    }


def _segment_sums(window: WindowSpec) -> Column:
    """Compute the regression sums for the segment on one side of a candidate knee.

    With d = age - knee and y = discount - mean, `distance` is sum(d), `squares` is sum(d^2) and
    `response` is sum(d * y). The first two are differences of large running sums, so they use exact
    decimal arithmetic to avoid catastrophic cancellation.
    """
    age = F.col(AGE_COLUMN).cast("decimal(10)")
    row_count = F.col("rows")
    centered_sum = F.col("excess")
    moments = (row_count, row_count * age, row_count * age * age)
    count, age_sum, age_sq_sum = (F.sum(moment).over(window) for moment in moments)
    return F.struct(
        *alias_columns(
            ages=F.count("*").over(window) - 1,
            distance=(age_sum - age * count).cast("double"),
            squares=(age_sq_sum - 2 * age * age_sum + age * age * count).cast("double"),
            response=F.sum(centered_sum * age).over(window)
            - age * F.sum(centered_sum).over(window),
        )
    )


def _fit_piecewise_linear(before: Column, after: Column) -> Column:
    """Compute the least-squares fit with a knee at the current age, from both `_segment_sums`.

    No row contributes to both segments, so each slope depends only on the intercept at the knee.
    Substituting the slopes into the remaining normal equation gives that intercept.
    """
    segments = (before, after)
    intercept = -sum(
        segment.distance * segment.response / segment.squares for segment in segments
    ) / (
        F.col("row_count")
        - sum(segment.distance**2 / segment.squares for segment in segments)
    )
    slopes = [
        (segment.response - intercept * segment.distance) / segment.squares
        for segment in segments
    ]
    explained_variation = sum(
        slope * segment.response for slope, segment in zip(slopes, segments)
    )
    fit = alias_columns(
        onset_age_month=F.col(AGE_COLUMN),
        discount_at_onset_pct=F.col("mean") + intercept,
        slope_before_pp=slopes[0],
        slope_after_pp=slopes[1],
        error=F.col("variation") - explained_variation,
    )
    return F.when(F.least(before.ages, after.ages) >= AGES_PER_SIDE, F.struct(*fit))


def fit_knees(age_moments: DataFrame) -> DataFrame:
    """Find the best two-segment linear fit of discount against age for each category.

    The input holds `discount_moments` per category and age. Ascending and descending running sums
    give the closed-form fit for every candidate knee at once.
    """
    window = Window.partitionBy("product_category")
    row_count = F.sum("rows").over(window)
    discount_sum = F.sum("discount_sum").over(window)
    mean = discount_sum / row_count
    centered_stats = {
        "row_count": row_count,
        "mean": mean,
        "variation": F.abs(
            F.sum("discount_squares").over(window) - mean * discount_sum
        ),
        "excess": F.col("discount_sum") - F.col("rows") * mean,
    }
    segments = {
        "before": _segment_sums(window.orderBy(AGE_COLUMN)),
        "after": _segment_sums(window.orderBy(F.desc(AGE_COLUMN))),
    }
    min_error = F.min("fit.error").over(window)
    tolerance = (
        F.abs(min_error) * TIE_TOLERANCE + (1 + F.col("variation")) * NOISE_TOLERANCE
    )
    return (
        age_moments.withColumns(centered_stats)
        .withColumns(segments)
        .withColumn("fit", _fit_piecewise_linear(F.col("before"), F.col("after")))
        .withColumn(
            "best_fit",
            F.when(F.col("fit.error") <= min_error + tolerance, F.col("fit")),
        )
        .groupBy("product_category", "row_count")
        .agg(F.min("best_fit").alias("earliest"))
        .select("product_category", "row_count", "earliest.*")
        .drop("error")
    )


def markdown_phase_onset(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the age at which each category's discount trend changes, and the slope on each side.

    The onset is the knee of the continuous two-segment linear fit with the lowest squared error.
    Ties resolve to the earliest age. The onset is null for categories with too few distinct ages.
    """
    is_valid = has_valid_age() & all_not_null("discount_pct")
    age_moments = aggregate_fact_totals(
        warehouse, ["product_category", AGE_COLUMN], is_valid, **discount_moments()
    )
    return fit_knees(age_moments)
