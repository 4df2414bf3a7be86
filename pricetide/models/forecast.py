"""Forecasts of each category's monthly mean discount, backtested on the latest months."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.exact import mean
from pricetide.functions.periods import month_from_index, month_index
from pricetide.functions.predicates import all_not_null
from pricetide.workspace import materialize

# Half-life, in months, of the exponential weights used to estimate the current level.
LEVEL_HALF_LIFE = 4
# Damping factor applied to the trend for each additional month ahead.
TREND_DAMPING = 0.8
# Minimum observed months for the 13-month moving average to be a valid trend estimate.
MIN_MONTHS_PER_YEAR = 10


def _with_seasonal_component(training_df: DataFrame) -> DataFrame:
    """Add `seasonal`, each calendar month's mean deviation from the centered moving average.

    The estimate is shrunk toward zero by counting one extra year with zero deviation.
    """
    rolling_window = (
        Window.partitionBy("product_category").orderBy("month").rangeBetween(-6, 6)
    )
    has_enough_months = F.count("*").over(rolling_window) >= MIN_MONTHS_PER_YEAR
    deviation = F.when(
        has_enough_months, F.col("discount") - F.avg("discount").over(rolling_window)
    )
    season_window = Window.partitionBy("product_category", "month_of_year")
    seasonal = F.sum("deviation").over(season_window) / (
        F.count("deviation").over(season_window) + 1
    )
    return training_df.withColumns(
        {"deviation": deviation, "month_of_year": F.col("month") % 12}
    ).withColumn("seasonal", F.coalesce(seasonal, F.lit(0.0)))


def _estimate_level_and_trend(training_df: DataFrame) -> DataFrame:
    """Estimate each category's recent level and long-run slope from deseasonalized discounts."""
    months_ago = F.max("month").over(Window.partitionBy("product_category")) - F.col(
        "month"
    )
    deseasonalized = F.col("discount") - F.col("seasonal")
    weight = F.col("weight")
    return (
        training_df.withColumn("weight", F.pow(0.5, months_ago / LEVEL_HALF_LIFE))
        .groupBy("product_category")
        .agg(
            F.count("*").alias("training_months"),
            F.avg("discount").alias("baseline_discount_pct"),
            (F.sum(weight * deseasonalized) / F.sum(weight)).alias("level"),
            (F.sum(weight * F.col("month")) / F.sum(weight)).alias("level_month"),
            F.coalesce(F.regr_slope(deseasonalized, "month"), F.lit(0.0)).alias(
                "slope"
            ),
        )
    )


def forecast_discounts(
    history: DataFrame, horizon: int = 6, min_training_months: int = 24
) -> DataFrame:
    """Hold out the latest `horizon` months and return their forecasts alongside the actuals.

    Each forecast is the sum of the recent level, a damped trend and a seasonal component. The
    baseline for comparison is the category's unweighted mean over the training months.
    """
    monthly_discounts = materialize(
        history.where(all_not_null("date", "product_category", "discount_pct"))
        .groupBy("product_category", month_index("date").alias("month"))
        .agg(mean("discount_pct").as_double().alias("discount"))
    )
    (latest_month,) = monthly_discounts.agg(
        F.coalesce(F.max("month"), F.lit(0))
    ).first()
    test_months = list(range(latest_month - horizon + 1, latest_month + 1))

    training_df = _with_seasonal_component(
        monthly_discounts.where(F.col("month") < test_months[0])
    )
    seasonal_effects = training_df.select(
        "product_category", "month_of_year", "seasonal"
    ).distinct()
    months_ahead = F.col("month") - F.col("level_month")
    damped_months = (
        TREND_DAMPING * (1 - F.pow(TREND_DAMPING, months_ahead)) / (1 - TREND_DAMPING)
    )
    forecast = (
        F.col("level")
        + F.col("slope") * damped_months
        + F.coalesce("seasonal", F.lit(0.0))
    )
    return (
        _estimate_level_and_trend(training_df)
        .where(F.col("training_months") >= min_training_months)
        .withColumn("month", F.explode(F.lit(test_months)))
        .withColumn("month_of_year", F.col("month") % 12)
        .join(seasonal_effects, ["product_category", "month_of_year"], "left")
        .join(monthly_discounts, ["product_category", "month"], "left")
        .select(
            "product_category",
            month_from_index(F.col("month")).alias("month_start"),
            F.col("discount").alias("actual_discount_pct"),
            forecast.alias("forecast_discount_pct"),
            "baseline_discount_pct",
        )
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and baseline over months with actuals."""

    def mae(column: str) -> Column:
        return F.avg(F.abs(F.col(column) - F.col("actual_discount_pct")))

    return forecasts.agg(
        mae("forecast_discount_pct").alias("model_mae"),
        mae("baseline_discount_pct").alias("baseline_mae"),
    )
