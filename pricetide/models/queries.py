"""Named queries that run the models against a data folder."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricetide.models import (
    bootstrap,
    erosion,
    fixed_effects,
    forecast,
    offer_models,
    planning,
    segments,
)
from pricetide.sources.data_folder import DataFolder, create_scratch_store

logger = logging.getLogger(__name__)


def _publish_with_metrics(
    name: str, predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Publish predictions and their evaluation metrics in one transaction, and log the metrics."""
    store = create_scratch_store(predictions.sparkSession, name)
    with store.transaction() as transaction:
        transaction.replace("predictions", predictions)
        transaction.replace("quality", evaluate(transaction["predictions"]))
    logger.info(
        "%s, published in %s: %s",
        name,
        store.root,
        store.read("quality").first().asDict(),
    )
    return store.read("predictions")


def event_lift_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each controlled event lift."""
    return bootstrap.event_lift_confidence(DataFolder(spark, data_dir).history())


def event_lift_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's event lift with listing and month fixed effects."""
    return fixed_effects.event_lift_fixed_effects(DataFolder(spark, data_dir).history())


def constant_mix_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per category, controlling for product mix."""
    return fixed_effects.constant_mix_price_index(DataFolder(spark, data_dir).history())


def price_erosion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the monthly rate of erosion from launch price per category and condition."""
    return erosion.price_erosion_fit(DataFolder(spark, data_dir).warehouse())


def markdown_phase_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product age at which each category's discount curve changes slope."""
    return erosion.markdown_phase_onset(DataFolder(spark, data_dir).warehouse())


def product_erosion_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by how their discount grows with age."""
    return segments.product_erosion_segments(DataFolder(spark, data_dir).warehouse())


def discount_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the discount of each offer from 2025 on, training on earlier years."""
    predictions, baseline = offer_models.predict_discounts(
        DataFolder(spark, data_dir).history()
    )
    return _publish_with_metrics(
        "discount_prediction",
        predictions,
        lambda df: offer_models.evaluate_discount_model(df, baseline),
    ).drop("actual_variance")


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the stockout probability of each offer from 2025 on, training on earlier years."""
    predictions, baseline = offer_models.predict_stockouts(
        DataFolder(spark, data_dir).history()
    )
    return _publish_with_metrics(
        "stockout_risk",
        predictions,
        lambda df: offer_models.evaluate_stockout_model(df, baseline),
    )


def category_discount_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's mean discount for the latest six months from earlier months."""
    forecasts = forecast.forecast_discounts(DataFolder(spark, data_dir).history())
    published = _publish_with_metrics(
        "category_discount_forecast", forecasts, forecast.forecast_error
    )
    return published.drop("baseline_discount_pct")


def promotion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend promotion timing per category and allocate the sale event budget."""
    return planning.promotion_plan(DataFolder(spark, data_dir).warehouse())
