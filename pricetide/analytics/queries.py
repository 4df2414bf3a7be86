"""Named analytics queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics import (
    availability,
    event_lift,
    lifecycle,
    markdowns,
    market,
    overview,
    promotions,
    sketches,
)
from pricetide.operators.cleaning import clean_observations
from pricetide.schema import DIM_PRODUCT
from pricetide.sources.data_folder import DataFolder, publish_to_new_store

MIN_ESTABLISHED_OBSERVATIONS = 100


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and distinct category, model and platform counts."""
    return market.dataset_profile(DataFolder(spark, data_dir).history())


def top_discounted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products ranked in the top ten by mean discount."""
    return market.top_discounted_models(DataFolder(spark, data_dir).history())


def top_discounted_established_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ranks by mean discount among products with at least 100 observations."""
    history = DataFolder(spark, data_dir).history()
    return market.top_discounted_models(
        history, min_observations=MIN_ESTABLISHED_OBSERVATIONS
    )


def platform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two main marketplaces by category and condition."""
    return market.platform_comparison(DataFolder(spark, data_dir).history())


def platform_same_day_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price gap between the two main marketplaces for the same product and day."""
    return market.platform_same_day_gap(DataFolder(spark, data_dir).history())


def condition_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare used and refurbished prices with the product's new price, using trimmed labels."""
    return market.condition_price_gap(
        clean_observations(DataFolder(spark, data_dir).history())
    )


def monthly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean price and discount per category, with month-over-month changes."""
    return market.monthly_price_change(DataFolder(spark, data_dir).history())


def matched_monthly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month price change for listings observed in both months."""
    return market.matched_monthly_price_change(DataFolder(spark, data_dir).history())


def time_to_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and months until each product first reaches a 20% discount."""
    return markdowns.time_to_discount(DataFolder(spark, data_dir).history())


def median_months_to_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median number of months until a product first reaches a 20% discount."""
    return markdowns.median_months_to_discount(DataFolder(spark, data_dir).history())


def markdown_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many products per category reach 10%, 20%, 30% and 40% off, and how soon."""
    return markdowns.markdown_ladder(
        clean_observations(DataFolder(spark, data_dir).history())
    )


def markdown_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each category's products not yet discounted by 20%, by age."""
    return markdowns.markdown_survival(DataFolder(spark, data_dir).history())


def event_discount_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount and stockout metrics per category and sale event."""
    return promotions.event_discount_stockout(DataFolder(spark, data_dir).history())


def controlled_event_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's discount lift over non-event days for the same listing and month."""
    return promotions.controlled_event_lift(DataFolder(spark, data_dir).history())


def event_lift_raw_vs_controlled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each event's raw lift comes from product mix and timing."""
    return promotions.event_lift_raw_vs_controlled(
        DataFolder(spark, data_dir).history()
    )


def event_price_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event prices with the listing's last non-event price to identify real price cuts."""
    return promotions.event_price_vs_prior(DataFolder(spark, data_dir).history())


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of each sale event per marketplace, using trimmed labels."""
    return promotions.event_calendar(
        clean_observations(DataFolder(spark, data_dir).history())
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary KPIs for the stored fact table."""
    return overview.overview_kpis(DataFolder(spark, data_dir).warehouse())


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean price and discount by year and quarter."""
    return overview.seasonal_trend(DataFolder(spark, data_dir).warehouse())


def top_priced_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the highest mean price."""
    return overview.top_priced_models(DataFolder(spark, data_dir).warehouse())


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPIs for every combination of dashboard filters."""
    cube = overview.dashboard_cube(DataFolder(spark, data_dir).warehouse())
    return publish_to_new_store("dashboard_cube", cube)


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of daily discounts by product, offer and age."""
    data = DataFolder(spark, data_dir)
    return lifecycle.register_lifecycle_view(
        data.raw(), data.warehouse()[DIM_PRODUCT.name]
    )


def lifecycle_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discount and price for each of the five age buckets."""
    return lifecycle.lifecycle_stage_summary(DataFolder(spark, data_dir).warehouse())


def early_late_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discount and price early and late in the product lifecycle."""
    return lifecycle.early_late_erosion(DataFolder(spark, data_dir).warehouse())


def lifecycle_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of launch price retained, by category and product age."""
    return lifecycle.lifecycle_price_index(DataFolder(spark, data_dir).warehouse())


def rolling_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's three-month rolling mean discount by product age."""
    return lifecycle.rolling_discount(DataFolder(spark, data_dir).warehouse())


def category_retention_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's price retention at 36 months with the best category's."""
    return lifecycle.category_retention_gap(DataFolder(spark, data_dir).warehouse())


def event_lift_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean discount during and outside sale events."""
    return event_lift.event_lift_overall(DataFolder(spark, data_dir).warehouse())


def event_lift_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale event's raw lift and its gap to the event with the highest lift."""
    return event_lift.event_lift_by_event(DataFolder(spark, data_dir).warehouse())


def event_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount lift during sale events per category."""
    return event_lift.event_lift_by_category(DataFolder(spark, data_dir).warehouse())


def event_lift_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lift per sale event and marketplace."""
    return event_lift.event_lift_by_platform(DataFolder(spark, data_dir).warehouse())


def event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of stored snapshots that fall within a sale event."""
    return event_lift.event_coverage(DataFolder(spark, data_dir).warehouse())


def stock_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of stored snapshots by stock status."""
    return availability.stock_status_mix(DataFolder(spark, data_dir).warehouse())


def supply_pressure_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each product is low or out of stock, during and outside sale events."""
    return availability.supply_pressure_products(
        DataFolder(spark, data_dir).warehouse()
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's out-of-stock periods with their restock dates."""
    return availability.stockout_spells(DataFolder(spark, data_dir).history())


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each marketplace cheaply using approximate distinct counts."""
    return sketches.approx_dataset_profile(DataFolder(spark, data_dir).history())


def approx_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sketches and use them to estimate listings per month, quarter and year."""
    monthly = sketches.monthly_listing_sketches(DataFolder(spark, data_dir).history())
    return sketches.estimate_active_listings(
        publish_to_new_store("monthly_listing_sketches", monthly)
    )


def approx_lifecycle_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate discount quantiles per category and age bucket."""
    return sketches.approx_lifecycle_quantiles(DataFolder(spark, data_dir).warehouse())
