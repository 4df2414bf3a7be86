"""Load transformations exposed as named queries over a data folder. None of them writes data."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.calendar import build_calendar
from pricetide.operators.cleaning import clean_observations, date_layout_counts
from pricetide.operators.dimensions import assign_product_keys, get_product_date_ranges
from pricetide.operators.facts import fact_rows, deduplicate_dimensions
from pricetide.schema import DIM_PRODUCT
from pricetide.sources.data_folder import DataFolder


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw source as is, after validating that it exists and has all required columns."""
    return DataFolder(spark, data_dir).raw()


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw source to typed columns, trimming labels and nulling unparseable values."""
    return clean_observations(source_scan(spark, data_dir))


def date_format_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows parsed by each accepted date format, per day."""
    return date_layout_counts(source_scan(spark, data_dir))


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering the raw source through the end of its last year."""
    return build_calendar(clean_snapshots(spark, data_dir))


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product in the raw source with its first and last seen dates."""
    return get_product_date_ranges(clean_snapshots(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing product keys plus sequential keys for new products in the raw source."""
    existing_products = DataFolder(spark, data_dir).warehouse()[DIM_PRODUCT.name]
    return assign_product_keys(clean_snapshots(spark, data_dir), existing_products)


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the raw source by looking up keys in the existing dimensions."""
    dimensions = deduplicate_dimensions(DataFolder(spark, data_dir).warehouse())
    return fact_rows(clean_snapshots(spark, data_dir), dimensions)
