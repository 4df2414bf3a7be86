"""Data quality checks exposed as named queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.frames import union_all
from pricetide.operators.cleaning import clean_observations
from pricetide.quality import constraints, load_checks, source_checks
from pricetide.schema import (
    ARRIVALS_TABLE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT,
    FOREIGN_KEYS,
    MAX_LABEL_LENGTHS,
    REQUIRED_LABEL_COLUMNS,
)
from pricetide.sources.data_folder import DataFolder, publish_to_new_store


def dimension_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored dimension."""
    return constraints.count_table_rows(
        DataFolder(spark, data_dir).warehouse(), DIMENSIONS
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse's duplicate key values and return a summary per key constraint."""
    warehouse = DataFolder(spark, data_dir).warehouse()
    duplicates = publish_to_new_store(
        "repeated_keys", constraints.repeated_keys(warehouse)
    )
    return constraints.key_constraint_summary(warehouse, duplicates)


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and max-length violations in stored tables and incoming rows."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    fact = warehouse[FACT.name]
    products = warehouse[DIM_PRODUCT.name]
    count_violations = constraints.column_violations
    return union_all(
        [
            count_violations(FACT.name, fact, FOREIGN_KEYS),
            count_violations(
                DIM_PRODUCT.name, products, length_limits=DIM_PRODUCT.length_limits
            ),
            count_violations(
                ARRIVALS_TABLE,
                data.arrivals(),
                ("date", *REQUIRED_LABEL_COLUMNS),
                MAX_LABEL_LENGTHS,
            ),
        ]
    )


def orphan_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows in the stored fact table for each foreign key."""
    return constraints.orphan_foreign_keys(DataFolder(spark, data_dir).warehouse())


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored products and lookup members that no fact row references."""
    return constraints.unused_members(DataFolder(spark, data_dir).warehouse())


def raw_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows a fact load would keep, with and without a prior dimension refresh."""
    data = DataFolder(spark, data_dir)
    return load_checks.reconcile_load(data.raw(), data.warehouse())


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that a load against the stored dimensions would reject."""
    data = DataFolder(spark, data_dir)
    return publish_to_new_store(
        "rejected_rows", load_checks.rejected_rows(data.raw(), data.warehouse())
    )


def age_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored products backdated by late-arriving data, with counts of rows to restate."""
    data = DataFolder(spark, data_dir)
    return load_checks.age_restatement(data.arrivals(), data.warehouse())


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw dates and measures that become null on type conversion, per platform."""
    return source_checks.conversion_losses(DataFolder(spark, data_dir).raw())


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with duplicate or conflicting observations on the same day."""
    return source_checks.find_duplicate_observations(
        DataFolder(spark, data_dir).history()
    )


def label_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw labels that differ only in case."""
    return source_checks.label_case_collisions(DataFolder(spark, data_dir).raw())


def discount_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stated discounts that are inconsistent with the prices, per category and platform."""
    return source_checks.discount_price_mismatch(DataFolder(spark, data_dir).history())


def implausible_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free and inflated prices per category, and the mean price with and without them."""
    observations = clean_observations(DataFolder(spark, data_dir).history())
    return source_checks.implausible_prices(observations)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered, late-arriving and undated rows for each delivery."""
    return source_checks.audit_deliveries(DataFolder(spark, data_dir).arrivals())
