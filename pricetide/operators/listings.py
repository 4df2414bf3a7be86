"""Window specifications over each listing's history.

Apply them to data aggregated by day or month. The date range then bounds the size of each window
partition, even if the data is so skewed that one listing has a third of all observations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pricetide.schema import LISTING_COLUMNS

# Spark sorts on an 8-byte prefix of the first column before comparing full rows. The hash goes
# first because its prefix is selective, unlike that of the low-cardinality category.
LISTING_PARTITION_COLUMNS = ("listing_hash", *LISTING_COLUMNS)


def with_listing_hash(df: DataFrame) -> DataFrame:
    """Add the `listing_hash` column required by `listing_window`."""
    return df.withColumn("listing_hash", F.xxhash64(*LISTING_COLUMNS))


def listing_window(*order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by listing and ordered by the given columns."""
    return Window.partitionBy(*LISTING_PARTITION_COLUMNS).orderBy(*order_by)


def cumulative_listing_window(*order_by: Column | str) -> WindowSpec:
    """Return an ordered listing window from the first row through the current row."""
    return listing_window(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
