"""The lifecycle view, whose definition is persisted with the warehouse.

The view reads the source because it includes rows that the fact load drops. Each load therefore
records its source location in the store's properties. A session that opens the store builds the
view from those properties and the product dimension of the same version, so the view reflects
every load without being redefined.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.analytics.lifecycle import VIEW_DISCOUNT_TYPE, product_lifecycle
from pricetide.errors import SourceError
from pricetide.functions.conversions import ISO_DATE
from pricetide.operators.cleaning import convert_values
from pricetide.plans.deliveries import union_source_and_arrivals
from pricetide.plans.increments import ACCEPTED
from pricetide.plans.warehouse import IGNORE_CASE_PROPERTY
from pricetide.schema import BLANK_EVENT, DIM_PRODUCT
from pricetide.sources.files import FileSystem
from pricetide.sources.observations import read_arrivals, read_source
from pricetide.sources.store import Snapshot, TableStore, Transaction

logger = logging.getLogger(__name__)

LIFECYCLE_VIEW = "vw_product_lifecycle"

SOURCE_CONFIG_PROPERTY = "origin"
VIEW_PROPERTY = "lifecycle_view"


@dataclass(frozen=True)
class SourceConfig:
    """The input locations and read options for a load."""

    source: str
    source_format: str = "parquet"
    line_breaks_in_values: bool = True
    date_layouts: Sequence[str] = (ISO_DATE,)
    blank_event: str | None = None
    arrivals: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw source, excluding arrivals."""
        return read_source(
            spark,
            self.source,
            self.source_format,
            line_breaks_in_values=self.line_breaks_in_values,
        )

    def note(self, transaction: Transaction) -> None:
        """Save this config in the store, with paths qualified to work from any directory."""
        fields = asdict(self)
        for name in (
            ("arrivals",) if self.source_format == "table" else ("arrivals", "source")
        ):
            if location := fields[name]:
                fields[name] = FileSystem(transaction.spark, location).qualified(
                    location
                )
        transaction.notes[SOURCE_CONFIG_PROPERTY] = fields


def lifecycle_view(snapshot: Snapshot) -> DataFrame:
    """Build `product_lifecycle` from a store's product dimension and all of its source data."""
    if SOURCE_CONFIG_PROPERTY not in snapshot.notes:
        raise SourceError("the warehouse has no source on record; run a load job first")
    config = SourceConfig(**snapshot.notes[SOURCE_CONFIG_PROPERTY])
    df = convert_values(
        config.read(snapshot.spark), config.date_layouts, VIEW_DISCOUNT_TYPE
    )
    if config.arrivals:
        arrivals = read_arrivals(snapshot.spark, config.arrivals)
        df = union_source_and_arrivals(
            df, arrivals, config.date_layouts, VIEW_DISCOUNT_TYPE
        )
    if ACCEPTED in snapshot:
        df = union_source_and_arrivals(
            df, snapshot[ACCEPTED], discount_type=VIEW_DISCOUNT_TYPE
        )
    blank_event = config.blank_event or BLANK_EVENT
    ignore_case = IGNORE_CASE_PROPERTY in snapshot.notes
    return product_lifecycle(df, snapshot[DIM_PRODUCT.name], blank_event, ignore_case)


def define_lifecycle_view(store: TableStore, name: str = LIFECYCLE_VIEW) -> None:
    """Persist the view definition under this name, replacing any earlier definition.

    Raises `SourceError` if the view cannot be built.
    """
    with store.transaction() as transaction:
        lifecycle_view(transaction)
        transaction.notes[VIEW_PROPERTY] = name


def register_sql_views(spark: SparkSession, location: str) -> None:
    """Register a store's tables, and its lifecycle view if defined, as temporary views."""
    snapshot = TableStore(spark, location).snapshot()
    snapshot.register_views()
    if name := snapshot.notes.get(VIEW_PROPERTY):
        try:
            lifecycle_view(snapshot).createOrReplaceTempView(name)
        except SourceError as error:
            spark.catalog.dropTempView(name)
            logger.warning("the tables can be queried, but %s cannot: %s", name, error)


def view_totals(view: DataFrame) -> DataFrame:
    """Compute control totals for the lifecycle view by category and age."""
    return view.groupBy(
        "product_category", "product_age_month", "product_age_bucket"
    ).agg(
        F.count("*").alias("view_rows"),
        F.count_distinct("product_key").alias("product_count"),
        F.sum("source_row_count").alias("source_rows"),
        F.sum("daily_discount_pct").alias("discount_sum"),
    )
