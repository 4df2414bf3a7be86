"""Access to a folder of source and warehouse tables, each stored as `<name>.parquet`."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pricetide.schema import (
    ARRIVALS_TABLE,
    ARRIVALS_SCHEMA,
    HISTORY_TABLE,
    HISTORY_SCHEMA,
    RAW_TABLE,
    STAR_SCHEMA,
    Table,
)
from pricetide.sources.files import FileSystem
from pricetide.sources.observations import read_arrivals, read_source, stream_source
from pricetide.sources.store import Snapshot, StoredTable, TableStore
from pricetide.workspace import new_work_folder

# Named queries use a fixed audit timestamp for new rows so that reruns are deterministic.
RUN_TIME = datetime(2026, 2, 1, tzinfo=UTC)


def create_scratch_store(spark: SparkSession, purpose: str) -> TableStore:
    """Create an empty store in the shared workspace."""
    return TableStore(spark, new_work_folder(spark, purpose))


def publish_to_new_store(name: str, df: DataFrame) -> DataFrame:
    """Write `df` to table `name` in a new scratch store and return the published table."""
    return create_scratch_store(df.sparkSession, name).publish({name: df})[name]


@dataclass(frozen=True)
class DataFolder:
    """Read-only input data for the named queries."""

    spark: SparkSession
    root: str

    def location(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw(self) -> DataFrame:
        """Read the raw string observations that feed the warehouse load."""
        return read_source(self.spark, self.location(RAW_TABLE))

    def history(self) -> DataFrame:
        """Read the typed observations that analysts query. Labels are not cleaned."""
        return read_source(self.spark, self.location(HISTORY_TABLE))

    def arrivals(self) -> DataFrame:
        """Read new raw string observations with their delivery timestamps."""
        return read_arrivals(self.spark, self.location(ARRIVALS_TABLE))

    def history_stream(self) -> DataFrame:
        return stream_source(self.spark, self.location(HISTORY_TABLE), HISTORY_SCHEMA)

    def arrivals_stream(self) -> DataFrame:
        return stream_source(self.spark, self.location(ARRIVALS_TABLE), ARRIVALS_SCHEMA)

    def warehouse(self, tables: Sequence[Table] = STAR_SCHEMA) -> Snapshot:
        """Return a snapshot of the stored star schema. Tables are loaded lazily."""
        fs = FileSystem(self.spark, str(self.root))
        stored_tables = {
            table.name: StoredTable(
                table.schema, (fs.qualified(self.location(table.name)),)
            )
            for table in tables
        }
        return Snapshot(self.spark, stored_tables)

    def warehouse_copy(self, tables: Sequence[Table] = STAR_SCHEMA) -> TableStore:
        """Shallow-clone the stored tables into the shared workspace, for jobs that modify them."""
        store = create_scratch_store(self.spark, "warehouse")
        store.adopt(self.warehouse(tables).stored)
        return store
