"""A Parquet table store with atomic multi-table commits.

Parquet has no transactions, and overwriting a folder deletes the old data before the new data is
durable. Each write is therefore staged in its own folder and becomes visible only through a small
versioned manifest that lists the current folders of all tables:

    <root>/_versions/0000000007.json
    <root>/dim_product/<random name>/part-*.parquet

Readers use the latest manifest. Committed files are never modified or deleted, so readers are
isolated from concurrent loads, and an interrupted load is invisible to readers and restarted jobs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetide.errors import ConcurrentWriteError, MissingTableError, TableExistsError
from pricetide.frames import apply_upserts, create_literal_df, union_all
from pricetide.session import run_concurrently
from pricetide.sources.files import FileSystem, OwnFolder

VERSIONS_FOLDER = "_versions"
NOTES_ENTRY = "_notes"

# Maximum number of incremental folders a table can accumulate before compaction.
MAX_PENDING_UPDATES = 8
# Compact an older folder only once the newer folders total at least this fraction of its size.
COMPACTION_RATIO = 0.5
# Keyed tables are sorted and use small Parquet pages, so key filters can skip most rows.
KEYED_FILE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data folders. With a `key`, later folders are applied as upserts."""

    schema: StructType
    folders: tuple[str, ...]
    key: tuple[str, ...] = ()

    def read(self, spark: SparkSession, key_filter: Column | None = None) -> DataFrame:
        schema = self.schema.toNullable()
        dfs = [
            spark.read.schema(schema).parquet(path).to(schema) for path in self.folders
        ]
        dfs = dfs or [create_literal_df(spark, [], schema)]
        if key_filter is not None:
            dfs = [df.where(key_filter) for df in dfs]
        return apply_upserts(dfs[0], dfs[1:], self.key) if self.key else union_all(dfs)

    def to_json(self, root: str) -> dict:
        """Return the manifest entry. Paths under `root` are relative, so the store can be moved."""
        folders = [folder.removeprefix(f"{root}/") for folder in self.folders]
        return {"folders": folders, "key": self.key, "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: dict, root: str) -> StoredTable:
        folders = (
            path if urlparse(path).scheme else f"{root}/{path}"
            for path in entry["folders"]
        )
        return cls(
            StructType.fromJson(entry["schema"]), tuple(folders), tuple(entry["key"])
        )


class Snapshot(Mapping[str, DataFrame]):
    """The tables at one store version, by name. `notes` holds job metadata committed with them."""

    def __init__(
        self,
        spark: SparkSession,
        stored: Mapping[str, StoredTable],
        version: int = 0,
        notes: Mapping[str, Any] | None = None,
        opened: dict[str, tuple[StoredTable, DataFrame]] | None = None,
    ) -> None:
        self.spark = spark
        self.stored = dict(stored)
        self.version = version
        self.notes = dict(notes or {})
        self._opened = {} if opened is None else opened

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.stored:
            raise MissingTableError(f"no table {name} among {sorted(self.stored)}")
        table = self.stored[name]
        cached_table, df = self._opened.get(name, (None, None))
        if table != cached_table:
            df = table.read(self.spark)
            self._opened[name] = table, df
        return df

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def register_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)


class Transaction(Snapshot):
    """The next, uncommitted store version. It reads its own writes so they can be validated."""

    def __init__(self, store: TableStore, base: Snapshot) -> None:
        super().__init__(
            store.spark, base.stored, base.version + 1, base.notes, base._opened
        )
        self._store = store
        self._staged: list[OwnFolder] = []

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Mapping[str, Column] | None = None,
    ) -> None:
        """Overwrite the table with `rows`. `partition_by` affects file layout, not the schema."""
        self.stored[name] = StoredTable(
            rows.schema, (self._stage(name, rows, (), partition_by),)
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Append `rows` to an unkeyed table and return the written rows."""
        return self._add(name, rows, (), partition_by)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert `rows`, which must be unique by `key`, and return the written rows."""
        return self._add(name, rows, tuple(key), None)

    def arrange(self, name: str, key: Sequence[str]) -> None:
        """Rewrite a table sorted by the upsert key, unless it already has that key."""
        if self.stored[name].key != tuple(key):
            self._merge(name, 0, tuple(key), None)

    def roll_back(self) -> None:
        """Delete the folders staged by this transaction."""
        for folder in self._staged:
            folder.discard()

    def _add(
        self, name: str, rows: DataFrame, key: tuple, partition_by: Mapping | None
    ) -> DataFrame:
        existing_folders = self.stored[name].folders if name in self else ()
        folders = (*existing_folders, self._stage(name, rows, key, partition_by))
        self.stored[name] = StoredTable(rows.schema, folders, key)
        if len(existing_folders) > MAX_PENDING_UPDATES:
            sizes = [*map(self._store.files.bytes_in, folders)]
            first = len(folders) - 2
            while first and sum(sizes[first:]) >= COMPACTION_RATIO * sizes[first - 1]:
                first -= 1
            self._merge(name, first, key, partition_by)
        return StoredTable(rows.schema, folders[-1:]).read(self.spark)

    def _merge(
        self, name: str, first: int, key: tuple, partition_by: Mapping | None
    ) -> None:
        """Compact the table's folders from index `first` onward into a single folder."""
        table = self.stored[name]
        df = StoredTable(table.schema, table.folders[first:], table.key).read(
            self.spark
        )
        compacted_folder = self._stage(
            name, df.repartitionByRange(*key) if key else df, key, partition_by
        )
        self.stored[name] = StoredTable(
            table.schema, (*table.folders[:first], compacted_folder), key
        )

    def _stage(
        self, name: str, rows: DataFrame, key: tuple, partition_by: Mapping | None
    ) -> str:
        folder = self._store.files.new_folder(f"{self._store.root}/{name}")
        self._staged.append(folder)
        partition_by = dict(partition_by or {})
        options = KEYED_FILE_OPTIONS if key else {}
        rows = (
            rows.sortWithinPartitions(*key) if key else rows.withColumns(partition_by)
        )
        self._store.write_files(
            name, rows, folder.location, list(partition_by), **options
        )
        return folder.location


class TableStore:
    """Versioned tables under `root`, supporting concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        # Last DataFrame read per table. Files are immutable, so snapshots can share file listings.
        self._opened: dict[str, tuple[StoredTable, DataFrame]] = {}

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version, isolated from later commits."""
        version = self._latest_version()
        entries = (
            json.loads(self.files.read_text(self._manifest(version))) if version else {}
        )
        notes = entries.pop(NOTES_ENTRY, {})
        stored = {
            name: StoredTable.from_json(entry, self.root)
            for name, entry in entries.items()
        }
        return Snapshot(self.spark, stored, version, notes, self._opened)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot()[name]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        base = self.snapshot()
        transaction = Transaction(self, base)
        try:
            yield transaction
        except Exception:
            transaction.roll_back()
            raise
        if (transaction.stored, transaction.notes) != (base.stored, base.notes):
            self.commit(transaction)

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Overwrite `tables` in a single transaction and return the resulting snapshot."""
        with self.transaction() as transaction:
            run_concurrently(
                self.spark, lambda item: transaction.replace(*item), tables.items()
            )
        return self.snapshot()

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        with self.transaction() as transaction:
            transaction.stored.setdefault(name, StoredTable(schema, ()))

    def adopt(self, tables: Mapping[str, StoredTable]) -> None:
        """Register existing Parquet tables as shallow clones.

        No data is copied, and changes to the clones never affect the source tables.
        """
        with self.transaction() as transaction:
            if conflicting_names := sorted(set(tables) & set(transaction)):
                raise TableExistsError(
                    f"{self.root} already has {', '.join(conflicting_names)}"
                )
            transaction.stored.update(tables)

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders left by earlier versions and interrupted runs.

        They can be archived or deleted once no job is writing to the store or still reading them.
        """
        tables = self.snapshot().stored
        referenced_folders = {
            path for table in tables.values() for path in table.folders
        }
        parents = [f"{self.root}/{name}" for name in tables]
        folders = {
            f"{parent}/{name}"
            for parent in parents
            for name in self.files.names_in(parent)
        }
        return sorted(folders - referenced_folders)

    def write_files(
        self,
        name: str,
        rows: DataFrame,
        folder: str,
        partition_by: Sequence[str],
        **options: str,
    ) -> None:
        """Write `rows` for table `name` to a new folder. All data writes go through this method."""
        rows.write.options(**options).partitionBy(*partition_by).parquet(folder)

    def commit(self, transaction: Transaction) -> None:
        """Commit the transaction atomically by writing its manifest."""
        entries = {
            name: table.to_json(self.root) for name, table in transaction.stored.items()
        }
        entries[NOTES_ENTRY] = transaction.notes
        try:
            self.files.create_text(
                self._manifest(transaction.version), json.dumps(entries)
            )
        except FileExistsError as error:
            transaction.roll_back()
            raise ConcurrentWriteError(
                f"version {transaction.version} of {self.root} was published by another writer"
            ) from error

    def _manifest(self, version: int) -> str:
        return f"{self.root}/{VERSIONS_FOLDER}/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list all manifests.
        """
        version, step = 0, 1
        while step:
            if self.files.exists(self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
