"""Transactional Parquet tables: write new folders, validate them, then commit a manifest.

Every write goes to a new ``<table>/batch=<id>`` folder. A small JSON manifest under ``_versions``
lists the folders that make up each table, and readers use the latest manifest. A commit is a
single rename, so readers see all of a job's tables or none, a failed job changes nothing, and a job
can overwrite a table that it is reading. Committed files are never modified or deleted.

A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from tillhouse.errors import ConcurrentWriteError, SchemaMismatchError
from tillhouse.model.table import Table
from tillhouse.storage.files import Folder, OwnedFolder
from tillhouse.storage.scratch import scratch_location

logger = logging.getLogger(__name__)

VERSIONS_DIR = "_versions"

# Upserted rows are stored in a separate patch until they exceed this fraction of the base table.
MAX_PATCH_RATIO = 0.2
# Compaction skips folders with at least this many rows.
SMALL_BATCH_ROWS = 100_000_000
MAX_CACHED_SCANS = 32


@dataclass(frozen=True)
class Batch:
    """Metadata for one data folder: its name, row count and maximum surrogate key."""

    folder: str
    rows: int
    last_key: int


@dataclass(frozen=True)
class TableManifest:
    """The folders of one table. Rows in ``patch`` override base rows with the same business key."""

    ddl: str
    batches: tuple[Batch, ...] = ()
    patch: tuple[Batch, ...] = ()
    last_key: int = 0

    @property
    def folders(self) -> set[str]:
        return {batch.folder for batch in self.batches + self.patch}

    @property
    def rows(self) -> int:
        """The physical row count, including base rows that the patch overrides."""
        return _row_count(self.batches + self.patch)

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> TableManifest:
        batches = tuple(Batch(**batch) for batch in entry["batches"])
        patch = tuple(Batch(**batch) for batch in entry["patch"])
        return cls(entry["ddl"], batches, patch, entry["last_key"])


class Snapshot:
    """A view of one store version, isolated from later commits.

    ``notes`` holds metadata that jobs commit along with their data, such as progress markers.
    """

    def __init__(
        self,
        store: TableStore,
        version: int,
        manifests: dict[str, TableManifest],
        notes: dict[str, Any],
    ):
        self.spark = store.spark
        self.version = version
        self.notes = notes
        self.listings = manifests
        self._folder = store.folder
        self._scan = store.scan

    def listing(self, table: Table) -> TableManifest:
        """Return the manifest of ``table``, raising if its stored and declared schemas differ."""
        manifest = self.listings.get(table.name, TableManifest(table.ddl))
        if manifest.ddl != table.ddl:
            raise SchemaMismatchError(
                f"{table.name} is stored as ({manifest.ddl}), not ({table.ddl})"
            )
        return manifest

    def has_rows(self, table: Table) -> bool:
        return bool(self.listing(table).batches)

    def row_count(self, table: Table) -> int:
        manifest = self.listing(table)
        return (
            self.read(table).count() if manifest.patch else _row_count(manifest.batches)
        )

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key ever written to ``table``. Keys are never reused."""
        return self.listing(table).last_key

    def read(self, table: Table, key_filter: Column | None = None) -> DataFrame:
        """Read ``table``, optionally applying ``key_filter``, a predicate on its key columns."""
        manifest = self.listing(table)
        return self._patched(table, manifest.batches, manifest.patch, key_filter)

    def read_after(self, table: Table, key: int) -> DataFrame:
        """Read rows with a surrogate key greater than ``key``, without listing older folders."""
        manifest = self.listing(table)
        newer_batches = [batch for batch in manifest.batches if batch.last_key > key]
        return self._patched(table, newer_batches, manifest.patch).filter(
            col(table.surrogate) > key
        )

    def _patched(
        self,
        table: Table,
        batches: Sequence[Batch],
        patch: Sequence[Batch],
        key_filter: Column | None = None,
    ) -> DataFrame:
        def scan(batches_to_scan: Sequence[Batch]) -> DataFrame:
            df = self._scan(table, batches_to_scan)
            return df if key_filter is None else df.filter(key_filter)

        return (
            _apply_patch(table, scan(batches), scan(patch)) if patch else scan(batches)
        )


class Transaction(Snapshot):
    """The next, uncommitted version of a store. Its writes are visible only to itself.

    Different tables may be written from different threads. Rows without a surrogate key are
    assigned one greater than :meth:`last_key`.
    """

    def __init__(self, store: TableStore):
        self.before = store.snapshot()
        super().__init__(
            store,
            self.before.version + 1,
            dict(self.before.listings),
            dict(self.before.notes),
        )
        self._written: list[tuple[Table, OwnedFolder]] = []

    def create(self, table: Table) -> None:
        """Create ``table`` as an empty table with its declared schema, if it does not exist."""
        self.listings[table.name] = self.listing(table)

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` to ``table`` and return the number of rows written."""
        new_batches = self._write(table, df)
        if new_batches:
            self._update(table, batches=self.listing(table).batches + new_batches)
        return _row_count(new_batches)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite ``table`` with ``df`` and return the number of rows written."""
        new_batches = self._write(table, df)
        self._update(table, batches=new_batches, patch=())
        return _row_count(new_batches)

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Upsert ``df`` into ``table`` by business key and return the number of rows upserted.

        Small upserts go to a merge-on-read patch. The table is rewritten once the patch is too big.
        """
        new_batches = self._write(table, df)
        manifest = self.listing(table)
        if not new_batches:
            return 0
        # Above the square-root bound, rewriting the patch each time costs more than a full merge.
        base_row_count = _row_count(manifest.batches)
        max_patch_rows = min(
            MAX_PATCH_RATIO * base_row_count,
            math.sqrt(2 * base_row_count * _row_count(new_batches)),
        )
        if not manifest.batches:
            self._update(table, batches=new_batches)
        elif _row_count(manifest.patch + new_batches) > max_patch_rows:
            self.replace(
                table,
                _apply_patch(table, self.read(table), self._scan(table, new_batches)),
            )
        elif manifest.patch:
            merged_patch = self._patched(table, manifest.patch, new_batches)
            self._update(table, patch=self._write(table, merged_patch))
        else:
            self._update(table, patch=new_batches)
        return _row_count(new_batches)

    def adopt(
        self, table: Table, staging: OwnedFolder, subfolder: str, row_count: int
    ) -> None:
        """Append a subfolder of ``staging`` by moving it. For tables without surrogate keys."""
        folder = self._new_folder(table)
        folder.take_over(staging, subfolder)
        self._update(
            table,
            batches=(*self.listing(table).batches, Batch(folder.name, row_count, 0)),
        )

    def compact(self, table: Table, min_folders: int) -> None:
        """Compact the small folders of ``table`` into one if there are at least ``min_folders``."""
        batches = self.listing(table).batches
        small_batches = [batch for batch in batches if batch.rows < SMALL_BATCH_ROWS]
        if len(small_batches) >= min_folders:
            large_batches = tuple(
                batch for batch in batches if batch not in small_batches
            )
            self._update(
                table,
                batches=large_batches
                + self._write(table, self._scan(table, small_batches)),
            )

    def clear(self, table: Table) -> None:
        """Truncate ``table``, keeping its schema."""
        self._update(table, batches=(), patch=())

    def written_tables(self) -> list[Table]:
        """Return the tables that contain rows written by this transaction."""
        tables = dict.fromkeys(table for table, _ in self._written)
        return [table for table in tables if self._own(table)]

    def new_rows(self, table: Table) -> DataFrame:
        """Return the rows of ``table`` written by this transaction."""
        return self._scan(table, self._own(table))

    def new_row_count(self, table: Table) -> int:
        return _row_count(self._own(table))

    def old_rows(self, table: Table) -> DataFrame | None:
        """Return the rows unchanged from earlier commits, or None if no earlier batch remains."""
        manifest = self.listing(table)
        new_batches = self._own(table)
        old_batches = [batch for batch in manifest.batches if batch not in new_batches]
        if not old_batches:
            return None
        if set(manifest.patch).isdisjoint(new_batches):
            return self._patched(table, old_batches, manifest.patch)
        patch_df = self._scan(table, manifest.patch)
        return self._scan(table, old_batches).join(
            patch_df, list(table.key), "left_anti"
        )

    def _own(self, table: Table) -> list[Batch]:
        manifest = self.listing(table)
        written_folders = {folder.name for _, folder in self._written}
        return [
            batch
            for batch in manifest.batches + manifest.patch
            if batch.folder in written_folders
        ]

    def _update(self, table: Table, **fields: Any) -> None:
        self.listings[table.name] = replace(self.listing(table), **fields)

    def _new_folder(self, table: Table) -> OwnedFolder:
        folder = OwnedFolder(
            self.spark, self._folder.path(table.name), f"batch=v{self.version}-"
        )
        self._written.append((table, folder))
        return folder

    def _write(self, table: Table, df: DataFrame) -> tuple[Batch, ...]:
        """Write ``df`` to a new folder and return its batch, or no batch if ``df`` is empty."""
        folder = self._new_folder(table)
        if table.partition_by:
            df = df.hint("rebalance", *table.partition_by)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        df = table.conform(_with_surrogate_keys(table, df, self.last_key(table)))

        observation = Observation()
        max_key = coalesce(F.max(table.surrogate or lit(0)), lit(0))
        df = df.observe(
            observation, count("*").alias("rows"), max_key.alias("last_key")
        )
        df.write.parquet(folder.location, partitionBy=list(table.partition_by))

        batch = Batch(folder.name, **observation.get)
        logger.info("wrote %d rows of %s", batch.rows, table.name)
        if not batch.rows:
            return ()
        self._update(table, last_key=max(self.last_key(table), batch.last_key))
        return (batch,)

    def _remove_unlisted(self, snapshot: Snapshot) -> None:
        """Delete the folders written by this transaction that ``snapshot`` does not reference."""
        for table, folder in self._written:
            if (
                folder.name
                not in snapshot.listings.get(
                    table.name, TableManifest(table.ddl)
                ).folders
            ):
                folder.remove()


class TableStore:
    """A folder of tables that are committed atomically, such as a warehouse or a single branch."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._newest = 0
        # Data folders are immutable, so their file listings are safe to cache.
        self._open = lru_cache(MAX_CACHED_SCANS)(self._open)

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store that lasts until the Spark application ends."""
        return cls(spark, scratch_location(spark))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version``, by default the latest. Version 0 is the empty store."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        metadata = json.loads(self.folder.read_text(_version_file_path(version)))
        manifests = {
            name: TableManifest.from_json(entry)
            for name, entry in metadata["tables"].items()
        }
        return Snapshot(self, version, manifests, metadata["notes"])

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of ``table``. Use :meth:`snapshot` for cross-table consistency."""
        return self.snapshot().read(table)

    def scan(self, table: Table, batches: Sequence[Batch]) -> DataFrame:
        """Read the given batches of ``table``."""
        return self._open(table, tuple(batch.folder for batch in batches))

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits as one version, or rolls back if the block raises."""
        txn = Transaction(self)
        try:
            yield txn
        except BaseException:
            txn._remove_unlisted(txn.before)
            raise
        txn._remove_unlisted(txn)
        if (txn.listings, txn.notes) != (txn.before.listings, txn.before.notes):
            self._publish(txn)

    def _open(self, table: Table, folders: tuple[str, ...]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        base_path = self.folder.path(table.name)
        reader = self.spark.read.schema(table.ddl).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{name}" for name in folders)).selectExpr(
            *table.columns
        )

    def _newest_version(self) -> int:
        if not self._newest:
            version_files = [
                name
                for name in self.folder.names(VERSIONS_DIR)
                if name.endswith(".json")
            ]
            self._newest = (
                int(version_files[-1].removesuffix(".json")) if version_files else 0
            )
        while self.folder.exists(_version_file_path(self._newest + 1)):
            self._newest += 1
        return self._newest

    def _publish(self, txn: Transaction) -> None:
        tables = {name: asdict(manifest) for name, manifest in txn.listings.items()}
        text = json.dumps({"tables": tables, "notes": txn.notes})
        try:
            self.folder.publish_text(_version_file_path(txn.version), text)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{exc} was published by another writer"
            ) from exc


def _version_file_path(version: int) -> str:
    return f"{VERSIONS_DIR}/{version:012d}.json"


def _row_count(batches: Sequence[Batch]) -> int:
    return sum(batch.rows for batch in batches)


def _apply_patch(table: Table, base_df: DataFrame, patch_df: DataFrame) -> DataFrame:
    unchanged_df = base_df.join(patch_df, list(table.key), "left_anti")
    return unchanged_df.unionByName(patch_df, allowMissingColumns=True).selectExpr(
        *table.columns
    )


def _with_surrogate_keys(table: Table, df: DataFrame, last_key: int) -> DataFrame:
    """Assign missing surrogate keys. Per-partition ranges avoid a shuffle but leave gaps."""
    if not table.surrogate:
        return df
    surrogate_key = monotonically_increasing_id() + (last_key + 1)
    if table.surrogate in df.columns:
        surrogate_key = coalesce(table.surrogate, surrogate_key)
    return df.withColumn(table.surrogate, surrogate_key)
