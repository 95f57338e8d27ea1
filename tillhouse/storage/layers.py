"""Store-level table management: creation, copying, compaction and SQL view registration."""

from collections.abc import Iterable

from tillhouse.model.table import Table, TableSource
from tillhouse.model.warehouse import LAYERS
from tillhouse.session import map_concurrently
from tillhouse.storage.store import TableStore


def create_tables(layer: str, store: TableStore) -> None:
    """Create empty, typed tables for ``branch``, ``dwh`` or ``dm`` if they do not already exist."""
    with store.change() as txn:
        for table in LAYERS[layer]:
            txn.create(table)


def existing_tables(store: TableStore, tables: Iterable[Table]) -> list[Table]:
    """Return the subset of ``tables`` that exist in ``store``."""
    listings = store.snapshot().listings
    return [table for table in tables if table.name in listings]


def copy_tables(
    source: TableSource, store: TableStore, tables: Iterable[Table]
) -> None:
    """Append ``tables`` to ``store`` as is. Constraints are not checked, so orphan rows are kept."""
    with store.change() as txn:
        map_concurrently(
            store.spark, tables, lambda table: txn.append(table, source.read(table))
        )


def register_views(store: TableStore, tables: Iterable[Table]) -> None:
    """Register the latest snapshot of each table as a temporary view with the same name."""
    snapshot = store.snapshot()
    for table in tables:
        snapshot.read(table).createOrReplaceTempView(table.name)


def compact_tables(
    store: TableStore, tables: Iterable[Table], min_folders: int = 2
) -> None:
    """Compact the small folders created by frequent appends. Rows and keys do not change."""
    with store.change() as txn:
        map_concurrently(
            store.spark, tables, lambda table: txn.compact(table, min_folders)
        )


def find_unreferenced_folders(store: TableStore) -> list[str]:
    """Return folders not referenced by the latest snapshot, either replaced or left by failed jobs.

    The library never deletes them because readers may still be using an older version. An
    operator can delete them when no job is running and no recovery is waiting to be resumed.
    """
    return [
        store.folder.path(f"{table_name}/{folder}")
        for table_name, listing in store.snapshot().listings.items()
        for folder in store.folder.names(table_name)
        if folder not in listing.folders
    ]
