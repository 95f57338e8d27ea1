"""Resolve a location to a branch source, target or table store based on its storage format.

A location that ends in ``.json`` is a file of connection settings keyed by branch code::

    {"west": {"url": "jdbc:postgresql://HOST/DATABASE", "properties": {"user": "NAME"}}}
"""

import json
import posixpath

from pyspark.sql import SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.model.table import TableSource
from tillhouse.sources.branches import (
    BranchFolders,
    BranchStore,
    ChainSource,
    CachedSource,
)
from tillhouse.sources.jdbc import BranchDatabase
from tillhouse.sources.parquet import DataFolder, is_data_folder
from tillhouse.storage.files import Folder
from tillhouse.storage.store import TableStore


def open_source(spark: SparkSession, location: str) -> TableSource:
    """Open a source for all branches from databases, chain-wide files or per-branch folders."""
    if location.endswith(".json"):
        return CachedSource(ChainSource(spark, open_databases(spark, location)))
    if is_data_folder(Folder(spark, location)):
        return DataFolder(spark, location, verify=True)
    folders = BranchFolders(spark, location)
    if not folders.codes():
        raise TillhouseError(
            f"{location} holds neither branch tables nor branch folders"
        )
    return folders


def open_store(spark: SparkSession, location: str) -> TableStore:
    """Open a store that must already exist, so a mistyped path is not treated as an empty store."""
    store = TableStore(spark, location)
    if not store.snapshot().version:
        raise TillhouseError(f"nothing has been stored in {location}")
    return store


def open_target(
    spark: SparkSession, location: str, branch_code: str, must_exist: bool = False
) -> BranchStore | BranchDatabase:
    """Open a branch's write target: its database, or a store in the given folder."""
    if not location.endswith(".json"):
        if is_data_folder(Folder(spark, location)):
            raise TillhouseError(
                f"{location} is a plain export, which can only be read"
            )
        if must_exist:
            open_store(spark, location)
        return BranchStore(spark, location)
    databases = open_databases(spark, location)
    if branch_code not in databases:
        raise TillhouseError(
            f"{location} has no connection settings for {branch_code!r}"
        )
    return databases[branch_code]


def open_databases(spark: SparkSession, location: str) -> dict[str, BranchDatabase]:
    """The database of each branch in a file of connection settings."""
    parent, file_name = posixpath.split(location)
    settings = json.loads(Folder(spark, parent or ".").read_text(file_name))
    return {
        code: BranchDatabase(spark, **connection)
        for code, connection in settings.items()
    }
