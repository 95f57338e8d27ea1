"""Per-branch folder storage, and sources that union branches into chain-wide tables."""

from collections.abc import Mapping
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substr, unhex

from tillhouse.model.branch import (
    DEPENDENCY_LEVELS,
    LOCAL_TABLE_BY_CHAIN_TABLE,
    LOCAL_TABLES,
    chain_wide,
)
from tillhouse.model.table import Table, TableSource
from tillhouse.operators.constraints import enforce_constraints, require_valid
from tillhouse.operators.groups import union_all
from tillhouse.session import map_concurrently
from tillhouse.sources.parquet import DataFolder, is_data_folder
from tillhouse.storage.files import Folder, OwnedFolder
from tillhouse.storage.scratch import materialize
from tillhouse.storage.store import TableStore

FOLDER_PREFIX = "branch_"


class ChainSource:
    """A source that unions branches into chain-wide tables, regardless of how each is stored."""

    def __init__(self, spark: SparkSession, branches: Mapping[str, TableSource]):
        self.spark = spark
        self._branches = branches

    def read(self, table: Table) -> DataFrame:
        def read_with_branch_code(code: str) -> DataFrame:
            df = self._branches[code].read(LOCAL_TABLE_BY_CHAIN_TABLE[table])
            return df.withColumn("branch_code", lit(code))

        branch_dfs = map_concurrently(self.spark, self._branches, read_with_branch_code)
        return union_all(branch_dfs.values()) if branch_dfs else table.empty(self.spark)


class CachedSource:
    """A source that materializes each table on first read and reuses it for later reads."""

    def __init__(self, source: TableSource):
        self._source = source
        self._tables: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = materialize(self._source.read(table))
        return self._tables[table]


class SingleBranchSource:
    """A source that filters chain-wide tables to a single branch."""

    def __init__(self, chain_source: TableSource, branch_code: str):
        self._chain = chain_source
        self._branch_code = branch_code

    def read(self, table: Table) -> DataFrame:
        df = self._chain.read(chain_wide(table))
        return df.filter(col("branch_code") == self._branch_code).drop("branch_code")


class BranchStore(TableStore):
    """A store for one branch's six tables, usable as a restore target."""

    def has_rows(self, table: Table) -> bool:
        return self.snapshot().has_rows(table)

    def insert(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Append tables in dependency order, validate, commit atomically and return row counts."""
        counts = {}
        with self.change() as txn:
            for level in DEPENDENCY_LEVELS:
                tables = [table for table in level if table in table_dfs]
                counts |= map_concurrently(
                    self.spark, tables, lambda t: txn.append(t, table_dfs[t])
                )
            enforce_constraints(txn)
        return counts

    def clear(self) -> None:
        """Truncate all six tables, child tables first, preserving their schemas."""
        with self.change() as txn:
            for table in reversed(LOCAL_TABLES):
                txn.clear(table)


class BranchFolders:
    """A folder with a ``branch_<code>`` subfolder for every branch; codes are percent-encoded.

    A subfolder is either a :class:`BranchStore` or a read-only export with one
    ``<table>.parquet`` per table. In both cases, a table with a schema mismatch is rejected.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def codes(self) -> list[str]:
        """Return the sorted codes of the branches that have a subfolder."""
        names = (name for name in self.folder.names() if name.startswith(FOLDER_PREFIX))
        return sorted(unquote(name.removeprefix(FOLDER_PREFIX)) for name in names)

    def store(self, branch_code: str) -> BranchStore:
        """Return a branch's store, which may not exist yet."""
        return BranchStore(
            self.spark, self.folder.path(FOLDER_PREFIX + quote(branch_code, ""))
        )

    def read(self, table: Table) -> DataFrame:
        return ChainSource(
            self.spark, {code: self._open(code) for code in self.codes()}
        ).read(table)

    def distribute(
        self, table_dfs: Mapping[Table, DataFrame], checked: bool = True
    ) -> None:
        """Append the rows of chain-wide tables to their branch stores, dropping the branch code.

        Each table is computed and staged once, partitioned by branch, and the partitions are then
        moved into the stores. All of a branch's tables are committed in one transaction.
        """
        staging = OwnedFolder(self.spark, self.folder.location, "_staging-")
        try:
            staged_dfs = map_concurrently(
                self.spark, table_dfs, lambda t: _stage(t, table_dfs[t], staging)
            )
            if checked:
                require_valid(staged_dfs, self.read)
            for code, counts in _count_rows_per_branch(staged_dfs).items():
                self._hand_over(
                    staging,
                    code,
                    {table: counts.get(table.name, 0) for table in table_dfs},
                )
        finally:
            staging.remove()

    def _hand_over(
        self, staging: OwnedFolder, branch_code: str, counts: Mapping[Table, int]
    ) -> None:
        partition = f"code=x{branch_code.encode().hex().upper()}"
        with self.store(branch_code).change() as txn:
            for table, row_count in counts.items():
                txn.create(LOCAL_TABLE_BY_CHAIN_TABLE[table])
                if row_count:
                    txn.adopt(
                        LOCAL_TABLE_BY_CHAIN_TABLE[table],
                        staging,
                        f"{table.name}/{partition}",
                        row_count,
                    )

    def _open(self, branch_code: str) -> TableSource:
        store = self.store(branch_code)
        is_export = is_data_folder(store.folder)
        return (
            DataFolder(self.spark, store.folder.location, verify=True)
            if is_export
            else store
        )


def _stage(table: Table, df: DataFrame, staging: Folder) -> DataFrame:
    """Stage ``df`` partitioned by hex-encoded branch code, as paths mangle empty or numeric codes."""
    location = staging.path(table.name)
    encoded_df = table.conform(df).withColumn(
        "code", concat(lit("x"), F.hex("branch_code"))
    )
    encoded_df.drop("branch_code").write.parquet(location, partitionBy="code")

    reader = df.sparkSession.read.schema(
        f"{LOCAL_TABLE_BY_CHAIN_TABLE[table].ddl}, code string"
    )
    decoded_code = unhex(substr("code", lit(2))).cast("string")
    return reader.parquet(location).withColumn("branch_code", decoded_code).drop("code")


def _count_rows_per_branch(
    table_dfs: Mapping[Table, DataFrame],
) -> dict[str, dict[str, int]]:
    combined_df = union_all(
        df.selectExpr("branch_code", f"'{table.name}' AS name")
        for table, df in table_dfs.items()
    )
    counts: dict[str, dict[str, int]] = {}
    for code, table_name, row_count in (
        combined_df.groupBy("branch_code", "name").count().collect()
    ):
        counts.setdefault(code, {})[table_name] = row_count
    return counts
