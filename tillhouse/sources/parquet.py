"""Plain Parquet inputs, always read with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import SchemaMismatchError
from tillhouse.model.table import Table
from tillhouse.storage.files import Folder


def is_data_folder(folder: Folder) -> bool:
    """Return whether ``folder`` has the layout of a :class:`DataFolder`."""
    return any(name.endswith(".parquet") for name in folder.names())


class DataFolder:
    """A landing folder with one ``<table>.parquet`` file or folder per table.

    A table's file listing is cached on first read, so a job sees a consistent snapshot of it.

    Reading with a declared schema silently fills missing columns with nulls. With ``verify``, the
    files' columns and types are first validated against the declared schema.
    """

    def __init__(self, spark: SparkSession, location: str, verify: bool = False):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._verify = verify
        self._tables: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        if table not in self._tables:
            if self._verify:
                self._require_declared_schema(table)
            self._tables[table] = self.spark.read.schema(table.ddl).parquet(
                self.path(table)
            )
        return self._tables[table]

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the files of ``table`` as a stream, oldest first, including any added later."""
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._folder.is_file(f"{table.name}.parquet"):
            # The file stream source requires a directory or glob, so use a glob for a single file.
            return reader.parquet(self._folder.path(f"{{{table.name}.parquet}}"))
        return reader.parquet(self.path(table))

    def path(self, table: Table) -> str:
        return self._folder.path(f"{table.name}.parquet")

    def _require_declared_schema(self, table: Table) -> None:
        actual_types = dict(
            self.spark.read.option("mergeSchema", True).parquet(self.path(table)).dtypes
        )
        mismatched_columns = sorted(
            {column for column, _ in actual_types.items() ^ table.types.items()}
        )
        if mismatched_columns:
            raise SchemaMismatchError(
                f"{self.path(table)} is not as declared in {', '.join(mismatched_columns)}"
            )
