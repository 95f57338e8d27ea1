"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.storage.files import OwnedFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise TillhouseError(
        "set spark.checkpoint.dir to a folder that all executors share"
    )


def scratch_location(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the Spark application exits; see :func:`removed_with`."""
    folder = OwnedFolder(spark, shared_folder(spark), "tillhouse-")
    folder.remove_at_exit()
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder.location


@contextmanager
def removed_with(cleanup: ExitStack) -> Iterator[None]:
    """When ``cleanup`` closes, delete the scratch folders this thread created within the block."""
    token = _cleanup.set(cleanup)
    try:
        yield
    finally:
        _cleanup.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a scratch table.

    This truncates the lineage, freezes nondeterministic values, and gives Spark accurate size
    statistics for deciding whether to broadcast the result.
    """
    return _write_and_read(rows.sparkSession, rows, scratch_location(rows.sparkSession))


@contextmanager
def scratch_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the table through ``spark`` and delete it on block exit."""
    folder = OwnedFolder(spark, shared_folder(spark), "tillhouse-")
    try:
        yield _write_and_read(spark, rows, folder.location)
    finally:
        folder.remove()


def _write_and_read(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    rows.write.mode("append").parquet(location)
    return spark.read.schema(rows.schema).parquet(location)
