"""Run a streaming query that applies each micro-batch to a table store."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.table import Table
from tillhouse.storage.layers import compact_tables
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.store import TableStore

MAX_SMALL_FOLDERS = 32


def start_stream(
    name: str,
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[TableStore, DataFrame], None],
    every: str | None = None,
    tables_to_compact: Sequence[Table] = (),
) -> StreamingQuery:
    """Apply each micro-batch of ``stream`` to ``store``, resuming from the checkpoint for ``name``.

    With a trigger interval such as ``every="1 minute"``, the query runs until stopped. Without one,
    it processes the available files and terminates. The checkpoint is kept in the store, alongside
    the tables that it tracks. Tables in ``tables_to_compact`` are compacted periodically.

    Each micro-batch is materialized first, so ``apply_batch`` can reuse it without recomputing
    the stream's plan, and Spark knows its size when deciding whether to broadcast it.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_table(store.spark, batch_df) as materialized_df:
            apply_batch(store, materialized_df)
        compact_tables(store, tables_to_compact, MAX_SMALL_FOLDERS)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", store.folder.path(f"_progress/{name}"))
        .trigger(**trigger)
        .start()
    )
