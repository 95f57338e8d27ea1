"""Distributed row numbers, running sums and lag/lead for windows too large for one task.

Spark sorts each window partition in a single task. Instead, :func:`range_partition_and_sort`
splits the rows into sorted range partitions of similar size. The other functions compute within
each partition and then apply the carry-over from preceding partitions. Only a group that spans a
partition boundary has a carry-over, so there is at most one carry row per partition, which makes
them safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.storage.scratch import materialize

PARTITION_COL = "_slice"
POSITION_COL = "_place"


def sort_single_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small aggregate, bounded by the number of branches or dates, in a single partition.

    The result is written as one file, with consecutive surrogate keys in ``order_by`` order.
    Repartitioning adds a separate shuffle, so the partial aggregates are still merged in parallel.
    """
    return df.repartition(1).sortWithinPartitions(*order_by)


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort ``df`` globally and add ``PARTITION_COL`` and ``POSITION_COL``.

    ``POSITION_COL`` increases with ``order_by`` and is consecutive within a partition. Range
    boundaries are sampled and could change on recomputation, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = {
        PARTITION_COL: spark_partition_id(),
        POSITION_COL: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_exprs))


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, with one shuffle.

    If ``order_by`` has no ties, the numbering is independent of input order and partitioning.
    """
    sorted_df = range_partition_and_sort(df, order_by)
    stats = sorted_df.groupBy(PARTITION_COL).agg(
        count("*").alias("size"), F.max(POSITION_COL).alias("last")
    )
    last_row_number = F.sum("size").over(Window.orderBy(PARTITION_COL)) + after
    offsets = stats.select(
        PARTITION_COL, (last_row_number - col("last")).alias("_shift")
    )
    joined = sorted_df.join(broadcast(offsets), PARTITION_COL)
    return joined.select(
        *df.columns, (col(POSITION_COL) + col("_shift")).alias(output_col)
    )


def with_running_sums(
    sorted_df: DataFrame, keys: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each named expression.

    ``sorted_df`` must come from :func:`range_partition_and_sort`, with a sort order that starts
    with ``keys``. Keys and summed values must not be null.
    """
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy(PARTITION_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = struct(
        *(F.sum(name).over(preceding_partitions).alias(name) for name in exprs)
    )
    carry = (
        sorted_df.groupBy(PARTITION_COL, *keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .withColumn(
            "_carried", when(count("*").over(preceding_partitions) > 0, prefix_sums)
        )
    )
    running_window = (
        Window.partitionBy(PARTITION_COL, *keys)
        .orderBy(POSITION_COL)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.sum(expr).over(running_window) + coalesce(col("_carried")[name], lit(0))
        for name, expr in exprs.items()
    }
    return (
        _join_partition_carry(sorted_df, keys, carry)
        .withColumns(running_sums)
        .drop("_carried")
    )


def with_lag(
    sorted_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``; null for a group's first row."""
    return _with_offset_value(sorted_df, keys, value_col, output_col, step=1)


def with_lead(
    sorted_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the next row's ``value_col`` as ``output_col``; null for a group's last row."""
    return _with_offset_value(sorted_df, keys, value_col, output_col, step=-1)


def _with_offset_value(
    sorted_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    step: int,
) -> DataFrame:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct(value_col)
    boundary_row = max_by(
        struct(*keys, wrapped.alias("_carried")), col(POSITION_COL) * step
    )
    carry = (
        sorted_df.groupBy(PARTITION_COL)
        .agg(boundary_row.alias("edge"))
        .withColumn("edge", lag("edge", step).over(Window.orderBy(PARTITION_COL)))
        .select(PARTITION_COL, "edge.*")
    )
    local_value = lag(wrapped, step).over(
        Window.partitionBy(PARTITION_COL, *keys).orderBy(POSITION_COL)
    )
    value = coalesce(local_value, "_carried")[value_col]
    return (
        _join_partition_carry(sorted_df, keys, carry)
        .withColumn(output_col, value)
        .drop("_carried")
    )


def _join_partition_carry(
    sorted_df: DataFrame, keys: Sequence[str], carry: DataFrame
) -> DataFrame:
    non_null_carry = carry.filter(col("_carried").isNotNull()).select(
        PARTITION_COL, *keys, "_carried"
    )
    return sorted_df.join(broadcast(non_null_carry), [PARTITION_COL, *keys], "left")
