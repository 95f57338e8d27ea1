"""Skew-safe per-group selection and aggregation that never load a whole group into one task."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

NUM_SALT_BUCKETS = 1024
MIN_BIGINT = -(2**63)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` with nulls first."""
    return _select_per_key(df, keys, min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` with nulls first."""
    return _select_per_key(df, keys, max_by, order_by)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Select one row per key. Unlike a window, aggregating shuffles one row per key per task."""
    value_cols = [column for column in df.columns if column not in keys]
    if [dtype for _, dtype in df.select(*order_by).dtypes] == ["bigint"]:
        # Without structs, Spark can use hash aggregation for numbers and dates and skip the sort.
        rank = coalesce(*order_by, lit(MIN_BIGINT))
        return df.groupBy(*keys).agg(
            *(agg_func(column, rank).alias(column) for column in value_cols)
        )
    selected_row = agg_func(struct(*value_cols), struct(*order_by)).alias("_chosen")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_chosen.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``position`` column.

    Spark also applies a small rank limit before the shuffle, so each task shuffles at most
    ``n`` rows per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add group-level aggregates to every row. Keys must not be null.

    A window would sort a whole group in one task. Instead, rows are salted by ``spread_by``,
    columns that vary within a group, and the aggregates are replicated once per salt the group
    uses. A skewed group is spread across many tasks, while a single-row group is not replicated.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(NUM_SALT_BUCKETS)))
    totals_per_salt = (
        salted.groupBy(*keys)
        .agg(collect_set("_salt").alias("_salt"), *agg_exprs)
        .withColumn("_salt", explode("_salt"))
    )
    return salted.join(totals_per_salt, [*keys, "_salt"]).drop("_salt")
