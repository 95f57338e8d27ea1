"""Skew-safe joins that keep a hot key from overloading a single task.

Adaptive query execution (AQE) splits skewed join partitions automatically, with two exceptions
that these helpers work around: it never splits the right side of a semi or anti join, and it skips
joins where one side is already partitioned by the join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead, lit, xxhash64


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, which may have duplicate keys."""
    return left.join(right.select(*keys).distinct(), list(keys), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``."""
    return left.join(right.select(*keys).distinct(), list(keys), "left_anti")


def not_stored(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti join ``batch`` against ``existing``, a much larger table with unique keys.

    A plain anti join would shuffle every existing key. Filtering the table to the batch's keys
    first lets Spark broadcast the batch, if it is small enough, and only scan the table.
    """
    return join_summary(
        batch, semi_join(existing.select(*keys), batch, keys), keys, "left_anti"
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` that was just grouped or joined by the same ``keys``.

    Adding a hash of the keys to the join key forces a separate shuffle of the summary, which AQE
    requires to split a skewed partition of ``df``.
    """
    key_hash = xxhash64(*keys)
    left = df.withColumn("_hash", key_hash)
    right = summary.withColumn("_hash", key_hash)
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def with_exists_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col``, true if the key is in ``lookup``. Lookup keys must be unique."""
    flagged = df.join(
        lookup.select(*keys, lit(True).alias(flag_col)), list(keys), "left"
    )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def join_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], on: str, since: str
) -> DataFrame:
    """Join each row to the latest version of its key with ``since`` on or before its ``on`` date.

    ``versions`` must have at most one row per key and date. Unmatched rows get nulls.
    """
    value_cols = [column for column in versions.columns if column not in (*keys, since)]
    intervals = versions.select(
        xxhash64(*keys).alias("_hash"),
        *(col(key).alias(f"_{key}") for key in keys),
        col(since).alias("_since"),
        lead(since).over(Window.partitionBy(*keys).orderBy(since)).alias("_until"),
        *value_cols,
    )
    keys_match = [
        xxhash64(*keys) == col("_hash"),
        *(col(k) == col(f"_{k}") for k in keys),
    ]
    is_effective = expr(f"_since <= {on} AND (_until IS NULL OR {on} < _until)")
    return df.join(intervals, [*keys_match, is_effective], "left").select(
        *df.columns, *value_cols
    )
