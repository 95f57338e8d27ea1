"""Mergeable quantile sketches stored as DataFrame rows.

A sketch counts values in logarithmic buckets, so the relative error of every quantile is at most
``RELATIVE_ACCURACY`` (Masson, Rim and Lee, "DDSketch", VLDB 2019). Sketches are merged by summing
bucket counts. Unlike randomised sketches, they are unaffected by partitioning and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, ln, when

RELATIVE_ACCURACY = 0.005
GAMMA = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
MIN_VALUE = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch of (``bucket``, ``count``) rows per key, clamping values below ``MIN_VALUE``."""
    bucket = ceil(ln(greatest(value_column, lit(MIN_VALUE))) / math.log(GAMMA))
    return (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across sources or crawls."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the ``count`` and named quantiles per key. A key has at most a few thousand buckets."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    bucket_value = 2 * F.pow(lit(GAMMA), "bucket") / (GAMMA + 1)
    quantiles = (
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)
