"""Reports that use bounded-size sketches to avoid expensive full aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    trunc,
    xxhash64,
)

from tillhouse.functions.dates import calendar_parts
from tillhouse.model.branch import PRODUCT_KEY
from tillhouse.model.table import WEEK_AMOUNT, Table
from tillhouse.storage.scratch import materialize

# 2**14 registers: at most 16 kB per sketch, and a standard error under 1%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MAX_COUNTERS = 2**16

DAILY_CUSTOMERS = Table(
    "daily_customers",
    {
        "branch_code": "string",
        "sale_date": "date",
        "line_count": "bigint",
        "customers": "binary",
    },
    key=("branch_code", "sale_date"),
)


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of customers per branch and day."""
    return orders.groupBy(*DAILY_CUSTOMERS.key).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per week, month and year by merging the daily sketches."""
    periods = [
        struct(
            lit(unit).alias("period"), trunc("sale_date", unit).alias("period_start")
        )
        for unit in ("week", "month", "year")
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("branch_code", "period", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per branch and month."""
    order_value = col("line_amount").cast(WEEK_AMOUNT)
    estimates = percentile_approx(
        order_value, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.withColumns(calendar_parts("sale_date"))
        .groupBy("branch_code", "year", "month")
        .agg(
            count("*").alias("orders"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_products(lines: DataFrame, k: int = 500) -> DataFrame:
    """Find products that account for at least 1/``k`` of all lines, with their line counts.

    Counting every product would shuffle the whole catalogue from every task. The first pass counts
    lines in a fixed number of hash buckets, so collisions can only overestimate a product's count.
    At most ``k`` buckets reach the threshold, and the second pass counts only their products.
    """
    hashed = lines.select(
        *PRODUCT_KEY, pmod(xxhash64(*PRODUCT_KEY), MAX_COUNTERS).alias("counter")
    )
    bucket_counts = materialize(hashed.groupBy("counter").count())
    meets_threshold = col("count") * k >= bucket_counts.agg(F.sum("count")).scalar()
    candidates = hashed.join(
        broadcast(bucket_counts.filter(meets_threshold)), "counter", "left_semi"
    )
    heavy_hitters = candidates.groupBy(*PRODUCT_KEY).count().filter(meets_threshold)
    return heavy_hitters.withColumnRenamed("count", "lines_estimate")
