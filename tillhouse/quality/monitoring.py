"""Monitoring for late, missing or duplicated sales that constraint checks cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    median,
    percentile,
    sqrt,
    trunc,
    try_divide,
    weekday,
    when,
)

from tillhouse.functions.dates import explode_date_range, utc_date, week_start
from tillhouse.functions.money import total
from tillhouse.model.branch import SALE_KEY
from tillhouse.operators.groups import union_all
from tillhouse.operators.ordering import range_partition_and_sort, with_lag
from tillhouse.plans.sales import join_sale_lines
from tillhouse.storage.scratch import materialize

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_SCALE_FACTOR = 1.4826


def summarize_late_entries(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize sales and lines entered after their week ended, per branch and entry month.

    Every late entry makes a stored week stale, including a late line on an on-time sale.
    ``late_amount`` sums the late lines. ``max_days_late`` is the lookback that a fixed-window
    refresh would have needed.
    """
    entries = union_all(
        df.withColumn("is_line", lit(is_line))
        for df, is_line in ((sales, False), (join_sale_lines(sales, lines), True))
    )
    entry_date = utc_date("modifieddate")
    is_line = col("is_line")
    is_late = col("sale_date") < week_start(entry_date)
    return entries.groupBy(
        "branch_code", trunc(entry_date, "month").alias("entry_month")
    ).agg(
        count_if(~is_line).alias("sales"),
        count_if(~is_line & is_late).alias("late_sales"),
        count_if(is_line).alias("lines"),
        count_if(is_line & is_late).alias("late_lines"),
        total(when(is_late, col("line_amount"))).alias("late_amount"),
        F.max(when(is_late, datediff(entry_date, "sale_date"))).alias("max_days_late"),
    )


def find_receipt_gaps(sales: DataFrame) -> DataFrame:
    """Find gaps in each branch's sale ids, which indicate receipts voided or lost in transfer."""
    sorted_ids = range_partition_and_sort(sales.select(*SALE_KEY), SALE_KEY)
    lagged_ids = with_lag(sorted_ids, ["branch_code"], "sale_id", "previous_id")
    return lagged_ids.filter("previous_id + 1 < sale_id").selectExpr(
        "branch_code",
        "previous_id + 1 AS first_missing_id",
        "sale_id - 1 AS last_missing_id",
    )


def detect_anomalous_days(
    orders: DataFrame, min_change: float = 0.5, num_stddevs: float = 4
) -> DataFrame:
    """Return days when a branch's ``orders`` count is far from its ``usual_orders`` baseline.

    This catches a load that missed a day or a restore that ran twice. The baseline is the weekday
    average times the rolling median of weekday-normalized counts over 7 days on either side, so it
    tracks seasonality but is robust to a few outliers. To be flagged, a day must deviate by more
    than the fraction ``min_change`` of the baseline, regardless of volume, and by more than
    ``num_stddevs`` times both the Poisson and the branch's MAD-based standard deviation. Days
    without orders count as 0.
    """
    day_key = ["branch_code", "sale_date"]
    daily_counts = materialize(orders.groupBy(*day_key).agg(count("*").alias("orders")))
    date_spine = (
        daily_counts.groupBy("branch_code")
        .agg(F.min("sale_date").alias("opened"))
        .withColumn("until", daily_counts.agg(F.max("sale_date")).scalar())
        .select(
            "branch_code",
            explode_date_range(col("opened"), col("until")).alias("sale_date"),
        )
    )
    branch_window = Window.partitionBy("branch_code")
    weekday_avg = avg("orders").over(
        Window.partitionBy("branch_code", weekday("sale_date"))
    )
    rolling_window = branch_window.orderBy("sale_date").rowsBetween(-7, 7)
    rolling_median = percentile(try_divide("orders", "weekday"), 0.5).over(
        rolling_window
    )
    baseline = greatest("usual_orders", lit(1))
    deviation = expr("abs(orders - usual_orders)")
    robust_stddev = (
        MAD_SCALE_FACTOR * median(deviation / baseline).over(branch_window) * baseline
    )
    tolerance = greatest(
        min_change * baseline, num_stddevs * greatest(sqrt(baseline), robust_stddev)
    )
    return (
        date_spine.join(daily_counts, day_key, "left")
        .fillna({"orders": 0})
        .withColumn("weekday", weekday_avg)
        .withColumn("usual_orders", rolling_median * col("weekday"))
        .withColumn("tolerance", tolerance)
        .filter(deviation > col("tolerance"))
        .select(*day_key, "orders", "usual_orders")
    )
