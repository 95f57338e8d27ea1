"""Weekly sales measures and reporting weeks."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tillhouse.functions.dates import explode_date_range, week_start
from tillhouse.functions.money import safe_average, total
from tillhouse.model.period import Period
from tillhouse.model.table import WEEK_AMOUNT, WEEK_QUANTITY


def weeks_in_period(spark: SparkSession, period: Period) -> DataFrame:
    """Return the ``week_start_date`` of each week overlapping ``period``; empty if it is invalid."""
    start = lit(period.start).cast("date")
    end = lit(period.end).cast("date")
    week_starts = explode_date_range(when(start <= end, week_start(start)), end, step=7)
    return spark.range(1, numPartitions=1).select(week_starts.alias("week_start_date"))


def aggregate_orders_weekly(orders: DataFrame) -> DataFrame:
    """Aggregate orders into the mart's six measures per ``branch_code`` and ``week_start_date``."""
    return _with_averages(
        _group_by_week(orders, "branch_code").agg(
            *_sum_exprs(),
            count("*").cast("int").alias("orders_count"),
            count_distinct("customer_id").cast("int").alias("customers_count"),
        )
    )


def aggregate_facts_weekly(facts: DataFrame) -> DataFrame:
    """Aggregate facts into the mart's six measures per ``branch_key`` and ``week_start_date``.

    Lines of one sale loaded at different times can differ in date or customer, so both counts are
    distinct counts. The sums are computed separately: a combined aggregation would shuffle two
    wide decimals with every distinct id, which costs more than a second narrow scan.
    """
    grouped = _group_by_week(facts, "branch_key")
    counts = grouped.agg(
        count_distinct("sale_id").cast("int").alias("orders_count"),
        count_distinct("customer_key").cast("int").alias("customers_count"),
    )
    return _with_averages(
        grouped.agg(*_sum_exprs()).join(counts, ["branch_key", "week_start_date"])
    )


def _group_by_week(sales: DataFrame, branch_col: str) -> GroupedData:
    return sales.groupBy(branch_col, week_start("sale_date").alias("week_start_date"))


def _sum_exprs() -> list[Column]:
    return [
        total("line_amount", WEEK_AMOUNT).alias("revenue_total"),
        total("quantity", WEEK_QUANTITY).alias("items_qty_total"),
    ]


def _with_averages(weekly_totals: DataFrame) -> DataFrame:
    order_count = col("orders_count")
    return weekly_totals.withColumns(
        {
            "avg_check": safe_average(col("revenue_total"), order_count, WEEK_AMOUNT),
            "avg_items_per_order": safe_average(
                col("items_qty_total"), order_count, WEEK_QUANTITY
            ),
        }
    )
