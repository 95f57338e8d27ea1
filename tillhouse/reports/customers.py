"""Customer RFM (recency, frequency, monetary) scoring and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    datediff,
    posexplode,
    struct,
    timestamp_diff,
    trunc,
)

from tillhouse.functions.money import safe_ratio, total
from tillhouse.model.branch import CUSTOMER_KEY
from tillhouse.model.table import TOTAL_AMOUNT
from tillhouse.operators.ordering import range_partition_and_sort, with_running_sums
from tillhouse.storage.scratch import materialize

MAX_SCORE = 5

# The measure behind each score. Recency is negated so that higher is always better.
RFM_MEASURES = {"r_score": "-recency_days", "f_score": "orders", "m_score": "revenue"}


def customer_activity(orders: DataFrame) -> DataFrame:
    """Compute ``orders``, ``revenue`` and ``recency_days`` for each customer with orders.

    Recency is relative to the chain's last sale.
    """
    customer_totals = materialize(
        orders.groupBy(*CUSTOMER_KEY).agg(
            F.max("sale_date").alias("last_date"),
            count("*").alias("orders"),
            total("line_amount").alias("revenue"),
        )
    )
    recency = datediff(customer_totals.agg(F.max("last_date")).scalar(), "last_date")
    return customer_totals.select(
        *CUSTOMER_KEY, recency.alias("recency_days"), "orders", "revenue"
    )


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 within each branch.

    Scores are quintiles based on the share of the branch's customers with a strictly worse value,
    so ties get the same score. Only the distinct values are sorted, to find the score thresholds,
    which avoids sorting all customers.
    """
    measures = [F.expr(expr).cast(TOTAL_AMOUNT) for expr in RFM_MEASURES.values()]

    def score_measure(index: int) -> Column:
        thresholds_met = F.filter(
            "steps", lambda x: (x.scale == index) & (x.value <= measures[index])
        )
        return array_max(thresholds_met["score"]).cast("int")

    with_thresholds = activity.join(
        broadcast(_score_thresholds(activity, measures)), "branch_code"
    )
    scores = {name: score_measure(index) for index, name in enumerate(RFM_MEASURES)}
    return with_thresholds.withColumns(scores).drop("steps")


def monthly_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by first purchase month."""
    customer_months = orders.groupBy(
        *CUSTOMER_KEY, trunc("sale_date", "month").alias("month")
    ).agg(F.sum("line_amount").alias("revenue"))
    cohort_key = ["branch_code", "cohort_month"]
    months_since = timestamp_diff(
        "MONTH",
        col("cohort_month").cast("timestamp_ntz"),
        col("month").cast("timestamp_ntz"),
    )
    activity = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*CUSTOMER_KEY))
        )
        .groupBy(*cohort_key, months_since.cast("int").alias("months_since"))
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(*cohort_key))
    return activity.select(
        *cohort_key,
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        safe_ratio(col("active_customers"), cohort_size).alias("retention"),
    )


def _score_thresholds(activity: DataFrame, measures: list[Column]) -> DataFrame:
    """Return the minimum value for each score, per branch and measure index (``scale``)."""
    measure_key = ["branch_code", "scale"]
    value_counts = (
        activity.select(
            "branch_code", posexplode(array(*measures)).alias("scale", "value")
        )
        .groupBy(*measure_key, "value")
        .count()
    )
    sorted_counts = range_partition_and_sort(value_counts, [*measure_key, "value"])
    customer_counts = activity.groupBy("branch_code").agg(count("*").alias("customers"))
    return (
        with_running_sums(sorted_counts, measure_key, so_far=col("count"))
        .join(broadcast(customer_counts), "branch_code")
        .groupBy(
            *measure_key,
            F.expr(f"1 + {MAX_SCORE} * (so_far - count) DIV customers AS score"),
        )
        .agg(F.min("value").alias("value"))
        .groupBy("branch_code")
        .agg(collect_list(struct("scale", "score", "value")).alias("steps"))
    )
