"""Sales by day, week, month and year.

All window functions run on daily or weekly aggregates, so the date range bounds the partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    trunc,
    when,
)

from tillhouse.functions.dates import (
    calendar_parts,
    explode_date_range,
    week_parts,
    week_start,
)
from tillhouse.functions.money import safe_average, coalesce_zero, safe_ratio, total
from tillhouse.model.branch import CUSTOMER_KEY
from tillhouse.model.table import (
    TOTAL_AMOUNT,
    TOTAL_QUANTITY,
    WEEK_AMOUNT,
    WEEK_QUANTITY,
)
from tillhouse.storage.scratch import materialize

# Grouping columns for each level of the calendar rollup.
LEVELS = {
    "day": ["year", "month", "day"],
    "month": ["year", "month"],
    "year": ["year"],
    "all": [],
}


def weekly_report(orders: DataFrame) -> DataFrame:
    """Build the ad hoc weekly sales report.

    Unlike in the mart, ``avg_check`` is the average of the order header totals weighted by line
    count, and ``avg_items_per_order`` is not rounded.
    """
    weighted_total = F.sum(col("total_amount") * col("line_count"))
    return orders.groupBy(
        week_start("sale_date").alias("week_start"), "branch_code"
    ).agg(
        total("line_amount", WEEK_AMOUNT).alias("revenue_total"),
        total("quantity", WEEK_QUANTITY).alias("items_qty_total"),
        count("*").cast("int").alias("orders_count"),
        safe_average(weighted_total, F.sum("line_count"), WEEK_AMOUNT).alias(
            "avg_check"
        ),
        safe_ratio(F.sum("quantity"), count("*")).alias("avg_items_per_order"),
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders per branch and ``sale_date`` into measures that are additive across days.

    ``first_in_<level>`` counts the customers whose first purchase of that day, month, year or of
    all time falls on that date. Summing it over such a period gives the distinct customer count.
    """
    customer_days = orders.groupBy(*CUSTOMER_KEY, "sale_date").agg(
        F.sum("line_amount").alias("revenue"),
        F.sum("quantity").alias("items_qty"),
        count("*").alias("orders"),
    )
    previous_sale_date = lag("sale_date").over(
        Window.partitionBy(*CUSTOMER_KEY).orderBy("sale_date")
    )

    def count_first_purchases(unit: str) -> Column:
        return count_if(
            isnull("previous") | (col("previous") < trunc("sale_date", unit))
        )

    return (
        customer_days.withColumn("previous", previous_sale_date)
        .groupBy("branch_code", "sale_date")
        .agg(
            total("revenue").alias("revenue"),
            total("items_qty", TOTAL_QUANTITY).alias("items_qty"),
            F.sum("orders").alias("orders"),
            count("*").alias("first_in_day"),
            count_first_purchases("month").alias("first_in_month"),
            count_first_purchases("year").alias("first_in_year"),
            count_if(isnull("previous")).alias("first_in_all"),
        )
    )


def sales_as_of(orders: DataFrame) -> DataFrame:
    """Compute each branch's daily running totals from its first sale to the chain's last sale."""
    daily_totals = materialize(daily_sales(orders))
    last_sale_date = daily_totals.agg(F.max("sale_date")).scalar()
    branch_window = Window.partitionBy("branch_code").orderBy("sale_date")
    cumulative = daily_totals.select(
        "branch_code",
        "sale_date",
        date_sub(lead("sale_date").over(branch_window), 1).alias("holds_until"),
        F.sum("revenue").over(branch_window).cast(TOTAL_AMOUNT).alias("revenue"),
        F.sum("items_qty").over(branch_window).cast(TOTAL_QUANTITY).alias("items_qty"),
        F.sum("orders").over(branch_window).alias("orders"),
        F.sum("first_in_all").over(branch_window).alias("customers"),
    ).withColumn("holds_until", coalesce("holds_until", last_sale_date))
    as_of_date = explode_date_range(col("sale_date"), col("holds_until")).alias(
        "as_of_date"
    )
    return cumulative.select(
        "branch_code", as_of_date, "revenue", "items_qty", "orders", "customers"
    )


def calendar_rollup(orders: DataFrame) -> DataFrame:
    """Roll up sales to each of ``LEVELS``, per branch and chain-wide (null ``branch_code``)."""
    grouping_sets = [
        [*branch, *parts]
        for parts in LEVELS.values()
        for branch in (["branch_code"], [])
    ]
    totals = (
        daily_sales(orders)
        .withColumns(calendar_parts("sale_date"))
        .groupingSets(grouping_sets, "branch_code", *LEVELS["day"])
        .agg(
            total("revenue").alias("revenue"),
            total("items_qty", TOTAL_QUANTITY).alias("items_qty"),
            F.sum("orders").alias("orders"),
            *(
                F.sum(f"first_in_{level}").alias(f"customers_of_{level}")
                for level in LEVELS
            ),
        )
    )
    level = coalesce(
        *(when(isnotnull(c), c) for c in ("day", "month", "year")), lit("all")
    )
    customer_count = coalesce(
        *(when(level == n, col(f"customers_of_{n}")) for n in LEVELS)
    )
    return totals.filter("orders > 0").select(
        level.alias("level"),
        "branch_code",
        *LEVELS["day"],
        "revenue",
        "items_qty",
        "orders",
        customer_count.alias("customers"),
        safe_average(col("revenue"), col("orders"), WEEK_AMOUNT).alias("avg_check"),
    )


def weekly_revenue(orders: DataFrame) -> DataFrame:
    """Compute ``revenue`` for each branch and ``week_start_date`` with sales."""
    grouped = orders.groupBy(
        "branch_code", week_start("sale_date").alias("week_start_date")
    )
    return grouped.agg(total("line_amount").alias("revenue"))


def week_over_week(orders: DataFrame) -> DataFrame:
    """Compare weekly revenue week over week and year over year, with a rolling four-week total.

    Missing weeks between a branch's first and last sale are filled with 0.
    """
    sales_week = col("week_start_date")
    next_sales_week = lead(sales_week).over(
        Window.partitionBy("branch_code").orderBy(sales_week)
    )
    filled_weeks = (
        weekly_revenue(orders)
        .withColumn("until", coalesce(date_sub(next_sales_week, 7), sales_week))
        .withColumn("monday", explode_date_range(sales_week, col("until"), step=7))
        .withColumn(
            "revenue", coalesce_zero(when(col("monday") == sales_week, col("revenue")))
        )
        .withColumns(week_parts("monday"))
    )
    branch_window = Window.partitionBy("branch_code").orderBy("monday")
    yoy_window = Window.partitionBy("branch_code", "iso_week").orderBy("iso_year")
    previous_revenue = lag("revenue").over(branch_window)
    four_week_revenue = F.sum("revenue").over(branch_window.rowsBetween(-3, 0))
    return filled_weeks.select(
        "branch_code",
        "iso_year",
        "iso_week",
        "revenue",
        previous_revenue.alias("previous_revenue"),
        safe_ratio(col("revenue"), previous_revenue).alias("week_ratio"),
        F.max("revenue")
        .over(yoy_window.rangeBetween(-1, -1))
        .alias("last_year_revenue"),
        four_week_revenue.cast(TOTAL_AMOUNT).alias("four_week_revenue"),
    )
