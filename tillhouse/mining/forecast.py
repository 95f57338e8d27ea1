"""A seasonal forecast of each branch's weekly revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from tillhouse.functions.money import coalesce_zero, safe_ratio
from tillhouse.model.table import WEEK_AMOUNT
from tillhouse.reports.timeline import weekly_revenue
from tillhouse.storage.scratch import materialize

WEEKS_PER_YEAR = 52
BASELINE_WEEKS = 8
LEVEL_WEEKS = 13


def forecast_revenue(orders: DataFrame, start_date: date, weeks: int = 12) -> DataFrame:
    """Forecast ``weeks`` weeks of revenue from ``start_date`` (a Monday), using only earlier sales.

    Seasonality comes from the previous year's chain-wide revenue, which is far less noisy than a
    single branch's. It is scaled by the ratio of the branch's last quarter to the chain's same
    quarter a year earlier. Without that history, the forecast falls back to the baseline, the mean
    of the last eight weeks. ``actual_revenue`` holds actuals for the weeks that ``orders`` covers.
    """
    if start_date.weekday() or not 0 < weeks <= WEEKS_PER_YEAR:
        raise ValueError(
            "a forecast starts on a Monday and covers from one week to one year"
        )

    # Week 0 is the first forecast week, so historical weeks have negative offsets.
    week_offset = (
        (datediff("week_start_date", lit(start_date)) / 7).cast("int").alias("week")
    )
    weekly = materialize(
        weekly_revenue(orders).select("branch_code", week_offset, "revenue")
    )
    history = weekly.filter("week < 0")
    prior_year_by_week = history.groupBy((col("week") + WEEKS_PER_YEAR).alias("week"))
    timeline = (
        history.groupBy("branch_code")
        .agg(greatest(F.min("week"), lit(-LEVEL_WEEKS)).alias("since"))
        .select("branch_code", explode(sequence("since", lit(weeks - 1))).alias("week"))
        .join(weekly, ["branch_code", "week"], "left")
        .join(prior_year_by_week.agg(F.sum("revenue").alias("season")), "week", "left")
        .withColumns(
            {"revenue": coalesce_zero("revenue"), "season": coalesce_zero("season")}
        )
    )

    def select_trailing(num_weeks: int, col_name: str) -> Column:
        return when(col("week").between(-num_weeks, -1), col(col_name))

    by_branch = Window.partitionBy("branch_code")
    baseline = safe_ratio(
        F.sum(select_trailing(BASELINE_WEEKS, "revenue")).over(by_branch),
        lit(BASELINE_WEEKS),
    )
    level = safe_ratio(
        *(
            F.sum(select_trailing(LEVEL_WEEKS, c)).over(by_branch)
            for c in ("revenue", "season")
        )
    )
    has_seasonal_history = (
        F.min(select_trailing(LEVEL_WEEKS, "season")).over(by_branch) > 0
    )
    forecast = when(has_seasonal_history, level * col("season")).otherwise(baseline)
    return timeline.select(
        "branch_code",
        date_add(lit(start_date), col("week") * 7).alias("week_start_date"),
        col("revenue").cast(WEEK_AMOUNT).alias("actual_revenue"),
        baseline.alias("baseline_revenue"),
        forecast.alias("forecast_revenue"),
    ).filter(col("week_start_date") >= start_date)
