"""Tests for detecting late-arriving line items and days with missing or doubled sales."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from tests.shop import AUDIT_VALUES
from tests.tables import make_df, values
from tillhouse.model.branch import BRANCH_SALE, BRANCH_SALE_ITEM
from tillhouse.quality import queries
from tillhouse.quality.monitoring import summarize_late_entries, detect_anomalous_days

# Seasonality factors for a synthetic branch: January to December, and Monday to Sunday (closed).
MONTH_FACTORS = (0.8, 0.9, 1, 1, 1, 1.3, 1.4, 1.3, 1, 1, 1.1, 1.8)
WEEKDAY_FACTORS = (0.9, 0.8, 0.9, 1, 1.2, 1.7, 0)


@pytest.mark.parametrize("volume", [35, 3500])
def test_detects_missing_and_doubled_days_despite_seasonality(spark, volume):
    rng = np.random.default_rng(0)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(730)]
    counts = {
        d: rng.poisson(
            volume * MONTH_FACTORS[d.month - 1] * WEEKDAY_FACTORS[d.weekday()]
        )
        for d in days
    }
    counts[date(2024, 5, 16)] = 0
    counts[date(2024, 12, 6)] *= 2
    schema = "branch_code string, sale_date date, n int"
    daily_df = make_df(spark, schema, [("west", *day) for day in counts.items()])
    orders_df = daily_df.select(
        "branch_code", "sale_date", explode(array_repeat(lit(0), "n"))
    )
    assert values(detect_anomalous_days(orders_df), "sale_date") == [
        ("2024-05-16",),
        ("2024-12-06",),
    ]


def test_reports_few_anomalies_on_sample_data_and_none_on_empty_data(
    spark, large_dir, empty_dir
):
    assert (
        queries.unusual_days(spark, large_dir).filter("branch_code = 'west'").count()
        <= 3
    )
    assert queries.unusual_days(spark, empty_dir).collect() == []


def test_late_line_with_on_time_header_determines_refresh_lookback(spark):
    def with_metadata(row, entered_at):
        return (*row, AUDIT_VALUES[0], entered_at, "west")

    sales_df = make_df(
        spark, BRANCH_SALE, [with_metadata((1, 1, "2025-01-06", "3"), "2025-01-06")]
    )
    entry_times = {1: "2025-01-12 23:59", 2: "2025-03-07"}
    lines = [
        with_metadata((line, 1, 1, "1", "2", "2"), ts)
        for line, ts in entry_times.items()
    ]
    assert values(
        summarize_late_entries(sales_df, make_df(spark, BRANCH_SALE_ITEM, lines))
    ) == [
        ("west", "2025-01-01", 1, 0, 1, 0, "0.00", None),
        ("west", "2025-03-01", 0, 0, 1, 1, "2.00", 60),
    ]
