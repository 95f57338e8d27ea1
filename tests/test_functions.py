"""Test boundary cases of the date, money and text expressions."""

from datetime import date, timedelta

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from tests.tables import make_df, values
from tillhouse.functions import dates, money, text


def test_weeks_match_iso_calendar_at_year_boundaries(spark):
    days = [
        date(year, 12, 25) + timedelta(n)
        for year in range(1994, 2030)
        for n in range(14)
    ]
    weeks_df = make_df(spark, "day date", [(day,) for day in days])
    weeks_df = weeks_df.withColumn("monday", dates.week_start("day"))
    for row in weeks_df.withColumns(dates.week_parts("monday")).collect():
        year, week, _ = row.day.isocalendar()
        bounds = date.fromisocalendar(year, week, 1), date.fromisocalendar(
            year, week, 7
        )
        assert (row.iso_year, row.iso_week, row.monday, row.week_end_date) == (
            year,
            week,
            *bounds,
        )


def test_date_range_is_inclusive_and_empty_for_null_or_reversed_bounds(spark):
    bounds = [
        ("2024-02-28", "2024-03-01"),
        ("2024-01-02", "2024-01-01"),
        (None, "2024-01-01"),
    ]
    days_df = make_df(spark, "a date, b date", bounds).select(
        dates.explode_date_range(col("a"), col("b"))
    )
    assert values(days_df) == [("2024-02-28",), ("2024-02-29",), ("2024-03-01",)]


def test_utc_date_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        ("1969-12-31 23:59:59.999999",),
        ("2025-01-01 23:59:59.999999",),
        ("2025-01-02",),
    ]
    days_df = make_df(spark, "at timestamp", timestamps).select(dates.utc_date("at"))
    assert values(days_df) == [("1969-12-31",), ("2025-01-01",), ("2025-01-02",)]


def test_average_rounds_half_up_once_and_is_zero_without_orders(spark):
    # The second average is 0.0049999999..., which double rounding would turn into 0.01.
    totals = [("26.01", 2), ("5000000.00", 1_000_000_001), ("5.00", 0)]
    df = make_df(spark, "amount decimal(38,2), orders bigint", totals)
    average = money.safe_average(col("amount"), col("orders"), "decimal(16,2)")
    assert values(df.select(average)) == [("0.00",), ("0.00",), ("13.01",)]


def test_line_amount_rounds_half_up_and_raises_on_overflow(spark):
    def compute_amount(quantity, price):
        line_df = make_df(
            spark, "quantity decimal(12,3), price decimal(12,2)", [(quantity, price)]
        )
        return values(line_df.select(money.line_amount_at_price("price")))

    assert compute_amount("0.500", "1.01") == [("0.51",)]
    with pytest.raises(ArithmeticException):
        compute_amount("999999999", "9999999999")


def test_name_key_removes_only_ascii_whitespace(spark):
    names_df = make_df(spark, "name string", [(" A\tb\n\v\f\rc\N{NO-BREAK SPACE}🙂 ",)])
    assert values(names_df.select(text.name_key("name"))) == [
        ("Abc\N{NO-BREAK SPACE}🙂",)
    ]
