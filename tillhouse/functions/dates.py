"""Calendar and ISO-week arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    dayofmonth,
    explode,
    expr,
    floor,
    month,
    sequence,
    trunc,
    unix_seconds,
    weekofyear,
    when,
    year,
)

SECONDS_PER_DAY = 86_400


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the calendar ``year``, ``month`` and ``day`` of a date."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
    }


def year_month_key(date_col: Column | str) -> Column:
    """Return a date's month as a sortable YYYYMM integer, such as 202512."""
    return year(date_col) * 100 + month(date_col)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of a date's ISO week."""
    return trunc(date_col, "week")


def week_parts(monday: Column | str) -> dict[str, Column]:
    """Return the ISO year, week number and end date of the week starting on ``monday``.

    The ISO year is the year of the week's Thursday, which can differ from Monday's around New Year.
    """
    return {
        "iso_year": year(date_add(monday, 3)),
        "iso_week": weekofyear(monday),
        "week_end_date": date_add(monday, 6),
    }


def explode_date_range(start: Column, end: Column, step: int = 1) -> Column:
    """Generate a row every ``step`` days through ``end``; null or reversed bounds yield no rows."""
    return explode(
        when(start <= end, sequence(start, end, expr(f"INTERVAL {step} DAY")))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
