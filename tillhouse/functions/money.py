"""Exact decimal arithmetic. Casts round half up and, in ANSI mode, fail on overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tillhouse.model.table import AMOUNT, TOTAL_AMOUNT


def coalesce_zero(value: Column | str, data_type: str = TOTAL_AMOUNT) -> Column:
    """Cast ``value`` to ``data_type``, replacing null with 0."""
    return coalesce(value, lit(0)).cast(data_type)


def total(value: Column | str, data_type: str = TOTAL_AMOUNT) -> Column:
    """Return the exact sum of ``value`` over a group, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value), data_type)


def safe_average(amount: Column, count: Column, data_type: str) -> Column:
    """Return ``amount / count`` at the scale of ``data_type``, or 0 if ``count`` is 0.

    Spark keeps only six decimal places when dividing a high-precision decimal, which can cause a
    double-rounding error near a tie. Narrowing ``amount`` first keeps at least seventeen places.
    """
    return coalesce_zero(try_divide(amount.cast("decimal(24,3)"), count), data_type)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def line_amount_at_price(price_col: str, data_type: str = AMOUNT) -> Column:
    """Return a line's ``quantity`` multiplied by ``price_col``, rounded to the cent."""
    return (col("quantity") * col(price_col)).cast(data_type)
