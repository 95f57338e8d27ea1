"""Name matching and strict parsing of exported text fields.

Spark's casts accept signs, exponents, tabs and partial dates. These parsers each accept a single
format, trim only surrounding spaces, and return null for everything else.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    translate,
    trim,
    when,
)

ASCII_WHITE_SPACE = "\t\n\v\f\r "


def name_key(name: Column | str) -> Column:
    """Build a match key by removing ASCII whitespace. Case and no-break spaces are preserved."""
    return translate(name, ASCII_WHITE_SPACE, "")


def words(text: Column | str) -> Column:
    """Tokenize text in any script into distinct lowercase words and numbers."""
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(tokens)


def parse_id(field: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint."""
    return _cast_if_matches(field, "[0-9]{1,18}", "bigint")


def parse_decimal(field: Column, data_type: str) -> Column:
    """Parse an unsigned decimal, rounding half up; return null if it overflows ``data_type``."""
    return _cast_if_matches(field, r"[0-9]+(\.[0-9]+)?", data_type)


def parse_date(field: Column) -> Column:
    """Parse a valid Gregorian date in YYYY-MM-DD format, from year 0001 onward."""
    return _cast_if_matches(field, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def _cast_if_matches(field: Column, pattern: str, data_type: str) -> Column:
    trimmed = trim(field)
    return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed.try_cast(data_type))
