"""Lossless reading and writing of headerless, pipe-delimited UTF-8 extracts.

Pipes and quotes use standard CSV quoting. Line breaks are escaped instead, which
keeps every record on one line and lets Spark split a large file across tasks.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import StructType

# Backslashes are escaped first, as octal rather than by doubling. This makes each escape
# reversible with a plain replacement and prevents values from colliding with the null marker.
ESCAPES = (
    ("\\", r"\134"),
    ("\n", r"\n"),
    ("\r", r"\r"),
    ("\0", r"\000"),
    ("\N{BYTE ORDER MARK}", r"\357\273\277"),
)

CSV_OPTIONS = {
    "sep": "|",
    "header": False,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_extract(df: DataFrame, location: str) -> None:
    """Write ``df`` to a new folder as a pipe-delimited extract."""
    _replace_in_string_columns(df, ESCAPES).write.options(**CSV_OPTIONS).csv(location)


def read_extract(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read and unescape an extract. A record that does not match ``schema`` fails the job."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(location)
    return _replace_in_string_columns(
        df, [(escaped, unescaped) for unescaped, escaped in reversed(ESCAPES)]
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_columns = {name: col(name) for name, dtype in df.dtypes if dtype == "string"}
    for old, new in replacements:
        string_columns = {
            name: replace(column, lit(old), lit(new))
            for name, column in string_columns.items()
        }
    return df.withColumns(string_columns)
