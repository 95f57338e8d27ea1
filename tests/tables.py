"""Build small test tables from Python values, with dates, timestamps and decimals as strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.table import Table

SIMPLE_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp": (
        pa.timestamp("us", "UTC"),
        lambda value: datetime.fromisoformat(str(value)).replace(tzinfo=timezone.utc),
    ),
}


def make_arrow_table(
    column_types: Mapping[str, str], rows: Iterable[tuple]
) -> pa.Table:
    """Build an Arrow table from ``rows`` using the given Spark SQL types."""
    rows, columns = list(rows), {}
    for index, (name, sql_type) in enumerate(column_types.items()):
        if sql_type.startswith("decimal"):
            precision, scale = map(int, sql_type[len("decimal(") : -1].split(","))
            arrow_type, convert = pa.decimal128(precision, scale), Decimal
        else:
            arrow_type, convert = SIMPLE_TYPES[sql_type]
        column_values = [
            None if row[index] is None else convert(row[index]) for row in rows
        ]
        columns[name] = pa.array(column_values, arrow_type)
    return pa.table(columns)


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame whose ``schema`` is a Table or a ``"name type, name type"`` DDL string."""
    ddl = schema.ddl if isinstance(schema, Table) else schema
    column_types = dict(column.split() for column in ddl.split(", "))
    return spark.createDataFrame(make_arrow_table(column_types, rows))


def write_input_file(data_dir: Path, table: Table, rows: Iterable[tuple]) -> None:
    """Append ``rows`` to ``table`` under ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table.types, rows), table_dir / f"{uuid4().hex}.parquet"
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, stringifying dates, times and decimals."""

    def normalize(value: object) -> object:
        if isinstance(value, datetime):
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return str(value) if isinstance(value, (date, Decimal)) else value

    rows = [tuple(map(normalize, row)) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
