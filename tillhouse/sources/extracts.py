"""Ingestion of the branches' unquoted, pipe-delimited product and sale exports.

Valid lines are parsed into typed rows. The rest are quarantined with their raw text and a reason.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    element_at,
    expr,
    get,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)

from tillhouse.functions.text import parse_date, parse_decimal, parse_id
from tillhouse.model.table import AMOUNT, ID, PRICE, Table, TableSource
from tillhouse.operators.inserting import accept_or_quarantine
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.store import TableStore

LINE_TYPES = {"line_id": ID, "branch_code": "string"}


@dataclass(frozen=True)
class ExportFormat:
    """The fields, parser, and accepted and quarantine tables for one type of export."""

    entity: str
    fields: Mapping[str, str]
    parse: Callable[[DataFrame], DataFrame]
    accepted: Table
    quarantine: Table


def parse_products(lines: DataFrame) -> DataFrame:
    """Parse ``id|name|price`` lines. The name is everything between the first and last pipe."""
    parts = col("parts")
    fields = {
        "product_id": parse_id(get(parts, 0)),
        "product_name": array_join(F.slice(parts, 2, size(parts) - 2), "|"),
        "list_price": parse_decimal(element_at(parts, -1), PRICE),
    }
    fields_by_error = {"bad_id": ["product_id"], "bad_price": ["list_price"]}
    return _parse(lines, size(parts) >= 3, fields, fields_by_error)


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse ``sale_id|sale_date|customer_id|total_amount`` lines."""
    parts = col("parts")
    fields = {
        "sale_id": parse_id(get(parts, 0)),
        "sale_date": parse_date(get(parts, 1)),
        "customer_id": parse_id(get(parts, 2)),
        "total_amount": parse_decimal(get(parts, 3), AMOUNT),
    }
    fields_by_error = {
        "bad_id": ["sale_id", "customer_id"],
        "bad_date": ["sale_date"],
        "bad_amount": ["total_amount"],
    }
    return _parse(lines, size(parts) == 4, fields, fields_by_error)


def ingest(store: TableStore, raw_df: DataFrame, export: ExportFormat) -> None:
    """Deduplicate, parse and store the lines of ``raw_df`` that match ``export.entity``."""
    lines = (
        raw_df.filter(col("entity") == export.entity)
        .select(*LINE_TYPES, "raw_line")
        .distinct()
    )
    with scratch_table(
        store.spark, export.parse(lines)
    ) as parsed_df, store.change() as txn:
        accept_or_quarantine(txn, parsed_df, export.accepted, export.quarantine)


def read_ingested_lines(source: TableSource, export: ExportFormat) -> DataFrame:
    """Return all ingested lines with their parsed fields and ``status`` (``ok`` or an error code)."""
    columns = [*LINE_TYPES, "status", *export.fields]
    accepted_df = source.read(export.accepted).withColumn("status", lit("ok"))
    return accepted_df.select(*columns).union(
        source.read(export.quarantine).select(*columns)
    )


def _parse(
    lines: DataFrame,
    is_well_formed: Column,
    fields: Mapping[str, Column],
    fields_by_error: Mapping[str, list[str]],
) -> DataFrame:
    """Set ``status`` to each line's first error code, and populate ``fields`` for valid lines."""
    values = struct(*(value.alias(name) for name, value in fields.items()))
    status = when(isnull("values"), "malformed")
    for error_code, field_names in fields_by_error.items():
        status = status.when(
            expr(" OR ".join(f"`values`.{n} IS NULL" for n in field_names)), error_code
        )
    return (
        lines.withColumn("parts", split("raw_line", r"\|"))
        .withColumn("values", when(is_well_formed, values))
        .withColumn("status", status)
        .withColumn("values", when(isnull("status"), col("values")))
        .select(*lines.columns, "status", "values.*")
    )


def _make_export_format(
    entity: str, fields: Mapping[str, str], key: tuple[str, ...], parse: Callable
) -> ExportFormat:
    accepted_table = Table(f"{entity}_extract", {**LINE_TYPES, **fields}, key=key)
    quarantine_table = Table(
        f"{entity}_extract_quarantine",
        {**LINE_TYPES, "raw_line": "string", "status": "string", **fields},
        key=("line_id",),
        optional=("raw_line", *fields),
    )
    return ExportFormat(entity, fields, parse, accepted_table, quarantine_table)


# Lines with duplicate product IDs are all kept; for duplicate sale IDs, only the first is kept.
PRODUCT_EXPORT = _make_export_format(
    "product",
    {"product_id": ID, "product_name": "string", "list_price": PRICE},
    key=("line_id",),
    parse=parse_products,
)
SALE_EXPORT = _make_export_format(
    "sale",
    {"sale_id": ID, "sale_date": "date", "customer_id": ID, "total_amount": AMOUNT},
    key=("branch_code", "sale_id"),
    parse=parse_sales,
)
EXPORTS = (PRODUCT_EXPORT, SALE_EXPORT)
