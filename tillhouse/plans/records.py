"""Union a branch's six tables into a common schema for inspection and comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.model.table import AMOUNT, ID, PRICE, QUANTITY, Table
from tillhouse.operators.groups import union_all

RECORD_TYPES = {
    **dict.fromkeys(
        ("customer_id", "product_id", "category_id", "sale_id", "sale_item_id"), ID
    ),
    "name": "string",
    "list_price": PRICE,
    "sale_date": "date",
    "total_amount": AMOUNT,
    "quantity": QUANTITY,
    "unit_price": PRICE,
    "line_amount": AMOUNT,
}


def list_records(
    tables: Mapping[Table, DataFrame],
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """Union the given branch tables, tagging each row with its ``table_name``.

    ``name`` holds the customer, product or category name, and columns missing from a table are
    null. ``before`` and ``after`` list extra columns to keep before and after the common ones.
    """

    def align_schema(table: Table, df: DataFrame) -> DataFrame:
        source_cols = {
            "name" if column.endswith("_name") else column: column
            for column in table.columns
        }
        cast_exprs = [
            f"CAST({source_cols.get(column, 'NULL')} AS {dtype}) AS {column}"
            for column, dtype in RECORD_TYPES.items()
        ]
        return df.selectExpr(
            f"'{table.name}' AS table_name", *before, *cast_exprs, *after
        )

    return union_all(align_schema(table, df) for table, df in tables.items())
