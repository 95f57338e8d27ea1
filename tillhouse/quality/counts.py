"""Row counts, used as a first sanity check before and after a load or restore."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tillhouse.model.branch import (
    CUSTOMER,
    LOCAL_TABLE_BY_CHAIN_TABLE,
    PRODUCT,
    SALE,
    SALE_ITEM,
)
from tillhouse.model.table import Table, TableSource
from tillhouse.operators.groups import union_all

SUMMARY_TABLES = {
    "customers": CUSTOMER,
    "products": PRODUCT,
    "sales": SALE,
    "sale_items": SALE_ITEM,
}


def branch_row_counts_wide(source: TableSource) -> DataFrame:
    """Return one row per non-empty branch, with a row count column for each of its six tables."""
    tagged = union_all(
        source.read(table).selectExpr(
            "branch_code", f"'{local_table.name}' AS table_name"
        )
        for table, local_table in LOCAL_TABLE_BY_CHAIN_TABLE.items()
    )
    table_names = [
        local_table.name for local_table in LOCAL_TABLE_BY_CHAIN_TABLE.values()
    ]
    count_exprs = (
        count_if(col("table_name") == name).alias(name) for name in table_names
    )
    return tagged.groupBy("branch_code").agg(*count_exprs)


def branch_row_counts(source: TableSource) -> DataFrame:
    """Return the ``row_count`` per branch and ``table_name``, including zero counts."""
    return branch_row_counts_wide(source).unpivot(
        "branch_code", None, "table_name", "row_count"
    )


def summary_row_counts(
    branches: Mapping[str, TableSource], label_col: str
) -> DataFrame:
    """Count each branch's customers, products, sales and lines, with its key in ``label_col``."""

    def count_branch_rows(key: str, branch: TableSource) -> DataFrame:
        tagged = union_all(
            branch.read(table).selectExpr(f"'{name}' AS name")
            for name, table in SUMMARY_TABLES.items()
        )
        count_exprs = (
            count_if(col("name") == name).alias(name) for name in SUMMARY_TABLES
        )
        return tagged.agg(lit(key).alias(label_col), *count_exprs)

    return union_all(count_branch_rows(key, branch) for key, branch in branches.items())


def table_row_counts(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table in ``tables``."""
    return union_all(
        source.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in tables
    )
