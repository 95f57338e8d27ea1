"""Retire a branch by archiving all of its rows and deleting them from the live store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, when

from tillhouse.changes.corrections import LEDGER, RESTATED_WEEKS
from tillhouse.errors import ReferentialIntegrityError
from tillhouse.functions.money import total
from tillhouse.model.branch import (
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    CHAIN_TABLES,
    DEPENDENCY_LEVELS,
    chain_wide,
)
from tillhouse.model.table import Table, TableSource
from tillhouse.model.warehouse import (
    BRIDGE,
    DIM_BRANCH,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_WEEK,
    FACT,
    FACT_WEEK_SALES,
    MART_TABLES,
    STAR_TABLES,
)
from tillhouse.operators.deleting import delete_rows
from tillhouse.operators.groups import union_all
from tillhouse.plans.star import with_branch_code, with_dimension_attributes
from tillhouse.restore.rebuild import find_branch_key
from tillhouse.session import map_concurrently
from tillhouse.storage.store import Transaction, TableStore
from tillhouse.warehouse.dimensions import SOURCE_TABLE_BY_DIMENSION

MEASURE_TABLES = (FACT_WEEK_SALES, FACT, RESTATED_WEEKS, LEDGER)
BRANCH_OWNED_TABLES = (DIM_BRANCH, *SOURCE_TABLE_BY_DIMENSION, *MEASURE_TABLES)

# The monetary amount column to sum for each table.
AMOUNT_COLUMN_BY_TABLE = {
    BRANCH_SALE: "total_amount",
    BRANCH_SALE_ITEM: "line_amount",
    FACT: "line_amount",
    FACT_WEEK_SALES: "revenue_total",
}


def retire_branch(
    store: TableStore, archive: TableStore, branch_code: str
) -> dict[Table, int]:
    """Move a branch's rows from ``store`` to ``archive`` and return the newly archived row counts.

    ``store`` holds the warehouse, the mart and any copies of the branch tables. The date and week
    dimensions are also copied, so the archive can be queried like a warehouse. The archive is
    committed first and skips existing rows, so an interrupted run can be completed by rerunning
    it. An unknown or already retired branch is a no-op.

    Raises:
        ReferentialIntegrityError: Another branch's fact references one of this branch's records.
    """
    with store.change() as txn:
        branch_key = find_branch_key(txn, branch_code)
        if branch_key is None:
            return {}
        code_filter = col("branch_code") == branch_code
        key_filter = col("branch_key") == branch_key
        branch_filters = {
            **dict.fromkeys(CHAIN_TABLES, code_filter),
            **dict.fromkeys(BRANCH_OWNED_TABLES, key_filter),
        }
        branch_rows = {
            table: txn.read(table).filter(branch_filters[table])
            for table in branch_filters
        }
        branch_rows[BRIDGE] = txn.read(BRIDGE).join(
            branch_rows[DIM_PRODUCT], "product_key", "left_semi"
        )
        archived_counts = _archive_rows(
            archive, branch_rows | {t: txn.read(t) for t in (DIM_DATE, DIM_WEEK)}
        )

        def delete_branch_rows(table: Table) -> None:
            txn.replace(table, txn.read(table).filter(~branch_filters[table]))

        for tables in (
            *(map(chain_wide, level) for level in reversed(DEPENDENCY_LEVELS)),
            MEASURE_TABLES,
        ):
            map_concurrently(
                store.spark, filter(txn.has_rows, tables), delete_branch_rows
            )
        for dimensions in (SOURCE_TABLE_BY_DIMENSION, [DIM_BRANCH]):
            _delete_all(
                txn, {dimension: branch_rows[dimension] for dimension in dimensions}
            )
    return archived_counts


def summarize_live_and_archived(live: TableSource, archive: TableSource) -> DataFrame:
    """Return the live and archived row counts and amounts per branch and table."""
    tables = (
        *CHAIN_TABLES,
        DIM_BRANCH,
        *SOURCE_TABLE_BY_DIMENSION,
        BRIDGE,
        FACT,
        FACT_WEEK_SALES,
    )

    def read_tagged_rows(source: TableSource, table: Table) -> DataFrame:
        df = source.read(table)
        df = (
            with_dimension_attributes(df, source, DIM_PRODUCT)
            if table is BRIDGE
            else df
        )
        df = df if "branch_code" in df.columns else with_branch_code(df, source)
        tag_exprs = f"'{table.name}' AS table_name", f"{source is live} AS is_live"
        return df.selectExpr(
            "branch_code",
            *tag_exprs,
            f"{AMOUNT_COLUMN_BY_TABLE.get(table, 0)} AS amount",
        )

    table_names = explode(lit([table.name for table in tables])).alias("table_name")
    placeholders = (
        source.read(DIM_BRANCH).select("branch_code", table_names)
        for source in (live, archive)
    )
    df = union_all(
        [
            *placeholders,
            *(
                read_tagged_rows(source, t)
                for source in (live, archive)
                for t in tables
            ),
        ]
    )
    source_filters = {"live": col("is_live"), "archived": ~col("is_live")}
    has_amount = col("table_name").isin(
        [table.name for table in AMOUNT_COLUMN_BY_TABLE]
    )
    return df.groupBy("branch_code", "table_name").agg(
        *(
            count_if(condition).alias(f"{prefix}_rows")
            for prefix, condition in source_filters.items()
        ),
        *(
            when(has_amount, total(when(condition, col("amount")))).alias(
                f"{prefix}_amount"
            )
            for prefix, condition in source_filters.items()
        ),
    )


def _archive_rows(
    archive: TableStore, rows_by_table: dict[Table, DataFrame]
) -> dict[Table, int]:
    def append_new_rows(table: Table) -> int:
        df = table.conform(rows_by_table[table])
        return txn.append(table, df.join(txn.read(table), table.columns, "left_anti"))

    with archive.change() as txn:
        return map_concurrently(archive.spark, rows_by_table, append_new_rows)


def _delete_all(txn: Transaction, rows_by_table: dict[Table, DataFrame]) -> None:
    for table, outcomes in delete_rows(
        txn, (*STAR_TABLES, *MART_TABLES), rows_by_table
    ).items():
        if referenced_row := outcomes.filter("outcome = 'refused'").first():
            raise ReferentialIntegrityError(
                f"{table.surrogate} {referenced_row[table.surrogate]} is still in use"
            )
