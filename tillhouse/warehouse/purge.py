"""Delete expired and retired records while preserving referential integrity."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.model.branch import (
    CATEGORY,
    CHAIN_TABLES,
    CUSTOMER,
    LOCAL_TABLES,
    PRODUCT,
    PRODUCT_KEY,
    SALE,
    chain_wide,
)
from tillhouse.model.table import ID, Table
from tillhouse.model.warehouse import DIM_CATEGORY, DIM_PRODUCT, STAR_TABLES
from tillhouse.operators.deleting import delete_rows
from tillhouse.operators.groups import union_all
from tillhouse.plans.star import with_branch_code, with_branch_key
from tillhouse.storage.layers import existing_tables
from tillhouse.storage.store import TableStore

PURGED_TABLES = (CUSTOMER, PRODUCT, CATEGORY, SALE)

# Products the latest retirement could not delete, with the number of facts referencing each.
REFUSED_PRODUCTS = Table(
    "refused_products",
    {"branch_code": "string", "product_id": ID, "reference_count": "bigint"},
    key=tuple(PRODUCT_KEY),
)


def purge_old_records(store: TableStore, modified_before: datetime) -> DataFrame:
    """Delete expired customers, products, categories and sales that are not referenced.

    ``store`` holds either single-branch or chain-wide tables. Returns every expired record with
    its ``reference_count`` and ``outcome`` (``deleted`` or ``refused``).
    """
    is_chain_wide = bool(existing_tables(store, CHAIN_TABLES))
    table_names = {
        chain_wide(table) if is_chain_wide else table: table.name
        for table in PURGED_TABLES
    }
    is_expired = col("modifieddate") < modified_before
    with store.change() as txn:
        delete_requests = {
            table: txn.read(table).filter(is_expired) for table in table_names
        }
        outcomes = delete_rows(
            txn, CHAIN_TABLES if is_chain_wide else LOCAL_TABLES, delete_requests
        )
    return union_all(
        outcomes[table].selectExpr(
            f"'{name}' AS table_name",
            *table.key[:-1],
            f"{table.key[-1]} AS row_id",
            "reference_count",
            "outcome",
        )
        for table, name in table_names.items()
    )


def retire_from_catalogue(
    warehouse: TableStore, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Delete products and categories by branch code and id, cascading to their bridge rows.

    Products referenced by facts are retained, written to ``REFUSED_PRODUCTS`` and returned.
    """
    delete_requests = {
        DIM_PRODUCT: with_branch_key(products, warehouse),
        DIM_CATEGORY: with_branch_key(categories, warehouse),
    }
    with warehouse.change() as txn:
        outcomes = delete_rows(txn, STAR_TABLES, delete_requests)
        refused_df = outcomes[DIM_PRODUCT].filter("outcome = 'refused'")
        txn.replace(REFUSED_PRODUCTS, with_branch_code(refused_df, txn))
    return txn.read(REFUSED_PRODUCTS)
