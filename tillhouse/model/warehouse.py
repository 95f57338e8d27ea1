"""Table definitions for the star schema, the restore logs and the weekly mart."""

from tillhouse.model.branch import LOCAL_TABLES
from tillhouse.model.table import (
    AMOUNT,
    ID,
    PRICE,
    QUANTITY,
    WEEK_AMOUNT,
    WEEK_QUANTITY,
    ForeignKey,
    Table,
)


def _foreign_key_to(dimension: Table, cascade: bool = False) -> ForeignKey:
    return ForeignKey((dimension.surrogate,), dimension, cascade)


DIM_BRANCH = Table(
    "dim_branch",
    {"branch_key": ID, "branch_code": "string"},
    key=("branch_code",),
    surrogate="branch_key",
)
DIM_DATE = Table(
    "dim_date",
    {"date_key": ID, "full_date": "date", "year": "int", "month": "int", "day": "int"},
    key=("full_date",),
    surrogate="date_key",
)
DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": ID,
        "branch_key": ID,
        "customer_id": ID,
        "customer_name": "string",
    },
    key=("branch_key", "customer_id"),
    surrogate="customer_key",
    foreign_keys=(_foreign_key_to(DIM_BRANCH),),
    sort_by=("branch_key", "customer_id"),
)
DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": ID,
        "branch_key": ID,
        "product_id": ID,
        "product_name": "string",
        "list_price": PRICE,
    },
    key=("branch_key", "product_id"),
    surrogate="product_key",
    foreign_keys=(_foreign_key_to(DIM_BRANCH),),
    sort_by=("branch_key", "product_id"),
)
DIM_CATEGORY = Table(
    "dim_category",
    {
        "category_key": ID,
        "branch_key": ID,
        "category_id": ID,
        "category_name": "string",
    },
    key=("branch_key", "category_id"),
    surrogate="category_key",
    foreign_keys=(_foreign_key_to(DIM_BRANCH),),
)
BRIDGE = Table(
    "bridge_product_category",
    {"product_key": ID, "category_key": ID},
    key=("product_key", "category_key"),
    foreign_keys=(
        _foreign_key_to(DIM_PRODUCT, cascade=True),
        _foreign_key_to(DIM_CATEGORY, cascade=True),
    ),
)
FACT = Table(
    "fact_sale_item",
    {
        "fact_key": ID,
        "branch_key": ID,
        "date_key": ID,
        "customer_key": ID,
        "product_key": ID,
        "sale_id": ID,
        "sale_item_id": ID,
        "quantity": QUANTITY,
        "unit_price": PRICE,
        "list_price": PRICE,
        "line_amount": AMOUNT,
        # The source id lets a load detect already stored lines before any dimension lookup.
        "product_id": ID,
        # Backfilled dates get out-of-order keys, so date range pruning needs an explicit month.
        "sale_month": "int",
    },
    key=("branch_key", "sale_id", "sale_item_id"),
    surrogate="fact_key",
    foreign_keys=tuple(
        map(_foreign_key_to, (DIM_BRANCH, DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT))
    ),
    partition_by=("sale_month",),
    sort_by=("branch_key", "sale_id"),
)
STAR_TABLES = (
    DIM_BRANCH,
    DIM_DATE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_CATEGORY,
    BRIDGE,
    FACT,
)

RESTORE_COUNTS = (
    "customers_inserted",
    "products_inserted",
    "categories_inserted",
    "sales_inserted",
    "sale_items_inserted",
)
RESTORE_LOG = Table(
    "restore_log",
    {
        "id": ID,
        "branch_code": "string",
        "start_date": "date",
        "end_date": "date",
        **dict.fromkeys(RESTORE_COUNTS, "bigint"),
        "run_at": "timestamp",
    },
    key=("id",),
    surrogate="id",
    optional=RESTORE_COUNTS,
)
# Sales and sale lines assigned a new id during recovery because the original was already in use.
RENUMBERED = Table(
    "renumbered",
    {
        "branch_code": "string",
        "run_at": "timestamp",
        "table_name": "string",
        "old_id": ID,
        "new_id": ID,
    },
    key=("branch_code", "run_at", "table_name", "new_id"),
)
MERGE_LOG = Table(
    "merge_log",
    {
        "branch_code": "string",
        "run_at": "timestamp",
        "entity": "string",
        "old_id": ID,
        "old_category_id": ID,
        "new_id": ID,
        "new_category_id": ID,
        "outcome": "string",
    },
    key=("branch_code", "run_at", "entity", "old_id", "old_category_id"),
    optional=("old_category_id", "new_id", "new_category_id"),
)

DIM_WEEK = Table(
    "dim_week",
    {
        "week_key": ID,
        "iso_year": "int",
        "iso_week": "int",
        "week_start_date": "date",
        "week_end_date": "date",
    },
    key=("iso_year", "iso_week"),
    surrogate="week_key",
)
WEEK_MEASURES = {
    "revenue_total": WEEK_AMOUNT,
    "items_qty_total": WEEK_QUANTITY,
    "orders_count": "int",
    "customers_count": "int",
    "avg_check": WEEK_AMOUNT,
    "avg_items_per_order": WEEK_QUANTITY,
}
FACT_WEEK_SALES = Table(
    "fact_week_sales",
    {"week_sales_key": ID, "branch_key": ID, "week_key": ID, **WEEK_MEASURES},
    key=("branch_key", "week_key"),
    surrogate="week_sales_key",
    foreign_keys=(_foreign_key_to(DIM_BRANCH), _foreign_key_to(DIM_WEEK)),
)
MART_TABLES = (DIM_WEEK, FACT_WEEK_SALES)

LAYERS = {"branch": LOCAL_TABLES, "dwh": (*STAR_TABLES, RESTORE_LOG), "dm": MART_TABLES}
