"""The six operational tables of a branch, and their chain-wide copies.

Ids are local to a branch. The ``BRANCH_`` tables combine the rows of all branches, so each
of their keys and relationships includes ``branch_code``.
"""

from functools import cache

from tillhouse.model.table import AMOUNT, ID, PRICE, QUANTITY, ForeignKey, Table

AUDIT_TYPES = {"rowguid": "string", "modifieddate": "timestamp"}

CUSTOMER = Table(
    "customer",
    {"customer_id": ID, "customer_name": "string", **AUDIT_TYPES},
    key=("customer_id",),
)
CATEGORY = Table(
    "category",
    {"category_id": ID, "category_name": "string", **AUDIT_TYPES},
    key=("category_id",),
    also_unique=(("category_name",),),
)
PRODUCT = Table(
    "product",
    {"product_id": ID, "product_name": "string", "list_price": PRICE, **AUDIT_TYPES},
    key=("product_id",),
)
PRODUCT_CATEGORY = Table(
    "product_category",
    {"product_id": ID, "category_id": ID, **AUDIT_TYPES},
    key=("product_id", "category_id"),
    foreign_keys=(ForeignKey(PRODUCT.key, PRODUCT), ForeignKey(CATEGORY.key, CATEGORY)),
)
SALE = Table(
    "sale",
    {
        "sale_id": ID,
        "customer_id": ID,
        "sale_date": "date",
        "total_amount": AMOUNT,
        **AUDIT_TYPES,
    },
    key=("sale_id",),
    foreign_keys=(ForeignKey(CUSTOMER.key, CUSTOMER),),
)
SALE_ITEM = Table(
    "sale_item",
    {
        "sale_item_id": ID,
        "sale_id": ID,
        "product_id": ID,
        "quantity": QUANTITY,
        "unit_price": PRICE,
        "line_amount": AMOUNT,
        **AUDIT_TYPES,
    },
    key=("sale_item_id",),
    foreign_keys=(ForeignKey(SALE.key, SALE), ForeignKey(PRODUCT.key, PRODUCT)),
)

# Parent tables come first. Tables in the same level do not depend on each other.
DEPENDENCY_LEVELS = (
    (CUSTOMER, CATEGORY, PRODUCT),
    (PRODUCT_CATEGORY, SALE),
    (SALE_ITEM,),
)
LOCAL_TABLES = tuple(table for level in DEPENDENCY_LEVELS for table in level)


@cache
def chain_wide(table: Table) -> Table:
    """Return the chain-wide definition of ``table``, with ``branch_code`` added to every key."""
    return Table(
        f"branch_{table.name}",
        {**table.types, "branch_code": "string"},
        key=("branch_code", *table.key),
        also_unique=tuple(("branch_code", *columns) for columns in table.also_unique),
        foreign_keys=tuple(
            ForeignKey(("branch_code", *fk.columns), chain_wide(fk.parent))
            for fk in table.foreign_keys
        ),
    )


def business_columns(table: Table) -> list[str]:
    """Return the non-audit columns of a branch table."""
    return [column for column in table.columns if column not in AUDIT_TYPES]


BRANCH_CUSTOMER = chain_wide(CUSTOMER)
BRANCH_CATEGORY = chain_wide(CATEGORY)
BRANCH_PRODUCT = chain_wide(PRODUCT)
BRANCH_PRODUCT_CATEGORY = chain_wide(PRODUCT_CATEGORY)
BRANCH_SALE = chain_wide(SALE)
BRANCH_SALE_ITEM = chain_wide(SALE_ITEM)

LOCAL_TABLE_BY_CHAIN_TABLE = {chain_wide(table): table for table in LOCAL_TABLES}
CHAIN_TABLES = tuple(LOCAL_TABLE_BY_CHAIN_TABLE)

# Composite keys that identify a record across all branches.
CUSTOMER_KEY = list(BRANCH_CUSTOMER.key)
CATEGORY_KEY = list(BRANCH_CATEGORY.key)
PRODUCT_KEY = list(BRANCH_PRODUCT.key)
SALE_KEY = list(BRANCH_SALE.key)
LINE_KEY = [*SALE_KEY, "sale_item_id"]
