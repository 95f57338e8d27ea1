"""Delete a branch's existing sales for a period before restoring it."""

from tillhouse.model.branch import SALE, SALE_ITEM
from tillhouse.model.period import Period
from tillhouse.model.table import Table
from tillhouse.storage.store import TableStore


def delete_sales(branch_store: TableStore, period: Period) -> dict[Table, int]:
    """Delete a branch's sales in ``period`` and their lines, and return the deleted row counts.

    Orphaned lines are kept. Both tables are updated atomically, so a failed job changes neither.
    """
    with branch_store.change() as txn:
        sales = txn.read(SALE)
        in_period = period.contains("sale_date")
        sales_to_delete = sales.filter(in_period)
        if not sales_to_delete.isEmpty():
            txn.replace(
                SALE_ITEM,
                txn.read(SALE_ITEM).join(sales_to_delete, "sale_id", "left_anti"),
            )
            txn.replace(SALE, sales.filter(~in_period.eqNullSafe(True)))
    return {t: txn.before.row_count(t) - txn.row_count(t) for t in (SALE_ITEM, SALE)}
