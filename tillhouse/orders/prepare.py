"""Order cleaning rules: deduplicate lines, apply list prices and recompute totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.audit import run_time, stamp_audit
from tillhouse.functions.money import line_amount_at_price, coalesce_zero
from tillhouse.model.branch import (
    AUDIT_TYPES,
    BRANCH_PRODUCT,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    LINE_KEY,
    PRODUCT_KEY,
    SALE_KEY,
)
from tillhouse.model.table import AMOUNT, TableSource
from tillhouse.operators.groups import first_per_key
from tillhouse.plans.sales import aggregate_line_totals
from tillhouse.storage.scratch import materialize, scratch_table
from tillhouse.storage.store import TableStore


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Keep the first line per sale and product. Duplicates are dropped, not summed."""
    return first_per_key(
        lines.drop(*AUDIT_TYPES), [*SALE_KEY, "product_id"], "sale_item_id"
    )


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Set ``unit_price`` and ``line_amount`` from the list price, dropping unknown products."""
    joined = lines.join(products.select(*PRODUCT_KEY, "list_price"), PRODUCT_KEY)
    prices = {
        "unit_price": col("list_price"),
        "line_amount": line_amount_at_price("list_price"),
    }
    return joined.withColumns(prices).drop("list_price")


def with_line_totals(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute ``total_amount`` from each sale's lines, keeping the original as ``old_total``."""
    totals = {
        "line_count": coalesce_zero("line_count", "bigint"),
        "old_total": col("total_amount"),
        "total_amount": coalesce_zero("line_amount", AMOUNT),
    }
    with_totals = sales.join(
        aggregate_line_totals(lines), SALE_KEY, "left"
    ).withColumns(totals)
    return with_totals.drop("quantity", "line_amount")


def correct_totals(source: TableSource, store: TableStore) -> DataFrame:
    """Overwrite the sale table with corrected totals and return it with a ``changed`` flag."""
    sales = materialize(
        with_line_totals(source.read(BRANCH_SALE), source.read(BRANCH_SALE_ITEM))
    )
    with store.change() as txn:
        txn.replace(BRANCH_SALE, sales)
    return sales.withColumn("changed", col("old_total") != col("total_amount"))


def prepare_orders(source: TableSource, store: TableStore) -> None:
    """Deduplicate, price and total the orders, then write headers and lines with new audit columns.

    Lines with an unknown sale or product are dropped. Customers are not validated.
    """
    sales = source.read(BRANCH_SALE)
    raw_lines = source.read(BRANCH_SALE_ITEM).select(
        *LINE_KEY, "product_id", "quantity"
    )
    priced_lines = price_lines(dedupe_lines(raw_lines), source.read(BRANCH_PRODUCT))
    run_at = run_time()
    with (
        scratch_table(
            store.spark, priced_lines.join(sales, SALE_KEY, "left_semi")
        ) as lines,
        store.change() as txn,
    ):
        txn.replace(BRANCH_SALE, stamp_audit(with_line_totals(sales, lines), run_at))
        txn.replace(BRANCH_SALE_ITEM, stamp_audit(lines, run_at))
