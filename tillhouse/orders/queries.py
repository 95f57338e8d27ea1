"""Queries that apply the order cleaning rules to the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.branch import (
    BRANCH_PRODUCT,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    SALE_KEY,
)
from tillhouse.orders import prepare
from tillhouse.plans import sales
from tillhouse.sources.parquet import DataFolder
from tillhouse.storage.store import TableStore

MEASURES = ["quantity", "unit_price", "line_amount"]


def join_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with the customer and date from its header."""
    source = DataFolder(spark, data_dir)
    lines = sales.join_sale_lines(
        source.read(BRANCH_SALE), source.read(BRANCH_SALE_ITEM)
    )
    return lines.select(*sales.SALE_LINE_COLUMNS)


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line per sale and product."""
    lines = prepare.dedupe_lines(DataFolder(spark, data_dir).read(BRANCH_SALE_ITEM))
    return lines.select(*SALE_KEY, "product_id", "sale_item_id", *MEASURES)


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a known product, priced at list price and rounded to the cent."""
    source = DataFolder(spark, data_dir)
    lines = prepare.price_lines(
        source.read(BRANCH_SALE_ITEM), source.read(BRANCH_PRODUCT)
    )
    return lines.select(
        "branch_code", "sale_item_id", "sale_id", "product_id", *MEASURES
    )


def recompute_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sale with its total recomputed from its lines, and flag the changed totals."""
    corrected = prepare.correct_totals(
        DataFolder(spark, data_dir), TableStore.temporary(spark)
    )
    return corrected.select(
        *SALE_KEY, "line_count", "old_total", "total_amount", "changed"
    )


def prepare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned orders and return each stored header with its line count."""
    store = TableStore.temporary(spark)
    prepare.prepare_orders(DataFolder(spark, data_dir), store)
    orders = sales.with_line_counts(
        store.read(BRANCH_SALE), store.read(BRANCH_SALE_ITEM)
    )
    return orders.select(
        *SALE_KEY, "customer_id", "sale_date", "line_count", "total_amount"
    )
