"""Shared definitions of valid sales over the chain-wide branch tables.

A *fact* is an order line whose product, sale and sale's customer all exist in the same branch.
Branch tables are copied one at a time from a live system, so any of those parents can be missing.

The data can be skewed: one product may account for a large share of lines, and one walk-in
customer for a large share of sales. Customers are therefore looked up per sale rather than per
line, and nothing reuses the partitioning of either lookup, so adaptive query execution can split
those hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tillhouse.model.branch import (
    BRANCH_CATEGORY,
    BRANCH_CUSTOMER,
    BRANCH_PRODUCT,
    BRANCH_PRODUCT_CATEGORY,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    CATEGORY_KEY,
    CUSTOMER_KEY,
    LINE_KEY,
    PRODUCT_KEY,
    SALE_KEY,
)
from tillhouse.model.period import Period
from tillhouse.model.table import TableSource
from tillhouse.operators.groups import union_all
from tillhouse.operators.joins import with_exists_flag

# Order line columns plus the customer and date from the sale header.
SALE_LINE_COLUMNS = [
    *LINE_KEY,
    "customer_id",
    "sale_date",
    "product_id",
    "quantity",
    "unit_price",
    "line_amount",
]


def branch_codes(*dfs: DataFrame) -> DataFrame:
    """Return the distinct ``branch_code`` values across ``dfs``."""
    return union_all(df.select("branch_code") for df in dfs).distinct()


def join_sale_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the sale's ``customer_id`` and ``sale_date`` to each line, dropping orphan lines."""
    return lines.join(sales.select(*SALE_KEY, "customer_id", "sale_date"), SALE_KEY)


def sales_with_known_customer(source: TableSource) -> DataFrame:
    """Return the sales whose customer exists."""
    return source.read(BRANCH_SALE).join(
        source.read(BRANCH_CUSTOMER), CUSTOMER_KEY, "left_semi"
    )


def known_sale_lines(source: TableSource) -> DataFrame:
    """Return the lines whose sale and customer exist, without checking the product.

    Intended for reports that join the product table anyway, preferably after aggregating.
    """
    lines = join_sale_lines(
        sales_with_known_customer(source), source.read(BRANCH_SALE_ITEM)
    )
    return lines.select(*SALE_LINE_COLUMNS)


def sale_facts(source: TableSource, lines: DataFrame | None = None) -> DataFrame:
    """Return the facts in ``lines`` (default: all lines) with customer, date and ``list_price``."""
    lines = source.read(BRANCH_SALE_ITEM) if lines is None else lines
    priced = lines.join(
        source.read(BRANCH_PRODUCT).select(*PRODUCT_KEY, "list_price"), PRODUCT_KEY
    )
    return join_sale_lines(sales_with_known_customer(source), priced).select(
        *SALE_LINE_COLUMNS, "list_price"
    )


def aggregate_line_totals(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and the sums of ``quantity`` and ``line_amount`` per sale."""
    return lines.groupBy(*SALE_KEY).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("line_amount"),
    )


def with_line_counts(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count`` to each sale header."""
    counts = aggregate_line_totals(lines).select(*SALE_KEY, "line_count")
    return sales.join(counts, SALE_KEY, "left").fillna({"line_count": 0})


def sale_orders(source: TableSource, period: Period | None = None) -> DataFrame:
    """Return one row per sale with facts: its header and the facts' :func:`aggregate_line_totals`.

    Lines are aggregated before the header join, so even a very large sale joins as one row. If
    ``period`` is given, lines outside it are filtered out first.
    """
    lines = source.read(BRANCH_SALE_ITEM)
    headers = sales_with_known_customer(source)
    if period is not None:
        in_period = period.contains("sale_date")
        lines = lines.join(
            source.read(BRANCH_SALE).filter(in_period), SALE_KEY, "left_semi"
        )
        headers = headers.filter(in_period)
    lines = lines.join(source.read(BRANCH_PRODUCT), PRODUCT_KEY, "left_semi")
    headers = headers.select(*SALE_KEY, "customer_id", "sale_date", "total_amount")
    return aggregate_line_totals(lines).join(headers, SALE_KEY)


def sale_baskets(source: TableSource) -> DataFrame:
    """Return the distinct products in each sale's facts, one row per branch, sale and product."""
    lines = source.read(BRANCH_SALE_ITEM).select(*SALE_KEY, "product_id").distinct()
    lines = lines.join(source.read(BRANCH_PRODUCT), PRODUCT_KEY, "left_semi")
    return lines.join(sales_with_known_customer(source), SALE_KEY, "left_semi")


def judged_lines(source: TableSource) -> DataFrame:
    """Return every line with its first referential integrity failure in ``problem``.

    The value is ``no_sale``, ``no_customer`` or ``no_product``, or null for facts.
    """
    sales = source.read(BRANCH_SALE)
    sales = with_exists_flag(
        sales, source.read(BRANCH_CUSTOMER), CUSTOMER_KEY, "has_customer"
    )
    lines = source.read(BRANCH_SALE_ITEM)
    lines = with_exists_flag(
        lines, source.read(BRANCH_PRODUCT), PRODUCT_KEY, "has_product"
    )
    rejection_reason = (
        when(isnull("has_customer"), "no_sale")
        .when(~col("has_customer"), "no_customer")
        .when(~col("has_product"), "no_product")
    )
    return (
        lines.join(
            sales.select(*SALE_KEY, "customer_id", "has_customer"), SALE_KEY, "left"
        )
        .withColumn("problem", rejection_reason)
        .drop("has_customer", "has_product")
    )


def valid_category_links(source: TableSource) -> DataFrame:
    """Return the links whose product and category both exist, with both names."""
    categories = source.read(BRANCH_CATEGORY).select(*CATEGORY_KEY, "category_name")
    products = source.read(BRANCH_PRODUCT).select(*PRODUCT_KEY, "product_name")
    links = source.read(BRANCH_PRODUCT_CATEGORY)
    return links.join(categories, CATEGORY_KEY).join(products, PRODUCT_KEY)
