"""Entry points that compute reports directly from the branch tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.branch import BRANCH_CATEGORY, BRANCH_PRODUCT, BRANCH_SALE_ITEM
from tillhouse.plans.sales import (
    valid_category_links,
    known_sale_lines,
    sale_facts,
    sale_orders,
)
from tillhouse.reports import customers, estimates, products, timeline
from tillhouse.sources.parquet import DataFolder
from tillhouse.storage.store import TableStore


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly sales per branch without the mart, weighting ``avg_check`` by line count."""
    return timeline.weekly_report(sale_orders(DataFolder(spark, data_dir)))


def sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's cumulative revenue, quantity, orders and customers as of each day."""
    return timeline.sales_as_of(sale_orders(DataFolder(spark, data_dir)))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact sales totals by day, month, year and all time, per branch and chain-wide."""
    return timeline.calendar_rollup(sale_orders(DataFolder(spark, data_dir)))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly revenue week over week and year over year, with a rolling four-week total."""
    return timeline.week_over_week(sale_orders(DataFolder(spark, data_dir)))


def top_products_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per branch and week."""
    source = DataFolder(spark, data_dir)
    return products.top_products_weekly(
        known_sale_lines(source), source.read(BRANCH_PRODUCT)
    )


def category_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly sales per category, both in full and allocated to avoid double counting."""
    source = DataFolder(spark, data_dir)
    lines = known_sale_lines(source)
    links = valid_category_links(source)
    return products.category_week_sales(lines, links, source.read(BRANCH_CATEGORY))


def discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual revenue with revenue at list price, per branch and month."""
    return products.discount_report(sale_facts(DataFolder(spark, data_dir)))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each branch and assign their ABC classes."""
    source = DataFolder(spark, data_dir)
    return products.abc_classes(known_sale_lines(source), source.read(BRANCH_PRODUCT))


def branch_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare list prices across branches for products with the same name."""
    return products.price_spread(DataFolder(spark, data_dir).read(BRANCH_PRODUCT))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary (RFM) scores within their branch."""
    activity = customers.customer_activity(sale_orders(DataFolder(spark, data_dir)))
    return customers.rfm_scores(activity)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue for monthly cohorts of first-time buyers."""
    return customers.monthly_cohorts(sale_orders(DataFolder(spark, data_dir)))


def approx_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per branch and estimate distinct customers by week, month and year."""
    store = TableStore.temporary(spark)
    sketches = estimates.daily_customer_sketches(
        sale_orders(DataFolder(spark, data_dir))
    )
    with store.change() as txn:
        txn.replace(estimates.DAILY_CUSTOMERS, sketches)
    return estimates.estimate_customers_per_period(
        store.read(estimates.DAILY_CUSTOMERS)
    )


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per branch and month."""
    return estimates.estimate_order_value_quantiles(
        sale_orders(DataFolder(spark, data_dir))
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 1/500 of the chain's order lines."""
    return estimates.find_heavy_hitter_products(
        DataFolder(spark, data_dir).read(BRANCH_SALE_ITEM)
    )
