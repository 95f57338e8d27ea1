"""Entry points that run data quality checks on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.branch import (
    BRANCH_CUSTOMER,
    BRANCH_PRODUCT,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    CHAIN_TABLES,
)
from tillhouse.model.incoming import CUSTOMER_DELTA, PRODUCT_DELTA, SALE_FEED
from tillhouse.model.warehouse import RESTORE_LOG
from tillhouse.operators.groups import union_all
from tillhouse.plans.sales import sale_orders
from tillhouse.quality import checks, counts, monitoring, reconcile
from tillhouse.quality.feed import read_validation_results, gate_feed
from tillhouse.sources.parquet import DataFolder
from tillhouse.storage.store import TableStore
from tillhouse.warehouse.mart import nightly_refresh

# The record id column of each incoming table.
RECORD_ID_COLUMNS = {
    SALE_FEED: "sale_item_id",
    CUSTOMER_DELTA: "customer_id",
    PRODUCT_DELTA: "product_id",
}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every required column of the incoming tables and the audit log."""
    source = DataFolder(spark, data_dir)
    tables = (*RECORD_ID_COLUMNS, RESTORE_LOG)
    return union_all(checks.count_nulls(table, source.read(table)) for table in tables)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-positive quantities and negative prices or amounts in the incoming data."""
    source = DataFolder(spark, data_dir)
    tables = (SALE_FEED, PRODUCT_DELTA)
    return union_all(
        checks.find_domain_violations(table, source.read(table)) for table in tables
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate incoming records, distinguishing exact copies from conflicting versions."""
    source = DataFolder(spark, data_dir)
    return union_all(
        checks.find_duplicate_records(table, source.read(table), id_column)
        for table, id_column in RECORD_ID_COLUMNS.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the branch tables."""
    return checks.find_orphan_keys(DataFolder(spark, data_dir), CHAIN_TABLES)


def audit_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each declared constraint the branch tables violate, with a count and an example."""
    return checks.audit(DataFolder(spark, data_dir), CHAIN_TABLES)


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales, such as those from a repeated restore, and the copy to keep."""
    return checks.find_duplicate_sales(DataFolder(spark, data_dir).read(BRANCH_SALE))


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving sales and lines, and their delay, per branch and month."""
    source = DataFolder(spark, data_dir)
    return monitoring.summarize_late_entries(
        source.read(BRANCH_SALE), source.read(BRANCH_SALE_ITEM)
    )


def receipt_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of sale ids missing from each branch."""
    return monitoring.find_receipt_gaps(DataFolder(spark, data_dir).read(BRANCH_SALE))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose order count suggests missing or duplicated sales."""
    return monitoring.detect_anomalous_days(sale_orders(DataFolder(spark, data_dir)))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six tables, per branch."""
    return counts.branch_row_counts(DataFolder(spark, data_dir))


def row_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per branch, with a row count column for each of its six tables."""
    return counts.branch_row_counts_wide(DataFolder(spark, data_dir))


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sale feed and return each record's status: accepted or a rejection reason."""
    source = DataFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    gate_feed(store, *map(source.read, (SALE_FEED, BRANCH_CUSTOMER, BRANCH_PRODUCT)))
    return read_validation_results(store).select(
        "feed_id", "branch_code", "status", "copies"
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and mart, then reconcile line counts and amounts per branch."""
    source = DataFolder(spark, data_dir)
    warehouse = TableStore.temporary(spark)
    nightly_refresh(source, warehouse)
    return reconcile.reconcile_layers(source, warehouse.snapshot())
