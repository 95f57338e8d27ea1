"""Restore jobs and reports that run against a data folder using a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import RESTORE_DRILL_DAY, MAIN_BRANCH, YEAR_TO_DATE
from tillhouse.model.branch import (
    BRANCH_CUSTOMER,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    LOCAL_TABLE_BY_CHAIN_TABLE,
    LOCAL_TABLES,
)
from tillhouse.model.incoming import RESTORE_REQUEST, SALE_FEED
from tillhouse.model.period import Period
from tillhouse.model.warehouse import RESTORE_LOG
from tillhouse.operators.groups import union_all
from tillhouse.plans import star
from tillhouse.plans.records import list_records
from tillhouse.plans.sales import valid_category_links, sale_facts
from tillhouse.restore import clearing, losses, matching, recovery
from tillhouse.sources.branches import BranchFolders, BranchStore, SingleBranchSource
from tillhouse.sources.parquet import DataFolder
from tillhouse.storage.scratch import scratch_location
from tillhouse.streaming.facts import load_deliveries
from tillhouse.warehouse.load import create_temp_warehouse


def recovery_drill(
    spark: SparkSession,
    data_dir: str,
    branch_code: str = MAIN_BRANCH,
    period: Period = RESTORE_DRILL_DAY,
) -> DataFrame:
    """Return a branch's row counts before and after simulated data loss, and after the restore."""
    source = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark, source)
    return recovery.run_recovery_drill(
        warehouse, SingleBranchSource(source, branch_code), branch_code, period
    )


def recover_streamed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sale feed into a warehouse, recover all branches and return their line items."""
    source = DataFolder(spark, data_dir)
    targets = BranchFolders(spark, scratch_location(spark))
    warehouse = create_temp_warehouse(spark, source)
    load_deliveries(warehouse, source.read(SALE_FEED))
    recovery.recover_chain(warehouse, targets)
    return recovery.read_recovered_lines(warehouse, targets).select(
        *("branch_code", "old_sale_id", "old_sale_item_id", "sale_id", "sale_item_id"),
        *("sale_date", "customer_id", "total_amount"),
        *("product_id", "quantity", "unit_price", "line_amount"),
    )


def delete_matching(
    spark: SparkSession,
    data_dir: str,
    branch_code: str = MAIN_BRANCH,
    period: Period = YEAR_TO_DATE,
) -> DataFrame:
    """Copy all branches' sales, delete one branch's sales in ``period`` and return the rest."""
    source = DataFolder(spark, data_dir)
    folders = BranchFolders(spark, scratch_location(spark))
    amount_columns = {BRANCH_SALE: "total_amount", BRANCH_SALE_ITEM: "line_amount"}
    folders.distribute(
        {table: source.read(table) for table in amount_columns}, checked=False
    )
    clearing.delete_sales(folders.store(branch_code), period)
    return union_all(
        folders.read(table).selectExpr(
            f"'{LOCAL_TABLE_BY_CHAIN_TABLE[table].name}' AS table_name",
            "branch_code",
            f"{table.key[-1]} AS row_id",
            "sale_id",
            f"{amount_column} AS amount",
        )
        for table, amount_column in amount_columns.items()
    )


def restore_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a load followed by a full restore would lose or change."""
    return losses.find_restore_losses(DataFolder(spark, data_dir))


def merge_customers_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer to its surviving record when deduplicating by name, ignoring whitespace."""
    return matching.name_key_groups(DataFolder(spark, data_dir).read(BRANCH_CUSTOMER))
