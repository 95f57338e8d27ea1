"""Export, import and round-trip jobs that run against a data folder using scratch storage."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import MAIN_BRANCH
from tillhouse.model.branch import (
    AUDIT_TYPES,
    BRANCH_PRODUCT,
    CHAIN_TABLES,
    CUSTOMER,
    LOCAL_TABLE_BY_CHAIN_TABLE,
)
from tillhouse.model.incoming import RAW_EXTRACT
from tillhouse.model.warehouse import LAYERS, RESTORE_LOG
from tillhouse.operators.groups import union_all
from tillhouse.plans.records import list_records
from tillhouse.quality.counts import table_row_counts
from tillhouse.sources import extracts
from tillhouse.sources.branches import BranchFolders, SingleBranchSource
from tillhouse.sources.delimited import read_extract, write_extract
from tillhouse.sources.parquet import DataFolder
from tillhouse.storage import layers
from tillhouse.storage.scratch import scratch_location
from tillhouse.storage.store import TableStore


def create_tables(
    spark: SparkSession, data_dir: str, branch_code: str = MAIN_BRANCH
) -> DataFrame:
    """Create all layers, load a branch's customers and the audit log, rerun creation and count rows."""
    source = DataFolder(spark, data_dir)
    stores = {layer: TableStore.temporary(spark) for layer in LAYERS}
    for layer, store in stores.items():
        layers.create_tables(layer, store)
    layers.copy_tables(
        SingleBranchSource(source, branch_code), stores["branch"], [CUSTOMER]
    )
    layers.copy_tables(source, stores["dwh"], [RESTORE_LOG])

    def rerun_create_and_count(layer: str, store: TableStore) -> DataFrame:
        layers.create_tables(layer, store)
        counts_df = table_row_counts(
            store, layers.existing_tables(store, LAYERS[layer])
        )
        return counts_df.selectExpr(f"'{layer}' AS layer", "*")

    return union_all(
        rerun_create_and_count(layer, store) for layer, store in stores.items()
    )


def branch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one folder per branch, then read back all rows with their branch codes."""
    source = DataFolder(spark, data_dir)
    folders = BranchFolders(spark, scratch_location(spark))
    folders.distribute(
        {table: source.read(table) for table in CHAIN_TABLES}, checked=False
    )
    combined_dfs = {
        local_table: folders.read(table)
        for table, local_table in LOCAL_TABLE_BY_CHAIN_TABLE.items()
    }
    return list_records(combined_dfs, before=["branch_code"], after=list(AUDIT_TYPES))


def delimited_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product catalogue as pipe-delimited text and read it back."""
    columns = [*BRANCH_PRODUCT.key, "product_name", "list_price", "modifieddate"]
    catalogue_df = DataFolder(spark, data_dir).read(BRANCH_PRODUCT).select(*columns)
    location = posixpath.join(scratch_location(spark), "catalogue")
    write_extract(catalogue_df, location)
    return read_extract(spark, location, catalogue_df.schema)


def ingest_product_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported product lines, and return each with its status and typed fields."""
    return _ingest_extract(spark, data_dir, extracts.PRODUCT_EXPORT)


def ingest_sale_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported sale lines, and return each with its status and typed fields."""
    return _ingest_extract(spark, data_dir, extracts.SALE_EXPORT)


def _ingest_extract(
    spark: SparkSession, data_dir: str, export: extracts.ExportFormat
) -> DataFrame:
    store = TableStore.temporary(spark)
    extracts.ingest(store, DataFolder(spark, data_dir).read(RAW_EXTRACT), export)
    return extracts.read_ingested_lines(store, export)
