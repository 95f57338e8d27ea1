"""Queries that run the change-tracking jobs on a data directory using temporary stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.changes import corrections, drift, marks, members, prices
from tillhouse.model.branch import (
    BRANCH_CUSTOMER,
    BRANCH_PRODUCT,
    BRANCH_SALE_ITEM,
    LINE_KEY,
    SALE_ITEM,
    business_columns,
)
from tillhouse.model.incoming import CUSTOMER_DELTA, PRODUCT_DELTA, SALE_FEED
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.operators import inserting
from tillhouse.operators.groups import union_all
from tillhouse.operators.joins import semi_join
from tillhouse.plans.sales import sale_facts
from tillhouse.plans.star import list_dimension_members, with_branch_code
from tillhouse.quality.feed import filter_valid_rows
from tillhouse.sources.parquet import DataFolder
from tillhouse.storage.layers import copy_tables
from tillhouse.storage.store import TableStore
from tillhouse.warehouse.load import load_dimensions, create_temp_warehouse

# Maps each incoming change feed to its source branch table.
FEED_TO_BRANCH_TABLE = {
    CUSTOMER_DELTA: BRANCH_CUSTOMER,
    PRODUCT_DELTA: BRANCH_PRODUCT,
    SALE_FEED: BRANCH_SALE_ITEM,
}


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records newer than their branch's snapshot, with the next run's watermark."""
    source = DataFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    marks.advance_watermarks(
        store,
        {
            table: source.read(branch_table)
            for table, branch_table in FEED_TO_BRANCH_TABLE.items()
        },
    )
    changed_dfs = {
        table: marks.filter_after_watermark(store, table, source.read(table))
        for table in FEED_TO_BRANCH_TABLE
    }
    marks.advance_watermarks(store, changed_dfs)
    return union_all(
        marks.with_watermark(df, store, table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key[0]} AS delivery_id",
            "branch_code",
            "modifieddate",
            "mark AS next_mark",
        )
        for table, df in changed_dfs.items()
    ).distinct()


def change_mark_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per day, the late records that a nightly ``modifieddate`` watermark would miss."""
    return marks.summarize_watermark_misses(DataFolder(spark, data_dir).read(SALE_FEED))


def incr_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and product dimensions after inserting new members from the deltas."""
    source = DataFolder(spark, data_dir)
    warehouse = TableStore.temporary(spark)
    delta_dfs = {
        DIM_CUSTOMER: source.read(CUSTOMER_DELTA),
        DIM_PRODUCT: source.read(PRODUCT_DELTA),
    }
    load_dimensions(source, warehouse, list(delta_dfs))
    before = warehouse.snapshot()
    members.insert_members(warehouse, delta_dfs)
    return union_all(
        list_dimension_members(warehouse, dimension)
        .withColumn("is_new", col("surrogate_key") > before.last_key(dimension))
        .drop("branch_key")
        for dimension in delta_dfs
    )


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deltas into the customer dimension and return each row with its merge action."""
    source = DataFolder(spark, data_dir)
    warehouse = TableStore.temporary(spark)
    load_dimensions(source, warehouse, [DIM_CUSTOMER])
    before = warehouse.snapshot()
    members.upsert_members(warehouse, DIM_CUSTOMER, source.read(CUSTOMER_DELTA))
    merged_df = with_branch_code(
        members.classify_member_changes(DIM_CUSTOMER, before, warehouse), warehouse
    )
    return merged_df.select(
        "customer_key", "branch_code", "customer_id", "customer_name", "action"
    )


def sync_by_rowguid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each customer record, matched by ``rowguid``."""
    source = DataFolder(spark, data_dir)
    old_df = source.read(BRANCH_CUSTOMER)
    new_df = source.read(CUSTOMER_DELTA)
    return members.sync_by_rowguid(old_df, new_df, "customer_id").select(
        "rowguid",
        "branch_code",
        "customer_id",
        "customer_name",
        "modifieddate",
        "origin",
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every product's list prices as validity periods."""
    source = DataFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    versions_df = prices.get_price_versions(
        source.read(BRANCH_PRODUCT), source.read(PRODUCT_DELTA)
    )
    with store.change() as txn:
        txn.replace(prices.PRICE_HISTORY, prices.build_price_history(versions_df))
    return store.read(prices.PRICE_HISTORY)


def price_as_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's list price as of its sale date, with the first loaded price."""
    source = DataFolder(spark, data_dir)
    return prices.compute_price_variances(
        *map(source.read, (SALE_FEED, BRANCH_PRODUCT, PRODUCT_DELTA))
    )


def fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts later corrected by their branch but unchanged in the append-only warehouse."""
    source = DataFolder(spark, data_dir)
    feed_df = source.read(SALE_FEED)
    redelivered_df = semi_join(source.read(BRANCH_SALE_ITEM), feed_df, LINE_KEY)
    return drift.detect_fact_drift(sale_facts(source, redelivered_df), feed_df)


def post_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, post the feed's corrections, and return the restated weeks."""
    source = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark, source)
    corrections.post_corrections(warehouse, source.read(SALE_FEED))
    weeks_df = with_branch_code(warehouse.read(corrections.RESTATED_WEEKS), warehouse)
    return weeks_df.select("branch_code", *corrections.RESTATED_WEEKS.columns[1:])
