"""Run load and mart jobs from a data folder into a temporary warehouse and return the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.defaults import (
    CLEARANCE_CATEGORY,
    CLOSING_BRANCH,
    INITIAL_BRANCHES,
    RETENTION_CUTOFF,
    PREVIOUS_LOAD,
    YEAR_TO_DATE,
)
from tillhouse.model.branch import (
    BRANCH_CATEGORY,
    BRANCH_PRODUCT,
    BRANCH_PRODUCT_CATEGORY,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    CHAIN_TABLES,
    LINE_KEY,
)
from tillhouse.model.period import Period
from tillhouse.model.warehouse import (
    BRIDGE,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_WEEK,
)
from tillhouse.operators.constraints import enforce_constraints
from tillhouse.operators.groups import union_all
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.plans.star import (
    denormalize_facts,
    denormalize_links,
    list_dimension_members,
    with_branch_code,
)
from tillhouse.sources.parquet import DataFolder
from tillhouse.storage.layers import copy_tables
from tillhouse.storage.store import TableStore
from tillhouse.warehouse import articles, closing, dimensions, load, mart, purge


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all branches and return the facts denormalized with their dimension attributes."""
    warehouse = load.create_temp_warehouse(spark, DataFolder(spark, data_dir))
    return denormalize_facts(warehouse.snapshot()).select(
        "fact_key",
        *LINE_KEY,
        "full_date",
        *("customer_id", "customer_name", "product_id", "product_name"),
        *("quantity", "unit_price", "list_price", "line_amount"),
    )


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension, covering every day from the first sale to the last."""
    warehouse = TableStore.temporary(spark)
    with warehouse.change() as txn:
        dimensions.add_date_range(txn, DataFolder(spark, data_dir).read(BRANCH_SALE))
    return warehouse.read(DIM_DATE)


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch, customer, product and category dimensions, and list their members."""
    source = DataFolder(spark, data_dir)
    warehouse = TableStore.temporary(spark)
    load.load_dimensions(source, warehouse, first_branches=INITIAL_BRANCHES)
    return union_all(
        list_dimension_members(warehouse, dimension)
        for dimension in dimensions.SOURCE_TABLE_BY_DIMENSION
    )


def load_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product-category bridge and return its surrogate keys with source ids and names."""
    source = DataFolder(spark, data_dir)
    warehouse = TableStore.temporary(spark)
    with warehouse.change() as txn:
        dimensions.add_dimensions(txn, source, [DIM_PRODUCT, DIM_CATEGORY])
        dimensions.add_bridge_rows(txn, source.read(BRANCH_PRODUCT_CATEGORY))
        enforce_constraints(txn)
    return with_branch_code(denormalize_links(warehouse), warehouse).select(
        *BRIDGE.key,
        "branch_code",
        "product_id",
        "product_name",
        "category_id",
        "category_name",
    )


def assign_keys(
    spark: SparkSession, data_dir: str, previous_load: datetime = PREVIOUS_LOAD
) -> DataFrame:
    """Assign consecutive, deterministic keys; lines modified after ``previous_load`` come last."""
    lines = DataFolder(spark, data_dir).read(BRANCH_SALE_ITEM)
    lines = lines.select(
        (col("modifieddate") > previous_load).alias("is_new"), *LINE_KEY
    )
    return with_row_numbers(lines, lines.columns, "line_key").drop("is_new")


def delete_restrict(
    spark: SparkSession, data_dir: str, modified_before: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Purge expired records from a copy of the branch tables and return each with its outcome."""
    store = TableStore.temporary(spark)
    copy_tables(DataFolder(spark, data_dir), store, CHAIN_TABLES)
    return purge.purge_old_records(store, modified_before)


def delete_cascade(
    spark: SparkSession,
    data_dir: str,
    modified_before: datetime = RETENTION_CUTOFF,
    category_name: str = CLEARANCE_CATEGORY,
) -> DataFrame:
    """Delete expired unsold products and one category, and return the remaining catalogue."""
    source = DataFolder(spark, data_dir)
    warehouse = load.create_temp_warehouse(spark, source)
    purge.retire_from_catalogue(
        warehouse,
        source.read(BRANCH_PRODUCT).filter(col("modifieddate") < modified_before),
        source.read(BRANCH_CATEGORY).filter(col("category_name") == category_name),
    )
    snapshot = warehouse.snapshot()
    remaining_dfs = {
        table: snapshot.read(table) for table in (DIM_PRODUCT, DIM_CATEGORY)
    }
    remaining_dfs[BRIDGE] = denormalize_links(snapshot)
    catalogue_df = union_all(
        df.withColumn("table_name", lit(table.name))
        for table, df in remaining_dfs.items()
    )
    return with_branch_code(catalogue_df, snapshot).select(
        "table_name", *BRANCH_PRODUCT_CATEGORY.key
    )


def retire_branch(
    spark: SparkSession, data_dir: str, branch: str = CLOSING_BRANCH
) -> DataFrame:
    """Load all three layers, retire one branch, and return live and archived row counts."""
    store = TableStore.temporary(spark)
    archive = TableStore.temporary(spark)
    copy_tables(DataFolder(spark, data_dir), store, CHAIN_TABLES)
    mart.nightly_refresh(store.snapshot(), store)
    closing.retire_branch(store, archive, branch)
    return closing.summarize_live_and_archived(store.snapshot(), archive.snapshot())


def mart_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the weekly sales mart for all dates."""
    return mart.read_mart(_build_full_mart(DataFolder(spark, data_dir)).snapshot())


def chain_product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate branch products into articles, then build and return their weekly sales mart."""
    store = TableStore.temporary(spark)
    articles.build_article_mart(DataFolder(spark, data_dir), store)
    return articles.read_article_mart(store.snapshot())


def mart_evict(
    spark: SparkSession, data_dir: str, period: Period = YEAR_TO_DATE
) -> DataFrame:
    """Build the full mart, delete the weeks fully contained in ``period``, and return the rest."""
    warehouse = _build_full_mart(DataFolder(spark, data_dir))
    mart.evict_weeks(warehouse, period)
    return mart.read_mart(warehouse.snapshot())


def mart_dim_week(
    spark: SparkSession, data_dir: str, initial_period: Period = YEAR_TO_DATE
) -> DataFrame:
    """Load the week dimension for ``initial_period``, extend it to all sales, and return it."""
    sales = DataFolder(spark, data_dir).read(BRANCH_SALE)
    warehouse = TableStore.temporary(spark)
    for period in (initial_period, Period.spanning(sales, "sale_date")):
        with warehouse.change() as txn:
            mart.add_weeks(txn, period)
    is_new = col("week_key") > txn.before.last_key(DIM_WEEK)
    return warehouse.read(DIM_WEEK).withColumn("is_new", is_new)


def _build_full_mart(source: DataFolder) -> TableStore:
    warehouse = TableStore.temporary(source.spark)
    mart.build_mart(warehouse, source)
    return warehouse
