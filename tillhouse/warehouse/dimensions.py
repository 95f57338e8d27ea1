"""Insert-only loads for the dimension and bridge tables. Existing rows and keys are never modified.

Each function appends missing rows within an open transaction and returns the inserted row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, lit

from tillhouse.functions.dates import calendar_parts, explode_date_range
from tillhouse.model.branch import BRANCH_CATEGORY, BRANCH_CUSTOMER, BRANCH_PRODUCT
from tillhouse.model.table import Table, TableSource
from tillhouse.model.warehouse import (
    BRIDGE,
    DIM_BRANCH,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
)
from tillhouse.operators.ordering import sort_single_partition
from tillhouse.plans.sales import branch_codes
from tillhouse.plans.star import with_branch_key, with_surrogate_key
from tillhouse.session import map_concurrently
from tillhouse.storage.store import Transaction

SOURCE_TABLE_BY_DIMENSION = {
    DIM_CUSTOMER: BRANCH_CUSTOMER,
    DIM_PRODUCT: BRANCH_PRODUCT,
    DIM_CATEGORY: BRANCH_CATEGORY,
}


def add_branches(
    txn: Transaction, *source_dfs: DataFrame, first: Sequence[str] = ()
) -> int:
    """Insert new branch codes: ``first`` in order, then those in ``source_dfs`` by code point."""
    priority_codes = lit(list(first)).cast("array<string>")
    priority_df = txn.spark.range(1, numPartitions=1).select(
        explode(priority_codes).alias("branch_code")
    )
    new_df = branch_codes(priority_df, *source_dfs).join(
        txn.read(DIM_BRANCH), "branch_code", "left_anti"
    )
    position = array_position(priority_codes, col("branch_code"))
    return txn.append(
        DIM_BRANCH,
        sort_single_partition(new_df, position == 0, position, "branch_code"),
    )


def add_date_range(txn: Transaction, sales: DataFrame) -> int:
    """Insert missing dates from the earliest to the latest ``sale_date``, keyed in date order."""
    bounds = sales.agg(
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    )
    return add_dates(txn, bounds.select(explode_date_range(col("first"), col("last"))))


def add_dates(txn: Transaction, dates: DataFrame) -> int:
    """Insert any missing ``dates`` without filling gaps. The input must already be deduplicated."""
    new_df = dates.toDF("full_date").join(txn.read(DIM_DATE), "full_date", "left_anti")
    new_df = new_df.withColumns(calendar_parts("full_date"))
    return txn.append(DIM_DATE, sort_single_partition(new_df, "full_date"))


def add_dimension_members(
    txn: Transaction, dimension: Table, source_df: DataFrame
) -> int:
    """Insert customers, products or categories with a new natural key (branch and id).

    Existing members are not updated, even if their name or price has changed (SCD Type 0).
    """
    keyed_df = with_branch_key(source_df, txn)
    new_df = keyed_df.join(txn.read(dimension), list(dimension.key), "left_anti")
    return txn.append(dimension, new_df)


def add_dimensions(
    txn: Transaction,
    source: TableSource,
    dimensions: Sequence[Table],
    first_branches: Sequence[str] = (),
) -> dict[Table, int]:
    """Insert new branches, then new members, from the source tables of ``dimensions``."""
    source_dfs = {
        dimension: source.read(SOURCE_TABLE_BY_DIMENSION[dimension])
        for dimension in dimensions
    }
    add_branches(txn, *source_dfs.values(), first=first_branches)
    return map_concurrently(
        txn.spark,
        source_dfs,
        lambda dim: add_dimension_members(txn, dim, source_dfs[dim]),
    )


def add_bridge_rows(txn: Transaction, links: DataFrame) -> int:
    """Insert new product-category links, dropping those with an unknown product or category."""
    keyed_df = with_surrogate_key(with_branch_key(links, txn), txn, DIM_CATEGORY)
    key_pairs = (
        with_surrogate_key(keyed_df, txn, DIM_PRODUCT).select(*BRIDGE.key).distinct()
    )
    return txn.append(
        BRIDGE, key_pairs.join(txn.read(BRIDGE), list(BRIDGE.key), "left_anti")
    )
