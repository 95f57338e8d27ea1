"""Full, incremental and resumable loads from the branch tables into the star schema.

Every load rescans the source and inserts rows missing from the warehouse, so late-arriving data
is picked up. Existing rows are never updated or deleted.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.defaults import INITIAL_BRANCHES
from tillhouse.errors import WarehouseNotEmptyError
from tillhouse.model.branch import (
    AUDIT_TYPES,
    BRANCH_PRODUCT_CATEGORY,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    CHAIN_TABLES,
    LINE_KEY,
    SALE_KEY,
)
from tillhouse.model.table import Table, TableSource
from tillhouse.model.warehouse import (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT,
    STAR_TABLES,
)
from tillhouse.operators.constraints import enforce_constraints
from tillhouse.operators.joins import semi_join
from tillhouse.plans.sales import sale_facts
from tillhouse.plans.star import (
    with_branch_code,
    with_branch_key,
    with_date_key,
    with_surrogate_key,
)
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.store import Transaction, Snapshot, TableStore
from tillhouse.warehouse.dimensions import (
    SOURCE_TABLE_BY_DIMENSION,
    add_branches,
    add_date_range,
    add_dimensions,
    add_bridge_rows,
    add_dimension_members,
)


class Match(Enum):
    """How an incremental load matches source lines to existing facts."""

    #: Match on sale and product. Skips later lines for a product already loaded for that sale.
    SALE_PRODUCT = "sale-product"
    #: Match on the line's primary key. No new lines are skipped.
    LINE = "line"


MATCH_KEYS = {
    Match.SALE_PRODUCT: ["branch_key", "sale_id", "product_id"],
    Match.LINE: [*FACT.key],
}


class LoadCounts(NamedTuple):
    """Number of rows inserted into each warehouse table by a single load."""

    new_branches: int
    new_dates: int
    new_customers: int
    new_products: int
    new_categories: int
    new_bridge: int
    new_facts: int


def full_load(
    source: TableSource, warehouse: TableStore, first_branches: Sequence[str] = ()
) -> LoadCounts:
    """Load all branches. Raise ``WarehouseNotEmptyError`` if the warehouse already has rows."""
    snapshot = warehouse.snapshot()
    if any(snapshot.has_rows(table) for table in STAR_TABLES):
        raise WarehouseNotEmptyError(
            f"{warehouse.folder.location} already holds a load"
        )
    return incremental_load(source, warehouse, Match.LINE, first_branches)


def incremental_load(
    source: TableSource,
    warehouse: TableStore,
    strategy: Match = Match.SALE_PRODUCT,
    first_branches: Sequence[str] = (),
) -> LoadCounts:
    """Insert source rows that are missing from the warehouse. The load is idempotent.

    All seven tables are validated and then committed atomically as one version, so readers never
    see a partial load.
    """
    links = source.read(BRANCH_PRODUCT_CATEGORY)
    sales = source.read(BRANCH_SALE)
    lines = source.read(BRANCH_SALE_ITEM)
    with warehouse.change() as txn, ExitStack() as stack:
        counts = _add_branches_and_dates(txn, source, first_branches)
        member_counts, new_lines = run_concurrently(
            txn.spark,
            lambda: _add_all_dimension_members(txn, source),
            lambda: stack.enter_context(find_new_lines(txn, lines, strategy)),
        )
        counts += member_counts + run_concurrently(
            txn.spark,
            lambda: add_bridge_rows(txn, links),
            lambda: add_facts(txn, sales, new_lines),
        )
        enforce_constraints(txn)
    return LoadCounts(*counts)


def load_by_branch(
    source: TableSource, warehouse: TableStore, first_branches: Sequence[str] = ()
) -> Iterator[tuple[str, int]]:
    """Load the dimensions, then the facts one branch at a time, committing after each step.

    Intended for long loads that are expensive to restart. Yields each branch's code and inserted
    fact count after its commit. If interrupted, resume with any load using ``Match.LINE``.
    """
    with warehouse.change() as txn:
        _add_branches_and_dates(txn, source, first_branches)
        _add_all_dimension_members(txn, source)
        add_bridge_rows(txn, source.read(BRANCH_PRODUCT_CATEGORY))
        enforce_constraints(txn)

    sales = source.read(BRANCH_SALE)
    lines = source.read(BRANCH_SALE_ITEM)
    for branch_key, branch_code in sorted(warehouse.read(DIM_BRANCH).collect()):
        source_filter = col("branch_code") == branch_code
        fact_filter = col("branch_key") == branch_key
        with warehouse.change() as txn:
            with find_new_lines(
                txn, lines.filter(source_filter), Match.LINE, fact_filter
            ) as new_lines:
                fact_count = add_facts(txn, sales.filter(source_filter), new_lines)
            enforce_constraints(txn, only={FACT: fact_filter})
        yield branch_code, fact_count


def load_dimensions(
    source: TableSource,
    warehouse: TableStore,
    dimensions: Sequence[Table] = tuple(SOURCE_TABLE_BY_DIMENSION),
    first_branches: Sequence[str] = (),
) -> dict[Table, int]:
    """Load only ``dimensions`` and their branches, a prerequisite for streaming fact loads."""
    with warehouse.change() as txn:
        counts = add_dimensions(txn, source, dimensions, first_branches)
        enforce_constraints(txn)
    return counts


def create_temp_warehouse(spark: SparkSession, source: TableSource) -> TableStore:
    """Create a fully loaded temporary warehouse that lasts until the Spark application ends."""
    warehouse = TableStore.temporary(spark)
    full_load(source, warehouse, INITIAL_BRANCHES)
    return warehouse


def find_new_lines(
    snapshot: Snapshot,
    lines: DataFrame,
    strategy: Match,
    fact_filter: Column | None = None,
) -> AbstractContextManager[DataFrame]:
    """Find the ``lines`` with no matching fact, using one anti-join ahead of the dimension lookups.

    ``fact_filter`` restricts the facts to match against, for example to the lines' branch.
    """
    lines = with_branch_key(lines.drop(*AUDIT_TYPES), snapshot)
    if not snapshot.has_rows(FACT):
        return nullcontext(lines)
    existing_facts = snapshot.read(FACT, fact_filter)
    return scratch_table(
        snapshot.spark, lines.join(existing_facts, MATCH_KEYS[strategy], "left_anti")
    )


def add_facts(txn: Transaction, sales: DataFrame, new_lines: DataFrame) -> int:
    """Append the ``new_lines`` with a known sale, customer and product; return the row count."""
    if txn.has_rows(FACT):
        sales = semi_join(sales, new_lines, SALE_KEY)
    return txn.append(FACT, resolve_dimension_keys(txn, sales, new_lines))


def resolve_dimension_keys(
    warehouse: TableSource, sales: DataFrame, lines: DataFrame
) -> DataFrame:
    """Look up dimension keys for ``lines``, which must have ``branch_key``, and drop orphan rows.

    Measures are unchanged. ``list_price`` comes from the dimension, so is the first price loaded.
    """
    # Look up customers once per sale header rather than once per line.
    headers = with_surrogate_key(
        with_branch_key(sales, warehouse), warehouse, DIM_CUSTOMER
    )
    headers = headers.select("branch_key", "sale_id", "customer_key", "sale_date")
    lines = with_surrogate_key(lines, warehouse, DIM_PRODUCT, "list_price")
    return with_date_key(lines.join(headers, ["branch_key", "sale_id"]), warehouse)


def find_missing_facts(source: TableSource, warehouse: TableSource) -> DataFrame:
    """Return source facts not in the warehouse: after a load, those its match strategy skipped."""
    existing_facts = with_branch_code(warehouse.read(FACT), warehouse)
    return sale_facts(
        source,
        source.read(BRANCH_SALE_ITEM).join(existing_facts, LINE_KEY, "left_anti"),
    )


def _add_branches_and_dates(
    txn: Transaction, source: TableSource, first_branches: Sequence[str]
) -> list[int]:
    for table in STAR_TABLES:
        txn.create(table)
    source_dfs = {table: source.read(table) for table in CHAIN_TABLES}
    return run_concurrently(
        txn.spark,
        lambda: add_branches(txn, *source_dfs.values(), first=first_branches),
        lambda: add_date_range(txn, source_dfs[BRANCH_SALE]),
    )


def _add_all_dimension_members(txn: Transaction, source: TableSource) -> list[int]:
    """Insert new dimension members and return the counts in :class:`LoadCounts` field order."""
    source_dfs = {
        dimension: source.read(table)
        for dimension, table in SOURCE_TABLE_BY_DIMENSION.items()
    }
    counts = map_concurrently(
        txn.spark,
        source_dfs,
        lambda dim: add_dimension_members(txn, dim, source_dfs[dim]),
    )
    return list(counts.values())
