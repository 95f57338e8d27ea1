"""Restore a branch by business key when the target's ids no longer identify the same records."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.audit import run_time, stamp_audit
from tillhouse.model.branch import PRODUCT_CATEGORY, SALE, SALE_ITEM
from tillhouse.model.period import Period
from tillhouse.model.table import Table, TableSource
from tillhouse.model.warehouse import MERGE_LOG
from tillhouse.operators.groups import union_all
from tillhouse.plans.star import denormalize_links, read_facts_for_period
from tillhouse.restore.clashes import settle_ids
from tillhouse.restore.ids import apply_new_ids, with_fresh_ids
from tillhouse.restore.matching import INSERTED, match_records
from tillhouse.restore.rebuild import RestoreTarget, find_branch_key, rebuild_tables
from tillhouse.session import run_concurrently
from tillhouse.storage.store import TableStore


class MergeResult(NamedTuple):
    """Result of a merge. Its target rows and merge log entries are timestamped with ``run_at``."""

    run_at: datetime
    inserted: dict[Table, int]
    outcomes: DataFrame


def merge_branch(
    warehouse: TableStore,
    target: RestoreTarget,
    branch_code: str,
    period: Period,
    ignore_spaces: bool = False,
) -> MergeResult:
    """Merge a branch's sales in ``period`` into ``target``, and log each source row's outcome.

    Existing target records are reused. Names must match exactly, except for whitespace when
    ``ignore_spaces`` is set. The merge is not idempotent: sales and lines are always inserted with
    new ids, so rerunning it duplicates them.
    """
    source_dfs, links = _read_source_rows(warehouse.snapshot(), branch_code, period)

    def assign_new_ids(table: Table) -> DataFrame:
        with_ids = with_fresh_ids(table, source_dfs[table], target.read(table))
        return with_ids.withColumn("outcome", lit(INSERTED))

    matched, sales, lines = run_concurrently(
        warehouse.spark,
        lambda: match_records(source_dfs, links, target, ignore_spaces),
        lambda: assign_new_ids(SALE),
        lambda: assign_new_ids(SALE_ITEM),
    )
    plan = {**matched, SALE: sales, SALE_ITEM: lines}
    run_at = run_time()
    inserted = target.insert(
        {table: stamp_audit(_build_insert_rows(table, plan), run_at) for table in plan}
    )
    return MergeResult(
        run_at, inserted, _log_outcomes(warehouse, plan, branch_code, run_at)
    )


def preview_merge(
    warehouse: TableStore,
    target: TableSource,
    branch_code: str,
    period: Period,
    log_store: TableStore,
    ignore_spaces: bool = False,
) -> DataFrame:
    """Dry-run a merge, writing customer, product, category and link outcomes to ``log_store``."""
    source_dfs, links = _read_source_rows(warehouse.snapshot(), branch_code, period)
    plan = match_records(source_dfs, links, target, ignore_spaces)
    return _log_outcomes(log_store, plan, branch_code, run_time())


def _read_source_rows(
    warehouse: TableSource, branch_code: str, period: Period
) -> tuple[dict[Table, DataFrame], DataFrame]:
    """Read the branch's rows for ``period``, and all of its links regardless of period."""
    branch_key = find_branch_key(warehouse, branch_code)
    in_branch = col("branch_key") == branch_key
    facts = settle_ids(
        warehouse, read_facts_for_period(warehouse, branch_key, period)
    ).facts
    return rebuild_tables(warehouse, facts, in_branch), denormalize_links(
        warehouse
    ).filter(in_branch)


def _build_insert_rows(table: Table, plan: Mapping[Table, DataFrame]) -> DataFrame:
    inserts = plan[table].filter(col("outcome") == INSERTED)
    if table is PRODUCT_CATEGORY:
        return inserts.selectExpr(
            "new_id AS product_id", "new_category_id AS category_id"
        )
    return apply_new_ids(table, inserts, plan)


def _log_outcomes(
    log_store: TableStore,
    plan: Mapping[Table, DataFrame],
    branch_code: str,
    run_at: datetime,
) -> DataFrame:
    def build_log_entries(table: Table) -> DataFrame:
        entity = "link" if table is PRODUCT_CATEGORY else table.name
        id_renames = dict(zip(table.key, ("old_id", "old_category_id")))
        return (
            plan[table].withColumnsRenamed(id_renames).withColumn("entity", lit(entity))
        )

    run_columns = {"branch_code": lit(branch_code), "run_at": lit(run_at)}
    with log_store.change() as txn:
        txn.append(
            MERGE_LOG, union_all(map(build_log_entries, plan)).withColumns(run_columns)
        )
    return txn.new_rows(MERGE_LOG).drop(*run_columns)
