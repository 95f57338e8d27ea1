"""Disaster recovery for all branches, and recovery drills for a single branch."""

import json
import logging
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillhouse.errors import RestoreRejectedError
from tillhouse.functions.audit import run_time, stamp_audit
from tillhouse.model.branch import (
    DEPENDENCY_LEVELS,
    LOCAL_TABLES,
    SALE,
    SALE_ITEM,
    SALE_KEY,
    chain_wide,
)
from tillhouse.model.period import Period
from tillhouse.model.table import Table, TableSource
from tillhouse.model.warehouse import FACT, RENUMBERED, RESTORE_LOG
from tillhouse.plans.star import with_branch_code, with_sale_date
from tillhouse.quality.counts import summary_row_counts
from tillhouse.restore.by_id import restore_if_possible
from tillhouse.restore.clashes import settle_ids
from tillhouse.restore.log import LogEntry, latest_restores, log_restores
from tillhouse.restore.rebuild import rebuild_tables
from tillhouse.restore.requests import TARGET_NOT_EMPTY
from tillhouse.sources.branches import BranchFolders, BranchStore
from tillhouse.storage.layers import copy_tables
from tillhouse.storage.store import Snapshot, TableStore

logger = logging.getLogger(__name__)

# Records a recovery's warehouse version and start time so that a restart uses the same values.
RECOVERY_FILE = "_recovery.json"


def recover_chain(warehouse: TableStore, targets: BranchFolders) -> None:
    """Restore the full history of every branch that has facts into its own empty store.

    Safe to rerun after an interruption: it writes only missing tables and logs each branch once.
    """
    for _ in iter_recovery_steps(warehouse, targets):
        pass


def iter_recovery_steps(
    warehouse: TableStore, targets: BranchFolders
) -> Iterator[tuple[Table, ...]]:
    """Run :func:`recover_chain`, yielding each dependency level once it is written to all branches.

    All branches are rebuilt in the same Spark jobs, parent tables before child tables.
    """
    star, run_at = _begin_or_resume(warehouse, targets)
    facts_df = with_sale_date(star.read(FACT), star)
    date_ranges_df = facts_df.groupBy("branch_key").agg(
        F.min("sale_date").alias("start"), F.max("sale_date").alias("end")
    )
    branches = sorted(with_branch_code(date_ranges_df, star).collect())
    stores = {branch: targets.store(branch.branch_code) for branch in branches}

    facts_df, id_mapping_df = settle_ids(star, facts_df)
    for tables in DEPENDENCY_LEVELS:
        pending_keys = [
            b.branch_key for b in branches if not any(map(stores[b].has_rows, tables))
        ]
        if pending_keys:
            is_pending = col("branch_key").isin(pending_keys)
            rebuilt_dfs = rebuild_tables(star, facts_df.filter(is_pending), is_pending)
            output_dfs = {
                t: stamp_audit(with_branch_code(rebuilt_dfs[t], star), run_at)
                for t in tables
            }
            targets.distribute(
                {chain_wide(table): output_dfs[table] for table in tables}
            )
        yield tables

    if (
        branches
        and warehouse.read(RESTORE_LOG).filter(col("run_at") == run_at).isEmpty()
    ):
        entries = [
            LogEntry(
                b.branch_code, Period(b.start, b.end), _row_counts(stores[b]), run_at
            )
            for b in branches
        ]
        log_restores(warehouse, entries, id_mapping_df)


def read_recovered_lines(star: TableSource, targets: TableSource) -> DataFrame:
    """Return recovered line items joined to their sales, with the warehouse IDs of both."""

    def read_with_original_ids(table: Table) -> DataFrame:
        (id_column,) = table.key
        id_mapping_df = star.read(RENUMBERED).filter(col("table_name") == table.name)
        id_mapping_df = id_mapping_df.selectExpr(
            "branch_code", "run_at modifieddate", f"new_id {id_column}", "old_id"
        )
        joined_df = targets.read(chain_wide(table)).join(
            id_mapping_df, id_mapping_df.columns[:3], "left"
        )
        mapped_df = joined_df.withColumn(
            f"old_{id_column}", coalesce("old_id", id_column)
        )
        return mapped_df.drop("old_id", "rowguid", "modifieddate")

    return read_with_original_ids(SALE_ITEM).join(
        read_with_original_ids(SALE), SALE_KEY
    )


def run_recovery_drill(
    warehouse: TableStore, branch_source: TableSource, branch_code: str, period: Period
) -> DataFrame:
    """Clear and restore a temporary copy of ``branch_source``, and return row counts per ``stage``.

    The restore is recorded in the audit log as usual, and the latest audit entries are then logged.
    """
    temp_store = BranchStore.temporary(warehouse.spark)
    copy_tables(branch_source, temp_store, LOCAL_TABLES)
    snapshots = {"before": temp_store.snapshot()}
    temp_store.clear()
    snapshots["cleared"] = temp_store.snapshot()
    restore_if_possible(warehouse, temp_store, branch_code, period, force=True)
    snapshots["restored"] = temp_store.snapshot()
    for entry in latest_restores(warehouse.read(RESTORE_LOG)).collect():
        logger.info("audit log: %s", entry)
    return summary_row_counts(snapshots, "stage")


def _begin_or_resume(
    warehouse: TableStore, targets: BranchFolders
) -> tuple[Snapshot, datetime]:
    if not targets.folder.exists(RECOVERY_FILE):
        for code in targets.codes():
            if any(map(targets.store(code).has_rows, LOCAL_TABLES)):
                raise RestoreRejectedError(
                    TARGET_NOT_EMPTY, f"{code} already holds rows"
                )
        checkpoint = {
            "version": warehouse.snapshot().version,
            "run_at": run_time().isoformat(),
        }
        targets.folder.publish_text(RECOVERY_FILE, json.dumps(checkpoint))
    checkpoint = json.loads(targets.folder.read_text(RECOVERY_FILE))
    return warehouse.snapshot(checkpoint["version"]), datetime.fromisoformat(
        checkpoint["run_at"]
    )


def _row_counts(store: BranchStore) -> dict[Table, int]:
    snapshot = store.snapshot()
    return {table: snapshot.row_count(table) for table in LOCAL_TABLES}
