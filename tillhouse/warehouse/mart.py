"""The weekly sales mart: one materialized row of measures per branch and ISO week.

Distinct counts are non-additive, so a week is always recomputed from its facts.
"""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, count, lit

from tillhouse.errors import PartialWeekOverwriteError
from tillhouse.functions.dates import week_parts, week_start
from tillhouse.model.branch import BRANCH_SALE
from tillhouse.model.period import Period
from tillhouse.model.table import TableSource
from tillhouse.model.warehouse import DIM_WEEK, FACT, FACT_WEEK_SALES, WEEK_MEASURES
from tillhouse.operators.constraints import enforce_constraints
from tillhouse.operators.groups import union_all
from tillhouse.operators.ordering import sort_single_partition
from tillhouse.plans.sales import sale_orders
from tillhouse.plans.star import (
    read_facts_for_weeks,
    distinct_branch_weeks,
    with_branch_code,
    with_branch_key,
    with_sale_date,
)
from tillhouse.plans.weekly import (
    aggregate_facts_weekly,
    aggregate_orders_weekly,
    weeks_in_period,
)
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.store import Transaction, Snapshot, TableStore
from tillhouse.warehouse.dimensions import add_branches
from tillhouse.warehouse.load import LoadCounts, Match, incremental_load

# Metadata key for the mart's watermark: the highest fact key it has processed.
MART_WATERMARK_KEY = "mart_caught_up_to"

MART_COLUMNS = [
    "branch_code",
    "iso_year",
    "iso_week",
    "week_start_date",
    "week_end_date",
    *WEEK_MEASURES,
]


class Edges(Enum):
    """How a refresh handles a week that its period only partially covers."""

    #: Aggregate only the days within the period. Fails if the mart already has a row for the week.
    CLIP = "clip"
    #: Overwrite the whole week, so the refresh is always safe to rerun.
    EXPAND = "expand"


def refresh_mart(
    warehouse: TableStore,
    period: Period,
    partial_week_policy: Edges = Edges.CLIP,
    source: TableSource | None = None,
) -> None:
    """Recompute the mart for ``period`` across all branches. An invalid period is a no-op.

    Measures are aggregated from the fact table by default. Pass ``source`` to aggregate directly
    from the branch tables instead, for a mart with no underlying star schema.
    """
    if not period.is_valid:
        return
    if partial_week_policy is Edges.EXPAND:
        period = period.whole_weeks()
    with warehouse.change() as txn:
        _check_no_stored_partial_weeks(txn, period)
        if source is None:
            facts = with_sale_date(txn.read(FACT), txn)
            measures = aggregate_facts_weekly(
                facts.filter(period.contains("sale_date"))
            )
        else:
            measures = _compute_source_measures(txn, source, period)
        _replace_period(txn, period, measures)


def build_mart(warehouse: TableStore, source: TableSource) -> None:
    """Build the mart for all dates directly from the branch tables."""
    full_period = Period.spanning(source.read(BRANCH_SALE), "sale_date")
    if full_period.is_valid:
        with warehouse.change() as txn:
            _replace_period(
                txn, full_period.whole_weeks(), _compute_source_measures(txn, source)
            )


def refresh_mart_incrementally(warehouse: TableStore) -> None:
    """Recompute each branch-week that has new facts since the mart's watermark.

    The watermark is committed atomically with the mart rows, so facts loaded just before a crash
    are picked up by the next run.
    """
    with warehouse.change() as txn:
        watermark = txn.notes.get(MART_WATERMARK_KEY, 0)
        if watermark == txn.last_key(FACT):
            return
        new_facts = with_sale_date(txn.read_after(FACT, watermark), txn)
        with scratch_table(
            txn.spark, distinct_branch_weeks(new_facts)
        ) as affected_weeks:
            weeks = txn.read(DIM_WEEK)
            stale_weeks = affected_weeks.join(weeks, "week_start_date")
            retained_rows = txn.read(FACT_WEEK_SALES).join(
                stale_weeks, [*FACT_WEEK_SALES.key], "left_anti"
            )
            measures = aggregate_facts_weekly(read_facts_for_weeks(txn, affected_weeks))
            _overwrite_mart(
                txn,
                weeks,
                retained_rows,
                affected_weeks.select("week_start_date").distinct(),
                measures,
            )
        txn.notes[MART_WATERMARK_KEY] = txn.last_key(FACT)


def nightly_refresh(source: TableSource, warehouse: TableStore) -> LoadCounts:
    """Load all new lines, including late-arriving ones, and refresh the affected mart weeks."""
    counts = incremental_load(source, warehouse, Match.LINE)
    refresh_mart_incrementally(warehouse)
    return counts


def add_weeks(txn: Transaction, period: Period) -> int:
    """Insert missing weeks overlapping ``period``, even those without sales. Keep existing rows."""
    new_weeks = _build_missing_weeks(
        weeks_in_period(txn.spark, period), txn.read(DIM_WEEK)
    )
    return txn.append(DIM_WEEK, sort_single_partition(new_weeks, "week_start_date"))


def evict_weeks(warehouse: TableStore, period: Period) -> None:
    """Delete the weeks fully contained in ``period`` and their mart rows for all branches."""
    if period.is_valid:
        with warehouse.change() as txn:
            retained_weeks, retained_rows = _exclude_weeks(
                txn, get_weeks_within(txn, period)
            )
            txn.replace(FACT_WEEK_SALES, retained_rows)
            txn.replace(DIM_WEEK, retained_weeks)


def get_weeks_within(warehouse: TableSource, period: Period) -> DataFrame:
    """Return the week dimension rows fully contained in ``period``."""
    weeks = warehouse.read(DIM_WEEK)
    return weeks.filter(
        period.contains("week_start_date") & period.contains("week_end_date")
    )


def read_mart(warehouse: TableSource) -> DataFrame:
    """Read the mart with surrogate keys resolved to branch codes and week dates."""
    mart_df = with_branch_code(warehouse.read(FACT_WEEK_SALES), warehouse)
    return mart_df.join(broadcast(warehouse.read(DIM_WEEK)), "week_key").select(
        *MART_COLUMNS
    )


def read_mart_with_new_fact_counts(snapshot: Snapshot, since: Snapshot) -> DataFrame:
    """Read the mart with ``new_facts``, each row's count of facts inserted after ``since``."""
    new_facts = with_sale_date(
        snapshot.read_after(FACT, since.last_key(FACT)), snapshot
    )
    by_branch_week = new_facts.groupBy(
        "branch_key", week_start("sale_date").alias("week_start_date")
    )
    fact_counts = with_branch_code(
        by_branch_week.agg(count("*").alias("new_facts")), snapshot
    )
    mart_df = read_mart(snapshot).join(
        fact_counts, ["branch_code", "week_start_date"], "left"
    )
    return mart_df.select(
        *MART_COLUMNS, coalesce("new_facts", lit(0)).alias("new_facts")
    )


def _build_missing_weeks(
    week_starts: DataFrame, existing_weeks: DataFrame
) -> DataFrame:
    new_weeks = week_starts.join(existing_weeks, "week_start_date", "left_anti")
    return new_weeks.withColumns(week_parts("week_start_date"))


def _exclude_weeks(
    warehouse: TableSource, excluded_weeks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the week dimension and the mart rows with ``excluded_weeks`` filtered out."""
    weeks = warehouse.read(DIM_WEEK).join(
        excluded_weeks, "week_start_date", "left_anti"
    )
    return weeks, warehouse.read(FACT_WEEK_SALES).join(weeks, "week_key", "left_semi")


def _check_no_stored_partial_weeks(snapshot: Snapshot, period: Period) -> None:
    if period == period.whole_weeks() or not snapshot.has_rows(FACT_WEEK_SALES):
        return
    affected_weeks = read_mart(snapshot).filter(
        period.whole_weeks().contains("week_start_date")
    )
    partial_weeks = affected_weeks.filter(
        ~(period.contains("week_start_date") & period.contains("week_end_date"))
    )
    if conflict := partial_weeks.first():
        raise PartialWeekOverwriteError(
            f"{period} covers only part of the stored week of {conflict.week_start_date}"
        )


def _compute_source_measures(
    txn: Transaction, source: TableSource, period: Period | None = None
) -> DataFrame:
    add_branches(txn, source.read(BRANCH_SALE))
    return with_branch_key(aggregate_orders_weekly(sale_orders(source, period)), txn)


def _replace_period(txn: Transaction, period: Period, measures: DataFrame) -> None:
    retained_dfs = _exclude_weeks(txn, get_weeks_within(txn, period))
    _overwrite_mart(txn, *retained_dfs, weeks_in_period(txn.spark, period), measures)


def _overwrite_mart(
    txn: Transaction,
    retained_weeks: DataFrame,
    retained_rows: DataFrame,
    week_starts: DataFrame,
    measures: DataFrame,
) -> None:
    """Overwrite both mart tables in full, since each has at most one row per branch and week."""
    weeks = union_all(
        [retained_weeks, _build_missing_weeks(week_starts, retained_weeks)]
    )
    txn.replace(DIM_WEEK, sort_single_partition(weeks, "week_start_date"))

    new_rows = measures.join(broadcast(txn.read(DIM_WEEK)), "week_start_date")
    mart_df = union_all([retained_rows, new_rows])
    txn.replace(
        FACT_WEEK_SALES, sort_single_partition(mart_df, "week_key", "branch_key")
    )
    enforce_constraints(txn)
