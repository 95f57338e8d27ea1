"""Post corrections to loaded sale lines as ledger entries, without modifying stored facts.

A feed record that differs from its line's current version produces two entries: a reversal of that
version and the new version. Each has its own sale date, so revenue can move between weeks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import week_start
from tillhouse.functions.money import total
from tillhouse.model.table import (
    AMOUNT,
    ID,
    PRICE,
    QUANTITY,
    TOTAL_AMOUNT,
    TOTAL_QUANTITY,
    Table,
)
from tillhouse.model.warehouse import FACT
from tillhouse.operators.groups import last_per_key, union_all
from tillhouse.operators.joins import semi_join
from tillhouse.operators.ordering import (
    sort_single_partition,
    range_partition_and_sort,
    with_lag,
)
from tillhouse.operators.ranges import prune_to_batch
from tillhouse.plans.star import (
    BRANCH_WEEK_KEY,
    read_facts_for_weeks,
    distinct_branch_weeks,
    with_sale_date,
)
from tillhouse.quality.feed import dedupe_deliveries
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.store import Transaction, TableStore
from tillhouse.streaming.facts import validate_deliveries, store_validated_deliveries

# Metadata key for the highest fact key included in the restated weeks.
RESTATEMENT_WATERMARK = "restated_up_to"

LINE = list(FACT.key)
VERSION_TYPES = {
    "customer_key": ID,
    "product_key": ID,
    "sale_date": "date",
    "quantity": QUANTITY,
    "unit_price": PRICE,
    "line_amount": AMOUNT,
}
SIGNED_COLUMNS = ("quantity", "line_amount")

LEDGER = Table(
    "correction_ledger",
    {
        **dict.fromkeys(LINE, ID),
        "feed_id": ID,
        "is_reversal": "boolean",
        **VERSION_TYPES,
    },
    key=(*LINE, "feed_id", "is_reversal"),
    checks_domains=False,
    sort_by=FACT.sort_by,
)
RESTATED_WEEKS = Table(
    "restated_week_sales",
    {
        "branch_key": ID,
        "week_start_date": "date",
        "loaded_revenue": TOTAL_AMOUNT,
        "entries": "bigint",
        "adjustment": TOTAL_AMOUNT,
        "revenue_total": TOTAL_AMOUNT,
        "items_qty_total": TOTAL_QUANTITY,
        "orders_count": "bigint",
        "customers_count": "bigint",
    },
    key=tuple(BRANCH_WEEK_KEY),
)


def post_corrections(warehouse: TableStore, feed_df: DataFrame) -> int:
    """Load the feed's new lines, post its corrections and restate the weeks affected by either.

    Records older than their line's latest correction are ignored, so reposting a feed is
    idempotent. Returns the number of new ledger entries.
    """
    with warehouse.change() as txn, validate_deliveries(
        txn, dedupe_deliveries(feed_df)
    ) as validated_df:
        store_validated_deliveries(txn, validated_df)
        entry_count = _append_ledger_entries(txn, validated_df.filter("status IS NULL"))
        _restate_affected_weeks(txn)
    return entry_count


def _append_ledger_entries(txn: Transaction, feed_df: DataFrame) -> int:
    def read_matching_lines(table: Table) -> DataFrame:
        return semi_join(prune_to_batch(txn, table, feed_df), feed_df, LINE)

    version = struct(*VERSION_TYPES).alias("version")
    facts_df = with_sale_date(read_matching_lines(FACT), txn).select(*LINE, version)
    posted_df = (
        read_matching_lines(LEDGER)
        .filter("NOT is_reversal")
        .select(*LINE, "feed_id", version)
    )
    latest_df = last_per_key(union_all([facts_df, posted_df]), LINE, "feed_id")
    with scratch_table(txn.spark, latest_df) as current_df:
        watermarks_df = current_df.select(*LINE, F.col("feed_id").alias("mark"))
        newer_df = feed_df.join(watermarks_df, LINE).filter(
            "mark IS NULL OR feed_id > mark"
        )
        history_df = current_df.unionByName(newer_df.select(*LINE, "feed_id", version))
        lagged_df = with_lag(
            range_partition_and_sort(history_df, [*LINE, "feed_id"]),
            LINE,
            "version",
            "old",
        )
    entries = inline(
        array(_build_ledger_entry("old", -1), _build_ledger_entry("version", 1))
    )
    return txn.append(
        LEDGER, lagged_df.filter("version <> old").select(*LINE, "feed_id", entries)
    )


def _build_ledger_entry(version_column: str, sign: int) -> Column:
    fields = {name: F.col(version_column)[name] for name in VERSION_TYPES}
    fields |= {name: fields[name] * sign for name in SIGNED_COLUMNS}
    return struct(
        lit(sign < 0).alias("is_reversal"),
        *(col.alias(name) for name, col in fields.items()),
    )


def _restate_affected_weeks(txn: Transaction) -> None:
    new_facts_df = with_sale_date(
        txn.read_after(FACT, txn.notes.get(RESTATEMENT_WATERMARK, 0)), txn
    )
    weeks_df = distinct_branch_weeks(union_all([new_facts_df, txn.new_rows(LEDGER)]))
    with scratch_table(txn.spark, weeks_df) as affected_df:
        if not affected_df.isEmpty():
            unaffected_df = txn.read(RESTATED_WEEKS).join(
                affected_df, BRANCH_WEEK_KEY, "left_anti"
            )
            merged_df = unaffected_df.unionByName(
                _compute_restated_weeks(txn, affected_df)
            )
            txn.replace(
                RESTATED_WEEKS, sort_single_partition(merged_df, *BRANCH_WEEK_KEY)
            )
            txn.notes[RESTATEMENT_WATERMARK] = txn.last_key(FACT)


def _compute_restated_weeks(txn: Transaction, weeks_df: DataFrame) -> DataFrame:
    """Aggregate facts and ledger entries by branch and week, not counting fully reversed orders."""
    ledger_df = txn.read(LEDGER).withColumn("week_start_date", week_start("sale_date"))
    lines_df = union_all(
        [
            read_facts_for_weeks(txn, weeks_df),
            ledger_df.join(weeks_df, BRANCH_WEEK_KEY, "left_semi"),
        ]
    )
    is_ledger_entry = F.col("is_reversal").isNotNull()
    orders_df = lines_df.groupBy(*BRANCH_WEEK_KEY, "sale_id", "customer_key").agg(
        total(when(~is_ledger_entry, F.col("line_amount"))).alias("loaded_revenue"),
        count_if(is_ledger_entry).alias("entries"),
        total(when(is_ledger_entry, F.col("line_amount"))).alias("adjustment"),
        F.sum("quantity").alias("items_qty_total"),
        (count("*") > 2 * count_if("is_reversal")).alias("stands"),
    )
    sum_columns = ("loaded_revenue", "entries", "adjustment", "items_qty_total")
    restated_df = orders_df.groupBy(*BRANCH_WEEK_KEY).agg(
        *(F.sum(column).alias(column) for column in sum_columns),
        count_distinct(when(F.col("stands"), F.col("sale_id"))).alias("orders_count"),
        count_distinct(when(F.col("stands"), F.col("customer_key"))).alias(
            "customers_count"
        ),
    )
    return restated_df.withColumn(
        "revenue_total", F.col("loaded_revenue") + F.col("adjustment")
    )
