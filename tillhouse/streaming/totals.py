"""Incrementally maintain sale totals from a stream of lines, duplicates and corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.branch import LINE_KEY, SALE_KEY
from tillhouse.model.incoming import SALE_FEED
from tillhouse.model.table import ID, WEEK_AMOUNT, WEEK_QUANTITY, Table
from tillhouse.operators.groups import last_per_key
from tillhouse.operators.joins import semi_join
from tillhouse.operators.ranges import prune_to_batch
from tillhouse.quality.feed import filter_valid_rows
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.store import TableStore
from tillhouse.streaming.runner import start_stream

LINE_VALUE_COLUMNS = ("feed_id", "quantity", "line_amount")
TOTAL_TYPES = {
    "line_count": "bigint",
    "items_qty": WEEK_QUANTITY,
    "total_amount": WEEK_AMOUNT,
}

# Every delivery applied to the totals. A correction retracts the line's latest applied delivery.
COUNTED_LINES = Table(
    "counted_lines",
    {column: SALE_FEED.types[column] for column in (*LINE_KEY, *LINE_VALUE_COLUMNS)},
    key=(*LINE_KEY, "feed_id"),
    sort_by=tuple(SALE_KEY),
)
SALE_TOTALS = Table(
    "sale_totals",
    {"branch_code": "string", "sale_id": ID, **TOTAL_TYPES},
    key=tuple(SALE_KEY),
    sort_by=tuple(SALE_KEY),
)


def stream_sale_totals(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``SALE_TOTALS`` using each line's valid delivery with the highest ``feed_id``."""
    deliveries = filter_valid_rows(feed).select(*COUNTED_LINES.columns)
    return start_stream(
        "sale_totals", deliveries, store, _apply_deliveries, every, [COUNTED_LINES]
    )


def _apply_deliveries(store: TableStore, deliveries: DataFrame) -> None:
    """Add each line's delta to its sale's totals, which avoids re-aggregating large sales."""
    with store.change() as txn:
        existing_lines = semi_join(
            prune_to_batch(txn, COUNTED_LINES, deliveries), deliveries, LINE_KEY
        )
        existing_lines = last_per_key(existing_lines, LINE_KEY, "feed_id")
        line_updates = (
            last_per_key(deliveries, LINE_KEY, "feed_id")
            .join(
                existing_lines.select(
                    *LINE_KEY, struct(*LINE_VALUE_COLUMNS).alias("old")
                ),
                LINE_KEY,
                "left",
            )
            .filter("old IS NULL OR feed_id > old.feed_id")
        )
        with scratch_table(store.spark, line_updates) as lines:
            deltas = lines.select(
                *SALE_KEY,
                isnull("old").cast("bigint").alias("line_count"),
                _delta_from_old("quantity").alias("items_qty"),
                _delta_from_old("line_amount").alias("total_amount"),
            )
            existing_totals = semi_join(
                prune_to_batch(txn, SALE_TOTALS, lines), lines, SALE_KEY
            )
            totals = (
                deltas.unionByName(existing_totals)
                .groupBy(*SALE_KEY)
                .agg(*(F.sum(column).alias(column) for column in TOTAL_TYPES))
            )
            run_concurrently(
                store.spark,
                lambda: txn.append(COUNTED_LINES, lines),
                lambda: txn.upsert(SALE_TOTALS, totals),
            )


def _delta_from_old(column: str) -> Column:
    return col(column) - coalesce(col("old")[column], lit(0))
