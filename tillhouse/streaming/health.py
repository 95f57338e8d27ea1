"""Hourly feed health metrics: volume, invalid rows and late-arriving sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date, week_start
from tillhouse.functions.money import total
from tillhouse.model.table import ID, TOTAL_AMOUNT, Table
from tillhouse.operators.inserting import insert_ignore
from tillhouse.operators.joins import semi_join
from tillhouse.quality.feed import value_rejection_reason
from tillhouse.storage.store import TableStore
from tillhouse.streaming.runner import start_stream

FEED_HEALTH = Table(
    "feed_health",
    {
        "branch_code": "string",
        "hour_start": "timestamp",
        "deliveries": "bigint",
        "invalid": "bigint",
        "late": "bigint",
        "valid_amount": TOTAL_AMOUNT,
    },
    key=("branch_code", "hour_start"),
)
SEEN_DELIVERIES = Table(
    "seen_deliveries", {"feed_id": ID}, key=("feed_id",), sort_by=("feed_id",)
)


def compute_hourly_health(feed: DataFrame) -> DataFrame:
    """Compute health metrics per branch and UTC arrival hour, deduplicating on ``feed_id``.

    A valid row is ``late`` if its sale date falls in an earlier week than its arrival, which forces
    a past week of the mart to be recomputed.
    """
    is_valid = col("is_valid")
    deliveries = feed.select(
        "feed_id",
        "branch_code",
        window("received_at", "1 hour").start.alias("hour_start"),
        value_rejection_reason().isNull().alias("is_valid"),
        (col("sale_date") < week_start(utc_date("received_at"))).alias("is_late"),
        "line_amount",
    ).dropDuplicates(["feed_id"])
    return deliveries.groupBy(*FEED_HEALTH.key).agg(
        count("*").alias("deliveries"),
        count_if(~is_valid).alias("invalid"),
        count_if(is_valid & col("is_late")).alias("late"),
        total(when(is_valid, col("line_amount"))).alias("valid_amount"),
    )


def stream_feed_health(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``FEED_HEALTH``, tracking seen ids in a sorted table, not in Spark's state store."""
    return start_stream(
        "feed_health", feed, store, _update_feed_health, every, [SEEN_DELIVERIES]
    )


def _update_feed_health(store: TableStore, feed: DataFrame) -> None:
    key = FEED_HEALTH.key
    with store.change() as txn:
        insert_ignore(txn, SEEN_DELIVERIES, feed.select("feed_id").distinct())
        batch_metrics = compute_hourly_health(
            feed.join(txn.new_rows(SEEN_DELIVERIES), "feed_id", "left_semi")
        )
        combined_metrics = batch_metrics.unionByName(
            semi_join(txn.read(FEED_HEALTH), batch_metrics, key)
        )
        sums = (
            F.sum(column).alias(column)
            for column in FEED_HEALTH.columns
            if column not in key
        )
        txn.upsert(FEED_HEALTH, combined_metrics.groupBy(*key).agg(*sums))
