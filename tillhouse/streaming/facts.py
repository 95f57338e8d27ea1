"""Streaming ingestion of delivered sale lines into the warehouse."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT
from tillhouse.operators.inserting import insert_ignore
from tillhouse.operators.joins import join_summary, semi_join
from tillhouse.operators.ranges import prune_to_batch
from tillhouse.plans.star import with_branch_key, with_date_key
from tillhouse.quality.feed import (
    FEED_QUARANTINE,
    line_rejection_reason,
    dedupe_deliveries,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.store import Transaction, TableStore
from tillhouse.streaming.runner import start_stream
from tillhouse.warehouse.dimensions import add_dates
from tillhouse.warehouse.mart import refresh_mart_incrementally


def stream_facts(
    feed: DataFrame,
    warehouse: TableStore,
    every: str | None = None,
    with_mart: bool = True,
) -> StreamingQuery:
    """Stream the feed into the fact table. If ``with_mart``, refresh the affected mart weeks."""

    def load_batch(store: TableStore, deliveries: DataFrame) -> None:
        load_deliveries(store, deliveries)
        if with_mart:
            refresh_mart_incrementally(store)

    return start_stream(
        "facts", feed, warehouse, load_batch, every, (FACT, DIM_DATE, FEED_QUARANTINE)
    )


def load_deliveries(warehouse: TableStore, deliveries: DataFrame) -> int:
    """Insert the first valid delivery of each new line as a fact and return the number inserted.

    A stream consumes each row only once, so a delivery that violates a constraint is quarantined
    with its rejection reason instead of failing the batch. Both tables skip existing keys, which
    makes replaying a batch idempotent.
    """
    with warehouse.change() as txn, validate_deliveries(
        txn, dedupe_deliveries(deliveries)
    ) as validated_df:
        return store_validated_deliveries(txn, validated_df)


def store_validated_deliveries(txn: Transaction, validated_df: DataFrame) -> int:
    """Insert new lines as facts, quarantine invalid rows, and return the number of new facts."""
    inserted_count, _ = run_concurrently(
        txn.spark,
        lambda: _insert_valid_facts(txn, validated_df),
        lambda: insert_ignore(
            txn, FEED_QUARANTINE, validated_df.filter("status IS NOT NULL")
        ),
    )
    return inserted_count


def retry_quarantined(warehouse: TableStore) -> int:
    """Load quarantined deliveries whose branch, customer and product now exist in the dimensions.

    The rest stay quarantined with an updated rejection reason. Returns the number of new facts.
    """
    with warehouse.change() as txn, validate_deliveries(
        txn, txn.read(FEED_QUARANTINE)
    ) as validated_df:
        inserted_count = _insert_valid_facts(txn, validated_df)
        txn.replace(FEED_QUARANTINE, validated_df.filter("status IS NOT NULL"))
    return inserted_count


def validate_deliveries(
    txn: Transaction, deliveries: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Materialize the deliveries with surrogate keys and a ``status`` that is null for valid rows.

    The dimensions are pruned to the batch's keys first, so a small batch scans little data.
    """
    df = branch_keyed_df = with_branch_key(deliveries, txn, how="left")
    for dimension in (DIM_CUSTOMER, DIM_PRODUCT):
        members = semi_join(
            prune_to_batch(txn, dimension, branch_keyed_df),
            branch_keyed_df,
            dimension.key,
        )
        df = join_summary(df, members, dimension.key, "left")
    status = line_rejection_reason(
        *map(isnotnull, ("branch_key", "customer_key", "product_key"))
    )
    df = df.drop("customer_name", "product_name").withColumn("status", status)
    return scratch_table(txn.spark, df)


def _insert_valid_facts(txn: Transaction, validated_df: DataFrame) -> int:
    valid_df = validated_df.filter("status IS NULL")
    # Add only the dates present. With a full range, one mistyped year could add thousands of years.
    add_dates(txn, valid_df.select("sale_date").distinct())
    columns = [column for column in FACT.columns if column != FACT.surrogate]
    facts = with_date_key(valid_df, txn).select("feed_id", *columns)
    return insert_ignore(txn, FACT, facts, "feed_id")
