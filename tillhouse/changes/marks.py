"""Watermarks for incremental loads, and reporting on the late-arriving rows they miss."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import total
from tillhouse.model.table import Table, TableSource
from tillhouse.operators.groups import union_all
from tillhouse.operators.joins import join_summary
from tillhouse.storage.store import TableStore

CHANGE_WATERMARK = Table(
    "change_mark",
    {"table_name": "string", "branch_code": "string", "mark": "timestamp"},
    key=("table_name", "branch_code"),
)


def with_watermark(df: DataFrame, source: TableSource, table: Table) -> DataFrame:
    """Add a ``mark`` column with each branch's watermark for ``table``, or null if it has none."""
    watermarks_df = (
        source.read(CHANGE_WATERMARK)
        .filter(col("table_name") == table.name)
        .drop("table_name")
    )
    return df.join(watermarks_df, "branch_code", "left")


def filter_after_watermark(
    source: TableSource, table: Table, df: DataFrame
) -> DataFrame:
    """Return each branch's rows modified strictly after its watermark, or all if it has none."""
    joined_df = with_watermark(df, source, table)
    return joined_df.filter("mark IS NULL OR modifieddate > mark").select(*df.columns)


def advance_watermarks(
    store: TableStore, processed_dfs: Mapping[Table, DataFrame]
) -> None:
    """Advance the watermarks to the latest processed ``modifieddate``. They never move backwards.

    Call this only after processing succeeds, so that a retry selects a failed run's rows again.
    """
    timestamp_dfs = [
        df.selectExpr(
            f"'{table.name}' AS table_name", "branch_code", "modifieddate AS mark"
        )
        for table, df in processed_dfs.items()
    ]
    with store.change() as txn:
        candidates_df = union_all([txn.read(CHANGE_WATERMARK), *timestamp_dfs]).filter(
            "mark IS NOT NULL"
        )
        watermarks_df = candidates_df.groupBy(*CHANGE_WATERMARK.key).agg(
            F.max("mark").alias("mark")
        )
        txn.replace(CHANGE_WATERMARK, watermarks_df)


def summarize_watermark_misses(feed_df: DataFrame) -> DataFrame:
    """Summarize the feed records a nightly watermark would miss, by branch and UTC arrival date.

    A day's watermark (``mark``) is the latest ``modifieddate`` received on earlier days. A record
    is missed if it was not modified after that, which happens when rows arrive out of order.
    """
    branch_day_key = ["branch_code", "received_date"]
    dated_df = feed_df.withColumn("received_date", utc_date("received_at"))
    prior_days_window = (
        Window.partitionBy("branch_code")
        .orderBy("received_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = (
        dated_df.groupBy(*branch_day_key)
        .agg(F.max("modifieddate").alias("latest"))
        .select(*branch_day_key, F.max("latest").over(prior_days_window).alias("mark"))
    )
    is_missed = expr(
        "mark IS NOT NULL AND (modifieddate IS NULL OR modifieddate <= mark)"
    )
    deduped_df = dated_df.select(
        "feed_id", *branch_day_key, "modifieddate", "line_amount"
    ).distinct()
    return (
        join_summary(deduped_df, watermarks_df, branch_day_key)
        .groupBy(*branch_day_key, "mark")
        .agg(
            count("*").alias("deliveries"),
            count_if(is_missed).alias("missed"),
            total(when(is_missed, col("line_amount"))).alias("missed_amount"),
        )
    )
