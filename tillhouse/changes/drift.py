"""Detect corrections to already loaded sale lines, which are never applied to the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from tillhouse.model.branch import LINE_KEY
from tillhouse.operators.groups import last_per_key
from tillhouse.quality.feed import filter_valid_rows

COMPARED_COLUMNS = (
    "customer_id",
    "line_amount",
    "product_id",
    "quantity",
    "sale_date",
    "unit_price",
)


def detect_fact_drift(facts_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return facts that differ from their latest valid feed record, listing the changed columns."""
    valid_df = filter_valid_rows(feed_df).select(
        *LINE_KEY, "feed_id", *COMPARED_COLUMNS
    )
    latest_df = last_per_key(valid_df, LINE_KEY, "feed_id")
    latest_df = latest_df.select(
        *LINE_KEY, "feed_id", struct(*COMPARED_COLUMNS).alias("delivered")
    )

    feed_values = col("delivered")
    changed_columns = (
        when(col(column) != feed_values[column], column) for column in COMPARED_COLUMNS
    )
    return (
        facts_df.join(latest_df, LINE_KEY)
        .filter(struct(*COMPARED_COLUMNS) != feed_values)
        .select(
            *LINE_KEY,
            "feed_id",
            concat_ws(",", *changed_columns).alias("changed_columns"),
            (feed_values["line_amount"] - col("line_amount")).alias("amount_change"),
        )
    )
