"""List price history (SCD Type 2), which the product dimension does not retain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import utc_date
from tillhouse.model.branch import PRODUCT_KEY
from tillhouse.model.table import ID, PRICE, Table
from tillhouse.operators.groups import last_per_key, union_all
from tillhouse.operators.joins import join_as_of
from tillhouse.operators.ordering import (
    range_partition_and_sort,
    with_lead,
    with_lag,
    with_running_sums,
)
from tillhouse.storage.scratch import materialize

PRICE_HISTORY = Table(
    "product_price_history",
    {
        "branch_code": "string",
        "product_id": ID,
        "period_no": "int",
        "list_price": PRICE,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    key=(*PRODUCT_KEY, "period_no"),
    optional=("valid_to",),
)


def get_price_versions(products_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Union catalogue prices with valid, dated deltas. ``delta_id`` is null for catalogue rows."""
    columns = [*PRODUCT_KEY, "list_price", "modifieddate"]
    valid_df = deltas_df.filter("modifieddate IS NOT NULL AND list_price >= 0")
    return union_all(
        [products_df.select(*columns), valid_df.select(*columns, "delta_id")]
    )


def build_price_history(versions_df: DataFrame) -> DataFrame:
    """Build contiguous validity periods, starting a new one whenever a product's price changes.

    Timestamp ties are resolved by the highest ``delta_id``. A popular product can have any number
    of versions, so range partitioning is used instead of one window per product to avoid skew.
    """
    sort_columns = [*PRODUCT_KEY, "modifieddate"]
    sorted_df = range_partition_and_sort(
        last_per_key(versions_df, sort_columns, "delta_id").drop("delta_id"),
        sort_columns,
    )
    lagged_df = with_lag(sorted_df, PRODUCT_KEY, "list_price", "previous_price")
    price_changes_df = materialize(
        lagged_df.filter("list_price IS DISTINCT FROM previous_price")
    )

    periods_df = with_lead(price_changes_df, PRODUCT_KEY, "modifieddate", "valid_to")
    periods_df = with_running_sums(periods_df, PRODUCT_KEY, period_no=lit(1))
    return PRICE_HISTORY.conform(
        periods_df.withColumnRenamed("modifieddate", "valid_from")
    )


def with_price_as_of_sale(lines_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add ``as_of_price``: the list price in effect at the end of each line's ``sale_date`` (UTC).

    Only a day's last version can apply, which limits the join fan-out to one version per day.
    """
    dated_df = versions_df.withColumn("day", utc_date("modifieddate"))
    end_of_day_df = last_per_key(
        dated_df, [*PRODUCT_KEY, "day"], "modifieddate", "delta_id"
    )
    prices_df = end_of_day_df.select(
        *PRODUCT_KEY, "day", col("list_price").alias("as_of_price")
    )
    return join_as_of(lines_df, prices_df, PRODUCT_KEY, on="sale_date", since="day")


def compute_price_variances(
    feed_df: DataFrame, products_df: DataFrame, deltas_df: DataFrame
) -> DataFrame:
    """Return each feed record's as-of price, first loaded price, and unit minus as-of price."""
    lines_df = feed_df.select(
        "feed_id", *PRODUCT_KEY, "sale_date", "unit_price"
    ).distinct()
    loaded_prices_df = products_df.select(
        *PRODUCT_KEY, col("list_price").alias("loaded_price")
    )
    lines_df = lines_df.join(loaded_prices_df, PRODUCT_KEY, "left")
    price_variance = col("unit_price") - col("as_of_price")
    return with_price_as_of_sale(
        lines_df, get_price_versions(products_df, deltas_df)
    ).select(
        "feed_id", "as_of_price", "loaded_price", price_variance.alias("price_gap")
    )
