"""Validate incoming sale lines and quarantine rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, when

from tillhouse.model.branch import CUSTOMER_KEY, LINE_KEY, PRODUCT_KEY
from tillhouse.model.incoming import SALE_FEED
from tillhouse.model.table import Table, TableSource
from tillhouse.operators.inserting import accept_or_quarantine
from tillhouse.operators.joins import with_exists_flag
from tillhouse.plans.sales import branch_codes
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.store import TableStore

# Every column except the branch's last-modified timestamp is required to load a line.
REQUIRED_COLUMNS = [column for column in SALE_FEED.columns if column != "modifieddate"]

FEED_ACCEPTED = Table(
    "feed_accepted",
    {**SALE_FEED.types, "copies": "bigint"},
    key=tuple(LINE_KEY),
    optional=("modifieddate",),
)
FEED_QUARANTINE = Table(
    "feed_quarantine",
    {**SALE_FEED.types, "copies": "bigint", "status": "string"},
    key=SALE_FEED.key,
    optional=tuple(
        column for column in SALE_FEED.columns if column not in SALE_FEED.key
    ),
    checks_domains=False,
    sort_by=SALE_FEED.key,
)


def value_rejection_reason() -> Column:
    """Return ``missing_value`` or ``bad_value`` if a null or domain check fails, otherwise null."""
    has_nulls = " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS)
    in_domain = " AND ".join(SALE_FEED.domains.values())
    return when(expr(has_nulls), "missing_value").when(~expr(in_domain), "bad_value")


def line_rejection_reason(
    has_branch: Column, has_customer: Column, has_product: Column
) -> Column:
    """Return a feed row's first rejection reason, or null if it can be loaded as a fact."""
    return (
        value_rejection_reason()
        .when(~has_branch, "unknown_branch")
        .when(~has_customer, "unknown_customer")
        .when(~has_product, "unknown_product")
    )


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the feed rows that pass null and domain checks. Foreign keys are not checked."""
    return feed.filter(value_rejection_reason().isNull())


def dedupe_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate identical deliveries, recording the number of occurrences in ``copies``."""
    return feed.groupBy(*SALE_FEED.columns).agg(count("*").alias("copies"))


def gate_feed(
    store: TableStore, feed: DataFrame, customers: DataFrame, products: DataFrame
) -> None:
    """Accept the first valid delivery of each line and quarantine the rest with a reason."""
    branches = broadcast(branch_codes(customers, products))
    df = with_exists_flag(
        dedupe_deliveries(feed), branches, ["branch_code"], "has_branch"
    )
    df = with_exists_flag(df, customers, CUSTOMER_KEY, "has_customer")
    df = with_exists_flag(df, products, PRODUCT_KEY, "has_product")
    status = line_rejection_reason(
        col("has_branch"), col("has_customer"), col("has_product")
    )
    df = FEED_QUARANTINE.conform(df.withColumn("status", status))
    with scratch_table(store.spark, df) as validated, store.change() as txn:
        accept_or_quarantine(txn, validated, FEED_ACCEPTED, FEED_QUARANTINE)


def read_validation_results(source: TableSource) -> DataFrame:
    """Read every processed delivery, with ``accepted`` or its rejection reason as ``status``."""
    accepted = source.read(FEED_ACCEPTED).withColumn("status", lit("accepted"))
    return accepted.unionByName(source.read(FEED_QUARANTINE))
