"""Queries that run the feed jobs over all files currently available in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.changes.members import insert_members
from tillhouse.model.incoming import CUSTOMER_DELTA, PRODUCT_DELTA, SALE_FEED
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_PRODUCT, FACT
from tillhouse.plans.star import FACT_COLUMNS, denormalize_facts
from tillhouse.sources.parquet import DataFolder
from tillhouse.storage.store import TableStore
from tillhouse.streaming import facts, health
from tillhouse.warehouse.load import load_dimensions


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's delivery, invalid row and late sale metrics per branch and hour."""
    feed = DataFolder(spark, data_dir).read_stream(SALE_FEED)
    store = TableStore.temporary(spark)
    health.stream_feed_health(feed, store).awaitTermination()
    return store.read(health.FEED_HEALTH)


def retry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts recovered from quarantine after loading the customer and product deltas."""
    source = DataFolder(spark, data_dir)
    warehouse = TableStore.temporary(spark)
    deltas = {
        DIM_CUSTOMER: source.read(CUSTOMER_DELTA),
        DIM_PRODUCT: source.read(PRODUCT_DELTA),
    }
    load_dimensions(source, warehouse, list(deltas))
    facts.load_deliveries(warehouse, source.read(SALE_FEED))
    last_key = warehouse.snapshot().last_key(FACT)
    insert_members(warehouse, deltas)
    facts.retry_quarantined(warehouse)
    snapshot = warehouse.snapshot()
    return denormalize_facts(snapshot, snapshot.read_after(FACT, last_key)).select(
        *FACT_COLUMNS
    )
