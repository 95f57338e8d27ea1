"""Maintain a product dimension from name and price changes that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.changes.members import filter_valid_versions
from tillhouse.model.branch import PRODUCT_KEY
from tillhouse.model.table import ID, PRICE, Table
from tillhouse.model.warehouse import DIM_PRODUCT
from tillhouse.operators.groups import last_per_key
from tillhouse.operators.joins import semi_join
from tillhouse.operators.ranges import prune_to_batch
from tillhouse.storage.store import TableStore
from tillhouse.streaming.runner import start_stream

# Sort order of a product's versions. Catalogue rows have a null delta_id, so deltas win ties.
VERSION_COLUMNS = ("modifieddate", "delta_id")

CURRENT_PRODUCT = Table(
    "dim_product_current",
    {
        "product_key": ID,
        "branch_code": "string",
        "product_id": ID,
        "product_name": "string",
        "list_price": PRICE,
        "modifieddate": "timestamp",
        "delta_id": ID,
    },
    key=tuple(PRODUCT_KEY),
    surrogate="product_key",
    optional=("delta_id",),
    sort_by=tuple(PRODUCT_KEY),
)


def merge_catalogue(store: TableStore, products: DataFrame) -> None:
    """Seed the dimension from a snapshot of the branches' products, or merge a later snapshot."""
    _upsert_latest_products(store, products.withColumn("delta_id", lit(None).cast(ID)))


def stream_products(
    deltas: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of product versions, skipping incomplete rows and negative prices."""

    def upsert_batch(target: TableStore, versions: DataFrame) -> None:
        _upsert_latest_products(
            target, last_per_key(versions, PRODUCT_KEY, *VERSION_COLUMNS)
        )

    valid_deltas = filter_valid_versions(DIM_PRODUCT, deltas).filter(
        isnotnull("modifieddate")
    )
    return start_stream(
        "products",
        valid_deltas.drop("rowguid", "received_at"),
        store,
        upsert_batch,
        every,
    )


def _upsert_latest_products(store: TableStore, products: DataFrame) -> None:
    """Upsert one row per product, preserving surrogate keys and ignoring stale versions."""
    version = struct(*VERSION_COLUMNS)
    with store.change() as txn:
        existing_df = semi_join(
            prune_to_batch(txn, CURRENT_PRODUCT, products), products, PRODUCT_KEY
        )
        existing_df = existing_df.select(
            *PRODUCT_KEY, "product_key", version.alias("stored")
        )
        joined_df = products.join(existing_df, PRODUCT_KEY, "left")
        upserts = joined_df.filter(isnull("stored") | (version > col("stored")))
        txn.upsert(CURRENT_PRODUCT, upserts)
