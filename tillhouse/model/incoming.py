"""Landing tables for sale lines, record versions, text exports and restore requests.

Rows arrive between loads and are not validated on ingestion. Each table's key is a delivery
sequence number. A delivery may be stored more than once, but duplicates are always identical.
"""

from tillhouse.model.table import AMOUNT, ID, PRICE, QUANTITY, Table

SALE_FEED = Table(
    "sale_feed",
    {
        "feed_id": ID,
        "branch_code": "string",
        "sale_id": ID,
        "sale_item_id": ID,
        "customer_id": ID,
        "product_id": ID,
        "sale_date": "date",
        "quantity": QUANTITY,
        "unit_price": PRICE,
        "line_amount": AMOUNT,
        "modifieddate": "timestamp",
        "received_at": "timestamp",
    },
    key=("feed_id",),
)
CUSTOMER_DELTA = Table(
    "customer_delta",
    {
        "delta_id": ID,
        "branch_code": "string",
        "customer_id": ID,
        "customer_name": "string",
        "rowguid": "string",
        "modifieddate": "timestamp",
        "received_at": "timestamp",
    },
    key=("delta_id",),
)
PRODUCT_DELTA = Table(
    "product_delta",
    {
        "delta_id": ID,
        "branch_code": "string",
        "product_id": ID,
        "product_name": "string",
        "list_price": PRICE,
        "rowguid": "string",
        "modifieddate": "timestamp",
        "received_at": "timestamp",
    },
    key=("delta_id",),
)
RAW_EXTRACT = Table(
    "raw_extract",
    {"line_id": ID, "branch_code": "string", "entity": "string", "raw_line": "string"},
    key=("line_id",),
)
RESTORE_REQUEST = Table(
    "restore_request",
    {
        "request_id": ID,
        "branch_code": "string",
        "start_date": "date",
        "end_date": "date",
        "is_forced": "boolean",
        "requested_at": "timestamp",
    },
    key=("request_id",),
)
