"""Join order lines to their headers when the two arrive as separate streams.

A line may arrive any time before or after its header. A stream-stream join without a watermark
would keep every line in state indefinitely and send all lines of a sale to one task. Instead,
the headers and any lines that arrive before their header are persisted in tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.branch import (
    AUDIT_TYPES,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    LINE_KEY,
    SALE_KEY,
)
from tillhouse.model.table import Table, TableSource
from tillhouse.operators.groups import first_per_key, union_all
from tillhouse.operators.inserting import insert_ignore
from tillhouse.operators.joins import not_stored, semi_join
from tillhouse.operators.ranges import prune_to_batch
from tillhouse.plans.sales import SALE_LINE_COLUMNS, join_sale_lines
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.store import TableStore
from tillhouse.streaming.runner import start_stream

_TYPES = {**BRANCH_SALE.types, **BRANCH_SALE_ITEM.types}

KNOWN_HEADERS = Table(
    "known_headers",
    {column: _TYPES[column] for column in (*SALE_KEY, "customer_id", "sale_date")},
    key=BRANCH_SALE.key,
    sort_by=BRANCH_SALE.key,
)
PENDING_LINES = Table(
    "early_lines",
    {
        column: _TYPES[column]
        for column in BRANCH_SALE_ITEM.columns
        if column not in AUDIT_TYPES
    },
    key=tuple(LINE_KEY),
    sort_by=BRANCH_SALE.key,
)
PAIRED_LINES = Table(
    "paired_lines",
    {column: _TYPES[column] for column in SALE_LINE_COLUMNS},
    key=BRANCH_SALE_ITEM.key,
    sort_by=BRANCH_SALE_ITEM.key,
)


def stream_pairs(
    sales: DataFrame, lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each line to ``PAIRED_LINES`` once, as soon as both it and its header have arrived."""
    arrivals = union_all(
        [
            sales.select(*KNOWN_HEADERS.columns, lit(True).alias("is_header")),
            lines.select(*PENDING_LINES.columns, lit(False).alias("is_header")),
        ]
    )
    tables = (KNOWN_HEADERS, PENDING_LINES, PAIRED_LINES)
    return start_stream("pairs", arrivals, store, _join_lines_to_headers, every, tables)


def get_unmatched_lines(source: TableSource) -> DataFrame:
    """Return the lines whose header has not arrived yet."""
    return not_stored(source.read(PENDING_LINES), source.read(KNOWN_HEADERS), SALE_KEY)


def _join_lines_to_headers(store: TableStore, arrivals: DataFrame) -> None:
    """Join one micro-batch. Reads are pruned to its id ranges, and writes are append-only."""
    headers = arrivals.filter("is_header")
    lines = arrivals.filter("NOT is_header")
    with store.change() as txn:
        existing_headers = semi_join(
            prune_to_batch(txn, KNOWN_HEADERS, arrivals), arrivals, SALE_KEY
        )
        # Deduplicate headers, including within the batch. A stored header takes precedence.
        candidate_headers = union_all(
            [existing_headers, headers.select(*KNOWN_HEADERS.columns, "is_header")]
        )
        deduped_headers = first_per_key(
            candidate_headers, SALE_KEY, "is_header", "sale_date", "customer_id"
        )
        matched_pending = semi_join(
            prune_to_batch(txn, PENDING_LINES, headers), headers, SALE_KEY
        )
        lines = lines.select(*PENDING_LINES.columns)

        with scratch_table(store.spark, deduped_headers) as sales:
            paired_lines = join_sale_lines(sales, lines.unionByName(matched_pending))
            unmatched_lines = lines.join(sales, SALE_KEY, "left_anti")
            run_concurrently(
                store.spark,
                lambda: txn.append(KNOWN_HEADERS, sales.filter("is_header")),
                lambda: insert_ignore(
                    txn, PAIRED_LINES, paired_lines, *PENDING_LINES.columns
                ),
                lambda: insert_ignore(
                    txn, PENDING_LINES, unmatched_lines, *PENDING_LINES.columns
                ),
            )
