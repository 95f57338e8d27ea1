"""Generate input tables from a small pool of synthetic edge-case values.

The values cover the jobs' boundary conditions. Their low cardinality makes ties, name collisions,
duplicates and orphan records common.
"""

import random
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

from tests.tables import write_input_file
from tillhouse.model.branch import BRANCH_CATEGORY, CHAIN_TABLES
from tillhouse.model.incoming import (
    CUSTOMER_DELTA,
    PRODUCT_DELTA,
    RAW_EXTRACT,
    RESTORE_REQUEST,
    SALE_FEED,
)
from tillhouse.model.table import Table
from tillhouse.model.warehouse import RESTORE_COUNTS, RESTORE_LOG

FEED_TABLES = (SALE_FEED, CUSTOMER_DELTA, PRODUCT_DELTA, RAW_EXTRACT)
INT_COUNT_TYPES = dict.fromkeys(RESTORE_COUNTS, "int")
EXPORTED_RESTORE_LOG = replace(
    RESTORE_LOG, types={**RESTORE_LOG.types, **INT_COUNT_TYPES}
)
INPUT_TABLES = (*CHAIN_TABLES, *FEED_TABLES, RESTORE_REQUEST, EXPORTED_RESTORE_LOG)
ROWS_PER_TABLE = dict(
    zip(INPUT_TABLES, (70, 30, 70, 120, 200, 1500, 900, 200, 300, 600, 80, 8))
)

BRANCH_CODES = ["west"] * 4 + ["east", "east", "West", "west ", "", "007", "юг/1%*'"]
NAMES = [
    "",
    " ",
    "NULL",
    "\\N",
    "a b",
    "ab",
    "A b",
    'a|"b"',
    "a\r\nb\\",
    "é",
    "é",
    "🙂",
]
IDS = [-3, 0, 1, 2, 3, 4, 5, 6, 2**40, 2**53 + 1]
DATES = [
    *(
        "2020-12-31",
        "2021-01-03",
        "2024-01-01",
        "2024-02-29",
        "2024-12-29",
        "2024-12-30",
    ),
    *(
        "2025-01-01",
        "2025-01-06",
        "2025-06-23",
        "2025-09-30",
        "2025-10-01",
        "2025-11-02",
    ),
    *(
        "2025-11-03",
        "2025-11-16",
        "2025-11-19",
        "2025-11-20",
        "2025-11-24",
        "2026-01-01",
    ),
]
TIMESTAMPS = [
    *(
        "2024-06-30 23:59:59.999999",
        "2024-07-01",
        "2025-06-30 23:59:59.999999",
        "2025-07-01",
    ),
    *("2025-06-23 23:59:59.999999", "2025-12-16 10:00", "2025-12-16 10:00:00.000001"),
]
AMOUNTS = ["0.00", "0.01", "1.01", "1.01", "13.37", "99999.99"]
QUANTITIES = ["0.001", "0.500", "1.000", "2.345", "999.999"]

RAW_IDS = [
    "1",
    "1",
    " 01 ",
    "2",
    "9" * 18,
    "9" * 19,
    "-1",
    "1.0",
    "١",
    "1\n",
    "\t1",
    "",
]
RAW_DATES = [
    *(
        "2026-02-28",
        "2024-02-29",
        " 0001-01-01 ",
        "9999-12-31",
        "1582-10-10",
        "2026-02-29",
    ),
    *("0000-01-01", "2026-2-3", "2026-02-03 00:00", "2026-02-03\n"),
]
RAW_AMOUNTS = [
    *("1", "1.005", "1.004" + "9" * 60, " 2.5 ", "0" * 50 + "7.1", "9999999999.994"),
    *(
        "9999999999.995",
        "999999999999.995",
        "9" * 50,
        "1.",
        ".5",
        "1,5",
        "1e3",
        "+1",
        "1\n",
        "",
    ),
]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write all input tables with random rows, enforcing only key and not-null constraints."""
    rng = random.Random(seed)
    for table, row_count in ROWS_PER_TABLE.items():
        rows = [
            {c: _random_value(rng, table, c) for c in table.columns}
            for _ in range(row_count)
        ]
        for key in (
            table.key,
            *(table.also_unique if table is BRANCH_CATEGORY else ()),
        ):
            rows = list(
                {tuple(row[column] for column in key): row for row in rows}.values()
            )
        if table in FEED_TABLES:
            rows += rng.sample(rows, len(rows) // 10)
        write_input_file(data_dir, table, [tuple(row.values()) for row in rows])


def write_empty_tables(data_dir: Path) -> None:
    for table in INPUT_TABLES:
        write_input_file(data_dir, table, [])


def _random_value(rng: random.Random, table: Table, column: str) -> object:
    if table.key == (column,):
        return rng.randrange(1, 10**6)
    if _is_nullable(table, column) and rng.random() < 0.05:
        return None
    if table in FEED_TABLES and column in table.domains and rng.random() < 0.05:
        return rng.choice(["0", "-0.01"])
    if column == "raw_line":
        return _random_raw_line(rng.choice)
    column_values = {
        "branch_code": BRANCH_CODES + ["kiosk"] * (table not in CHAIN_TABLES),
        "sale_id": [*IDS, *range(7, 25)],
        "sale_item_id": [*IDS, *range(7, 20 if table is SALE_FEED else 400)],
        "quantity": QUANTITIES,
        "rowguid": [f"guid-{number}" for number in range(150)],
        "entity": ["product", "sale"],
    }
    type_values = {
        "bigint": IDS,
        "int": [0, 7],
        "string": NAMES,
        "date": DATES,
        "timestamp": TIMESTAMPS,
        "boolean": [True, False],
    }
    return rng.choice(
        column_values.get(column) or type_values.get(table.types[column], AMOUNTS)
    )


def _is_nullable(table: Table, column: str) -> bool:
    if table in FEED_TABLES:
        is_record_id = table is not SALE_FEED and column.endswith("_id")
        return (
            column not in ("branch_code", "received_at", "entity") and not is_record_id
        )
    return column in RESTORE_COUNTS or (
        table is RESTORE_REQUEST and column != "requested_at"
    )


def _random_raw_line(choice: Callable) -> str:
    product = [choice(RAW_IDS), choice(NAMES), choice(RAW_AMOUNTS)]
    sale = [
        choice(RAW_IDS[:6]),
        choice(RAW_DATES),
        choice(RAW_IDS),
        choice(RAW_AMOUNTS),
    ]
    return "|".join(
        choice([product, product, sale, sale, sale, sale[:2], [*sale, ""], [""]])
    )
