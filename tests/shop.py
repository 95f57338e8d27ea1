"""Test data for a two-branch chain, small enough to verify by hand. All names are fictional."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tests.tables import make_df
from tillhouse.model.branch import (
    CATEGORY,
    CUSTOMER,
    LOCAL_TABLE_BY_CHAIN_TABLE,
    PRODUCT,
    PRODUCT_CATEGORY,
    SALE,
    SALE_ITEM,
)
from tillhouse.model.period import Period
from tillhouse.model.table import Table

WEST = {
    CUSTOMER: [
        (1, "Анна Иванова"),
        (2, "Pat O'Neil"),
        (3, "Анна Иванова"),
        (4, "No Sales"),
    ],
    CATEGORY: [(1, "Books"), (2, "Home Goods"), (3, "Toys"), (4, "Unlinked")],
    PRODUCT: [(1, "Blue Lamp", "10.00"), (2, "Red Pen", "1.01"), (3, "Unsold", "5.00")],
    PRODUCT_CATEGORY: [(1, 1), (1, 2), (2, 1), (3, 3)],
    SALE: [
        (1, 1, "2024-12-29", "20.00"),
        (2, 1, "2024-12-30", "11.01"),
        (3, 2, "2025-01-05", "99.00"),
        (4, 3, "2025-01-06", "3.03"),
        (5, 2, "2025-01-06", "0.00"),
    ],
    SALE_ITEM: [
        (1, 1, 1, "2", "10.00", "20.00"),
        (2, 2, 1, "1", "10.00", "10.00"),
        (3, 2, 2, "1", "1.01", "1.01"),
        (4, 3, 1, "1.5", "10.00", "15.00"),
        (5, 4, 2, "3", "1.01", "3.03"),
    ],
}
EAST_ROWS = {
    CUSTOMER: [(1, "Борис Петров")],
    CATEGORY: [(1, "Toys")],
    PRODUCT: [(1, "Green Ball", "4.00")],
    PRODUCT_CATEGORY: [(1, 1)],
    SALE: [(1, 1, "2025-01-01", "12.00")],
    SALE_ITEM: [(1, 1, 1, "1", "4.00", "4.00"), (2, 1, 1, "2", "4.00", "8.00")],
}
AUDIT_VALUES = ("00000000-0000-0000-0000-000000000000", "2025-02-01")


def period(start: str | None, end: str | None) -> Period:
    return Period(*(day and date.fromisoformat(day) for day in (start, end)))


ALL_WEEKS = period("2024-12-23", "2025-01-12")
FIRST_WEEK = period("2024-12-30", "2025-01-05")


class FakeBranchSource:
    """Mutable in-memory source that exposes both branches as chain-wide tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._rows: dict[Table, dict[tuple, tuple]] = {table: {} for table in WEST}
        for branch_code, tables in (("west", WEST), ("east", EAST_ROWS)):
            for table, rows in tables.items():
                self.put(branch_code, table, *rows)

    def put(self, branch_code: str, table: Table, *rows: tuple) -> None:
        """Upsert ``rows`` into a branch table by primary key."""
        for row in rows:
            self._rows[table][branch_code, row[: len(table.key)]] = (
                *row,
                *AUDIT_VALUES,
                branch_code,
            )

    def rows(self, table: Table) -> list[tuple]:
        return list(self._rows[LOCAL_TABLE_BY_CHAIN_TABLE[table]].values())

    def read(self, table: Table) -> DataFrame:
        return make_df(self.spark, table, self.rows(table))


def make_feed_row(feed_id: int, **overrides: object) -> tuple:
    """Build a valid feed row for a new sale line in the west branch, then apply ``overrides``."""
    defaults = {
        "feed_id": feed_id,
        "branch_code": "west",
        "sale_id": 10,
        "sale_item_id": 10,
        "customer_id": 1,
        "product_id": 1,
        "sale_date": "2025-01-07",
        "quantity": "1",
        "unit_price": "10.00",
        "line_amount": "10.00",
        "modifieddate": "2025-01-07 10:00",
        "received_at": "2025-01-07 10:30",
    }
    return tuple({**defaults, **overrides}.values())
