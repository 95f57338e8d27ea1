"""Table metadata shared by readers, writers, constraint checks and deletes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

ID = "bigint"
PRICE = "decimal(12,2)"
QUANTITY = "decimal(12,3)"
AMOUNT = "decimal(14,2)"
WEEK_AMOUNT = "decimal(16,2)"
WEEK_QUANTITY = "decimal(16,3)"
TOTAL_AMOUNT = "decimal(20,2)"
TOTAL_QUANTITY = "decimal(20,3)"

# Domain constraints by column name, shared by all tables that have the column.
DOMAINS = {
    "quantity": "quantity > 0",
    "unit_price": "unit_price >= 0",
    "list_price": "list_price >= 0",
    "line_amount": "line_amount >= 0",
    "total_amount": "total_amount >= 0",
    "iso_week": "iso_week BETWEEN 1 AND 53",
}


@dataclass(frozen=True)
class ForeignKey:
    """Columns whose values must exist in the same-named columns of ``parent``.

    Deleting a referenced parent row is refused unless ``cascade`` is set to delete child rows too.
    """

    columns: tuple[str, ...]
    parent: Table
    cascade: bool = False


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table's schema and constraints.

    Attributes:
        types: Spark SQL type by column name, in column order.
        key: The business key.
        surrogate: The surrogate key column, generated by the store for new rows.
        also_unique: Additional column sets that must be unique.
        optional: The nullable columns.
        checks_domains: False for quarantine tables, which are meant to hold invalid values.
        partition_by: The columns used for directory partitioning.
        sort_by: A key prefix ending in an id. Files are sorted by it to enable data skipping.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    surrogate: str | None = None
    also_unique: tuple[tuple[str, ...], ...] = ()
    optional: tuple[str, ...] = ()
    checks_domains: bool = True
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def domains(self) -> dict[str, str]:
        if not self.checks_domains:
            return {}
        return {column: DOMAINS[column] for column in self.types if column in DOMAINS}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in order, cast to their declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame the optimizer knows is empty, so joins against it are eliminated."""
        nulls = (
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


class TableSource(Protocol):
    """A readable source of tables: a folder, a store, a database or a combination of them."""

    def read(self, table: Table) -> DataFrame:
        """Return all rows of ``table`` with its declared schema."""
