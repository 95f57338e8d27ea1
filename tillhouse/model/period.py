"""The date range used by refreshes, restores and deletes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date | None
    end: date | None

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def spanning(cls, df: DataFrame, date_col: str) -> Period:
        """Return the period from the min to the max of ``date_col``; invalid if ``df`` is empty."""
        return cls(*df.agg(F.min(date_col), F.max(date_col)).first())

    @property
    def is_valid(self) -> bool:
        """Whether both bounds are set and ``start`` is not after ``end``."""
        return (
            self.start is not None and self.end is not None and self.start <= self.end
        )

    def contains(self, date_col: str) -> Column:
        """Return a predicate that is true when ``date_col`` falls within the period."""
        return col(date_col).between(lit(self.start), lit(self.end))

    def whole_weeks(self) -> Period:
        """Return the period expanded to full Monday-to-Sunday weeks."""
        return Period(
            self.start - timedelta(days=self.start.weekday()),
            self.end + timedelta(days=6 - self.end.weekday()),
        )
