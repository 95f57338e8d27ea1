"""Exceptions raised when a job cannot run or commit its output."""

from collections.abc import Sequence

from pyspark.sql import Row


class TillhouseError(Exception):
    """Base error for rejected jobs. The failed step leaves stored tables unchanged."""


class SchemaMismatchError(TillhouseError):
    """A table's columns or types do not match its declared schema."""


class ConcurrentWriteError(TillhouseError):
    """Another writer committed to the same store first."""


class WarehouseNotEmptyError(TillhouseError):
    """A full load was attempted on a non-empty warehouse."""


class PartialWeekOverwriteError(TillhouseError):
    """A refresh would overwrite an existing week with partial-week data."""


class ReferentialIntegrityError(TillhouseError):
    """Rows to be deleted are still referenced by other rows."""


class ConstraintViolation(TillhouseError):
    """New rows violate declared constraints; ``violations`` has one row per failed constraint."""

    def __init__(self, violations: Sequence[Row]):
        self.violations = sorted(violations)
        super().__init__(
            "; ".join(
                f"{row.table_name} breaks {row.constraint}({row.columns}) "
                f"{row.violations} time(s), for example at {row.example}"
                for row in self.violations
            )
        )


class RestoreRejectedError(TillhouseError):
    """A restore was rejected; ``verdict`` holds the reason code."""

    def __init__(self, verdict: str, detail: str):
        self.verdict = verdict
        super().__init__(f"{verdict}: {detail}")
