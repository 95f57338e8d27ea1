"""Prune scans of a large, sorted table to the key ranges of a batch.

A join alone scans every stored key. A predicate on the batch's id ranges is pushed down to the
scan, where Parquet statistics are used to skip row groups and pages outside those ranges.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from tillhouse.model.table import Table
from tillhouse.storage.store import Snapshot

MAX_RANGES = 32
MAX_BLOCKS = 4096

# Ids are bucketed into blocks of 2^bits, using the smallest size that yields at most MAX_BLOCKS.
BLOCK_BITS = (8, 20, 32, 63)


def prune_to_batch(snapshot: Snapshot, table: Table, batch: DataFrame) -> DataFrame:
    """Read a superset of the rows in ``table`` whose ``sort_by`` values occur in ``batch``."""
    if not table.sort_by or not snapshot.has_rows(table):
        return snapshot.read(table)
    return snapshot.read(table, build_key_range_filter(batch, table.sort_by))


def build_key_range_filter(batch: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate of a few id ranges per branch, covering all ``batch`` keys without nulls.

    The last of ``columns`` must be an id. Ranges are split at the largest gaps, so a few
    late-arriving rows do not widen the range of new rows to cover the whole history.
    """
    *prefix_cols, id_col = columns
    keys = batch.select(*columns).dropna()
    for bits in BLOCK_BITS:
        bounds = keys.groupBy(*prefix_cols, shiftright(id_col, bits)).agg(
            F.min(id_col).alias("low"), F.max(id_col).alias("high")
        )
        blocks = (
            bounds.select(*prefix_cols, "low", "high")
            .orderBy(*prefix_cols, "low")
            .take(MAX_BLOCKS + 1)
        )
        if len(blocks) <= MAX_BLOCKS:
            predicates = (
                _range_predicate(columns, *span)
                for span in _merge_blocks_into_ranges(blocks)
            )
            return reduce(operator.or_, predicates, lit(False))
    return lit(True)


def _merge_blocks_into_ranges(blocks: Sequence[Row]) -> list[tuple[Row, Row]]:
    """Return up to ``MAX_RANGES`` (first, last) block pairs, split between branches if possible."""

    def split_priority(index: int) -> tuple[bool, int]:
        left, right = blocks[index - 1], blocks[index]
        return left[:-2] != right[:-2], right.low - left.high

    splits = sorted(range(1, len(blocks)), key=split_priority, reverse=True)[
        : MAX_RANGES - 1
    ]
    return [
        (blocks[a], blocks[b - 1])
        for a, b in pairwise(sorted({0, *splits, len(blocks)}))
    ]


def _range_predicate(columns: Sequence[str], first: Row, last: Row) -> Column:
    """Build the predicate for one range. A range spanning several branches matches all their ids."""
    predicate = lit(True)
    for column, low, high in zip(columns, first[:-1], (*last[:-2], last.high)):
        if low != high:
            return predicate & col(column).between(low, high)
        predicate &= col(column) == low
    return predicate
