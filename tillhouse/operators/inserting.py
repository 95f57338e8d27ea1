"""Idempotent inserts into stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from tillhouse.model.table import Table
from tillhouse.operators.groups import first_per_key
from tillhouse.operators.joins import not_stored
from tillhouse.operators.ranges import prune_to_batch
from tillhouse.storage.store import Transaction


def insert_ignore(
    txn: Transaction, table: Table, df: DataFrame, *order_by: Column | str
) -> int:
    """Append rows whose business key is not yet in ``table`` and return the number inserted.

    If ``df`` can contain duplicate keys, pass ``order_by`` to keep the first row per key.
    """
    if txn.has_rows(table):
        df = not_stored(df, prune_to_batch(txn, table, df), table.key)
    return txn.append(
        table, first_per_key(df, table.key, *order_by) if order_by else df
    )


def accept_or_quarantine(
    txn: Transaction, validated: DataFrame, target: Table, quarantine: Table
) -> None:
    """Insert the first valid delivery of each record and quarantine the rest, storing each once.

    ``validated`` has one row per delivery, sequenced by the key of ``quarantine``. Its ``status``
    is the rejection reason, or null for valid rows. A valid row with the same ``target`` key as an
    earlier accepted delivery is quarantined as a ``duplicate``.
    """
    delivery_key = list(quarantine.key)
    insert_ignore(txn, target, validated.filter(isnull("status")), *delivery_key)
    if txn.before.has_rows(target):
        validated = not_stored(validated, txn.before.read(target), delivery_key)
    rejected = validated.join(txn.new_rows(target), delivery_key, "left_anti")
    insert_ignore(txn, quarantine, rejected.fillna({"status": "duplicate"}))
