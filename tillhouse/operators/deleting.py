"""Delete stored rows while preserving referential integrity under the declared foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, when

from tillhouse.model.table import Table, TableSource
from tillhouse.operators.groups import union_all
from tillhouse.operators.joins import semi_join
from tillhouse.session import map_concurrently
from tillhouse.storage.scratch import materialize
from tillhouse.storage.store import Transaction


def delete_rows(
    txn: Transaction, layer: Sequence[Table], requests: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Delete the rows whose business keys are in ``requests``, unless they are still referenced.

    Every request is evaluated against the tables of ``layer`` as they were before this call. Child
    rows with a cascading foreign key do not block the delete; they are deleted with their parent.

    Returns the keys of the requested rows by table, with their ``reference_count`` and an
    ``outcome`` of ``deleted`` or ``refused``.
    """

    def evaluate_requests(table: Table) -> DataFrame:
        return materialize(
            _evaluate_delete_requests(txn, layer, table, requests[table])
        )

    outcomes = map_concurrently(txn.spark, requests, evaluate_requests)
    deleted = {
        table: df.filter("outcome = 'deleted'") for table, df in outcomes.items()
    }

    remaining = {
        table: txn.read(table).join(df, _referenced_columns(table), "left_anti")
        for table, df in deleted.items()
    }
    for child in layer:
        for fk in child.foreign_keys:
            if fk.cascade and fk.parent in deleted:
                df = remaining[child] if child in remaining else txn.read(child)
                remaining[child] = df.join(
                    deleted[fk.parent], list(fk.columns), "left_anti"
                )
    map_concurrently(
        txn.spark, remaining, lambda table: txn.replace(table, remaining[table])
    )
    return outcomes


def _referenced_columns(table: Table) -> list[str]:
    """Return the columns of ``table`` that foreign keys reference."""
    return [table.surrogate] if table.surrogate else list(table.key)


def _evaluate_delete_requests(
    source: TableSource, layer: Sequence[Table], table: Table, requested_keys: DataFrame
) -> DataFrame:
    join_keys = _referenced_columns(table)
    existing_keys = source.read(table).select(*dict.fromkeys([*join_keys, *table.key]))
    references = [
        source.read(child).select(*join_keys)
        for child in layer
        for fk in child.foreign_keys
        if fk.parent is table and not fk.cascade
    ]
    reference_counts = (
        union_all([existing_keys.select(*join_keys).limit(0), *references])
        .groupBy(*join_keys)
        .count()
    )
    return (
        semi_join(existing_keys, requested_keys, table.key)
        .join(reference_counts, join_keys, "left")
        .select(
            *existing_keys.columns,
            coalesce("count", lit(0)).alias("reference_count"),
            when(isnull("count"), "deleted").otherwise("refused").alias("outcome"),
        )
    )
