"""Apply incoming customer and product versions to the dimension tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tillhouse.model.table import Table, TableSource
from tillhouse.operators.constraints import enforce_constraints
from tillhouse.operators.groups import first_per_key, last_per_key, union_all
from tillhouse.plans.star import with_branch_key
from tillhouse.session import map_concurrently
from tillhouse.storage.store import TableStore
from tillhouse.warehouse.dimensions import add_branches, add_dimension_members


def filter_valid_versions(dimension: Table, versions_df: DataFrame) -> DataFrame:
    """Return versions whose attributes are non-null and meet the dimension's domain constraints."""
    not_null_checks = [
        f"{column} IS NOT NULL" for column in _attribute_columns(dimension)
    ]
    return versions_df.filter(
        " AND ".join([*not_null_checks, *dimension.domains.values()])
    )


def insert_members(
    warehouse: TableStore, version_dfs: Mapping[Table, DataFrame]
) -> dict[Table, int]:
    """Insert the first valid version of new members only, and return the count per dimension."""
    valid_dfs = {
        dimension: filter_valid_versions(dimension, df)
        for dimension, df in version_dfs.items()
    }

    def insert(dimension: Table) -> int:
        earliest_df = first_per_key(
            valid_dfs[dimension], _natural_key(dimension), "delta_id"
        )
        return add_dimension_members(txn, dimension, earliest_df)

    with warehouse.change() as txn:
        add_branches(txn, *valid_dfs.values())
        inserted_counts = map_concurrently(warehouse.spark, valid_dfs, insert)
        enforce_constraints(txn)
    return inserted_counts


def upsert_members(
    warehouse: TableStore, dimension: Table, versions_df: DataFrame
) -> int:
    """Upsert each member's latest version, keeping its surrogate key; return the changed row count.

    The dimension has no timestamps, so the latest version applies even if the stored row is newer.
    """
    valid_df = filter_valid_versions(dimension, versions_df)
    latest_df = last_per_key(
        valid_df, _natural_key(dimension), "modifieddate", "delta_id"
    )
    attributes = struct(*_attribute_columns(dimension))
    with warehouse.change() as txn:
        add_branches(txn, valid_df)
        existing_df = txn.read(dimension)
        existing_df = existing_df.select(
            *dimension.key, dimension.surrogate, attributes.alias("stored")
        )
        incoming_df = with_branch_key(latest_df, txn).join(
            existing_df, list(dimension.key), "left"
        )
        changed_count = txn.upsert(
            dimension, incoming_df.filter(~attributes.eqNullSafe(col("stored")))
        )
        enforce_constraints(txn)
    return changed_count


def classify_member_changes(
    dimension: Table, before: TableSource, after: TableSource
) -> DataFrame:
    """Return the rows in ``after`` with an ``action`` column: inserted, updated or unchanged."""
    attributes = struct(*_attribute_columns(dimension))
    previous_df = before.read(dimension).select(
        dimension.surrogate, attributes.alias("earlier")
    )
    action = (
        when(isnull("earlier"), "inserted")
        .when(attributes != col("earlier"), "updated")
        .otherwise("unchanged")
    )
    joined_df = after.read(dimension).join(previous_df, dimension.surrogate, "left")
    return joined_df.select(*dimension.columns, action.alias("action"))


def sync_by_rowguid(old_df: DataFrame, new_df: DataFrame, id_column: str) -> DataFrame:
    """Return the latest version per ``rowguid``, regardless of branch or id, with its ``origin``.

    A null ``modifieddate`` is treated as the earliest. Ties prefer new versions over old ones, then
    the highest ``delta_id``, then the lowest branch code and id.
    """
    versions_df = union_all(
        df.filter(isnotnull("rowguid")).withColumn("origin", lit(origin))
        for origin, df in (
            ("old", old_df),
            ("new", new_df.select(*old_df.columns, "delta_id")),
        )
    )
    modified_desc = [isnull("modifieddate"), bitwise_not(unix_micros("modifieddate"))]
    delta_id_desc = [isnull("delta_id"), bitwise_not("delta_id")]
    latest_df = first_per_key(
        versions_df,
        ["rowguid"],
        *modified_desc,
        *delta_id_desc,
        "branch_code",
        id_column,
    )
    return latest_df.drop("delta_id")


def _attribute_columns(dimension: Table) -> list[str]:
    return [
        c for c in dimension.columns if c not in (dimension.surrogate, *dimension.key)
    ]


def _natural_key(dimension: Table) -> list[str]:
    return ["branch_code", dimension.key[-1]]
