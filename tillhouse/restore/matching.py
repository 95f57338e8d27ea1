"""Match a branch's customers, categories, products and links to target records by business key.

Customers and categories match on name, products on name and list price. Records with the same
match key are deduplicated, and if several target records match, the lowest id is used.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from tillhouse.functions.text import name_key
from tillhouse.model.branch import (
    CATEGORY,
    CUSTOMER,
    CUSTOMER_KEY,
    PRODUCT,
    PRODUCT_CATEGORY,
)
from tillhouse.model.table import Table, TableSource
from tillhouse.operators.groups import union_all, with_group_totals
from tillhouse.operators.joins import with_exists_flag
from tillhouse.restore.ids import with_fresh_ids
from tillhouse.session import map_concurrently
from tillhouse.storage.scratch import materialize

INSERTED = "inserted"
EXISTING = "existing"
SKIPPED = "skipped"

# Each <table>_match column holds the optionally normalized name used as a join key.
MATCH_KEYS = {
    CUSTOMER: ["customer_match"],
    CATEGORY: ["category_match"],
    PRODUCT: ["product_match", "list_price"],
}


def match_records(
    source_dfs: Mapping[Table, DataFrame],
    links: DataFrame,
    target: TableSource,
    ignore_spaces: bool,
) -> dict[Table, DataFrame]:
    """Assign a ``new_id`` and an ``outcome`` to the records in ``source_dfs`` and ``links``.

    ``links`` must include the product name, list price and category name. For links, ``new_id`` is
    the product id and ``new_category_id`` is the category id.
    """

    def with_match_keys(df: DataFrame, *tables: Table) -> DataFrame:
        to_match_key = name_key if ignore_spaces else col
        return df.withColumns(
            {f"{t.name}_match": to_match_key(f"{t.name}_name") for t in tables}
        )

    def resolve_ids(table: Table) -> DataFrame:
        return _build_id_lookup(
            table, keyed_dfs[table], with_match_keys(target.read(table), table)
        )

    spark = links.sparkSession
    keyed_dfs = map_concurrently(
        spark, MATCH_KEYS, lambda t: materialize(with_match_keys(source_dfs[t], t))
    )
    id_lookups = map_concurrently(spark, MATCH_KEYS, resolve_ids)

    links = with_match_keys(links, PRODUCT, CATEGORY)
    matched = {
        PRODUCT_CATEGORY: _match_links(links, id_lookups, target.read(PRODUCT_CATEGORY))
    }
    for table, join_keys in MATCH_KEYS.items():
        outcome = when(col(*table.key) == col("inserted_from"), INSERTED).otherwise(
            EXISTING
        )
        matched[table] = (
            keyed_dfs[table]
            .join(id_lookups[table], join_keys)
            .withColumn("outcome", outcome)
        )
    return matched


def name_key_groups(customers: DataFrame) -> DataFrame:
    """Map each customer to its surviving id when deduplicating by name, ignoring whitespace."""
    keyed = customers.select(*CUSTOMER_KEY, name_key("customer_name").alias("name_key"))
    return with_group_totals(
        keyed,
        ["branch_code", "name_key"],
        F.min("customer_id").alias("merged_id"),
        count("*").alias("group_size"),
        spread_by=["customer_id"],
    ).select(*keyed.columns, "merged_id", "group_size")


def _build_id_lookup(
    table: Table, source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Map each match key to its ``new_id`` and, for inserts, its source id (``inserted_from``)."""
    join_keys, (id_column,) = MATCH_KEYS[table], table.key
    existing_ids = target_df.groupBy(*join_keys).agg(F.min(id_column).alias("new_id"))
    source_ids = source_df.groupBy(*join_keys).agg(F.min(id_column).alias(id_column))
    new_ids = with_fresh_ids(
        table, source_ids.join(existing_ids, join_keys, "left_anti"), target_df
    )
    return materialize(
        union_all([existing_ids, new_ids.withColumnRenamed(id_column, "inserted_from")])
    )


def _match_links(
    links: DataFrame, id_lookups: Mapping[Table, DataFrame], target_df: DataFrame
) -> DataFrame:
    """Map links to target ids, skipping those whose product is neither existing nor inserted."""
    old_key = ["product_id", "category_id"]
    new_key = ["new_id", "new_category_id"]
    category_lookup = id_lookups[CATEGORY].withColumnRenamed(
        "new_id", "new_category_id"
    )
    mapped = materialize(
        links.join(category_lookup, MATCH_KEYS[CATEGORY])
        .join(id_lookups[PRODUCT], MATCH_KEYS[PRODUCT], "left")
        .select(*old_key, *new_key)
    )
    skipped = mapped.filter(isnull("new_id")).select(
        *old_key, lit(SKIPPED).alias("outcome")
    )

    min_old_key = F.min(struct(*old_key)).alias("first")
    resolved = mapped.filter(isnotnull("new_id"))
    resolved = with_group_totals(resolved, new_key, min_old_key, spread_by=old_key)
    resolved = with_exists_flag(
        resolved, target_df.select(*old_key).toDF(*new_key), new_key, "is_held"
    )
    is_new = ~col("is_held") & (struct(*old_key) == col("first"))
    outcome = when(is_new, INSERTED).otherwise(EXISTING).alias("outcome")
    # Materialize now: re-reading a database target after the insert would change the outcomes.
    return materialize(
        union_all([resolved.select(*old_key, *new_key, outcome), skipped])
    )
