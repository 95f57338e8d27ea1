"""Data quality checks that list the rows and keys violating table constraints, for review."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, struct

from tillhouse.model.branch import AUDIT_TYPES
from tillhouse.model.table import Table, TableSource
from tillhouse.operators.constraints import violations
from tillhouse.operators.groups import union_all, with_group_totals

# Wide enough for any quantity, price or amount.
COMMON_MEASURE_TYPE = "decimal(15,3)"


def audit(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return one row per violated constraint in ``tables``, with a count and an example."""
    dfs = {table: source.read(table) for table in tables}
    return violations(
        dfs, lambda parent: None if parent in dfs else source.read(parent)
    )


def count_nulls(table: Table, df: DataFrame) -> DataFrame:
    """Compute ``null_count`` and ``row_count`` for every required column in a single pass."""
    null_exprs = (
        f"count_if({column} IS NULL) AS {column}" for column in table.required
    )
    counts = df.selectExpr(
        f"'{table.name}' AS table_name", "count(*) AS row_count", *null_exprs
    )
    return counts.unpivot(
        ["table_name", "row_count"], table.required, "column_name", "null_count"
    ).select("table_name", "column_name", "null_count", "row_count")


def find_domain_violations(table: Table, deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery and out-of-domain value. Nulls are not violations."""
    struct_exprs = ", ".join(
        f"struct('{column}' AS column_name, "
        f"CAST(IF({rule}, NULL, {column}) AS {COMMON_MEASURE_TYPE}) AS bad_value)"
        for column, rule in table.domains.items()
    )
    return (
        deliveries.filter(
            " OR ".join(f"NOT ({rule})" for rule in table.domains.values())
        )
        .selectExpr(
            f"{table.key[0]} AS delivery_id",
            "branch_code",
            f"inline(array({struct_exprs}))",
        )
        .filter("bad_value IS NOT NULL")
        .withColumn("table_name", lit(table.name))
        .select("table_name", "delivery_id", "column_name", "branch_code", "bad_value")
        .distinct()
    )


def find_duplicate_records(
    table: Table, deliveries: DataFrame, id_col: str
) -> DataFrame:
    """Return duplicate business keys with their row, delivery and distinct version counts."""
    excluded_cols = {*table.key, *AUDIT_TYPES, "received_at", "branch_code", id_col}
    payload_cols = [column for column in table.columns if column not in excluded_cols]
    return (
        deliveries.filter(isnotnull(id_col))
        .groupBy(*table.key, "branch_code", id_col, *payload_cols)
        .count()
        .groupBy("branch_code", col(id_col).alias("key_id"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("delivery_count"),
            count_distinct(struct(*payload_cols)).alias("version_count"),
        )
        .filter("row_count > 1")
        .select(lit(table.name).alias("table_name"), "*")
    )


def find_orphan_keys(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return foreign keys in chain-wide ``tables`` with no parent in their branch, with row counts.

    Child rows are aggregated before the join, so each key is looked up only once.
    """

    def find_orphans(child: Table, columns: Sequence[str], parent: Table) -> DataFrame:
        key_counts = source.read(child).groupBy(*columns).count()
        return key_counts.join(
            source.read(parent), list(columns), "left_anti"
        ).selectExpr(
            f"'{child.name}' AS child_table",
            f"'{columns[-1]}' AS column_name",
            "branch_code",
            f"{columns[-1]} AS missing_id",
            "count AS child_rows",
        )

    return union_all(
        find_orphans(child, fk.columns, fk.parent)
        for child in tables
        for fk in child.foreign_keys
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return duplicate sales by branch, customer, date and total, except each group's highest id."""
    match_cols = ["customer_id", "sale_date", "total_amount"]
    grouped = with_group_totals(
        sales,
        ["branch_code", *match_cols],
        F.max("sale_id").alias("kept_sale_id"),
        count("*").alias("copies"),
        spread_by=["sale_id"],
    )
    duplicates = grouped.filter("copies > 1 AND sale_id <> kept_sale_id")
    return duplicates.select(
        "branch_code", "sale_id", *match_cols, "kept_sale_id", "copies"
    )
