"""Reconciliation of source lines, warehouse facts and the weekly mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct, when

from tillhouse.functions.money import total
from tillhouse.model.table import TableSource
from tillhouse.model.warehouse import FACT, FACT_WEEK_SALES
from tillhouse.operators.groups import union_all
from tillhouse.plans.sales import judged_lines, sale_orders
from tillhouse.plans.star import with_branch_code
from tillhouse.plans.weekly import aggregate_orders_weekly
from tillhouse.warehouse.mart import read_mart

DROP_REASONS = ("no_sale", "no_customer", "no_product")

# Base mart measures, keyed by output name. The mart's other two measures are derived from these.
COMPARED_MEASURES = {
    "revenue": "revenue_total",
    "quantity": "items_qty_total",
    "orders": "orders_count",
    "customers": "customers_count",
}


def reconcile_layers(source: TableSource, warehouse: TableSource) -> DataFrame:
    """Compare source totals, dropped lines by reason, and stored totals per branch with lines.

    Each layer is measured from its own table. After a complete load and refresh, ``source_amount``
    is ``fact_revenue`` plus ``dropped_amount``, and ``mart_revenue`` equals ``fact_revenue``.
    """
    facts, mart = (
        with_branch_code(warehouse.read(table), warehouse)
        for table in (FACT, FACT_WEEK_SALES)
    )
    amounts = union_all(
        [
            judged_lines(source).selectExpr(
                "branch_code", "line_amount AS in_source", "problem"
            ),
            facts.selectExpr("branch_code", "line_amount AS in_facts"),
            mart.selectExpr("branch_code", "revenue_total AS in_mart"),
        ]
    )
    return amounts.groupBy("branch_code").agg(
        count("in_source").alias("source_lines"),
        total("in_source").alias("source_amount"),
        *(count_if(col("problem") == reason).alias(reason) for reason in DROP_REASONS),
        total(when(isnotnull("problem"), col("in_source"))).alias("dropped_amount"),
        count("in_facts").alias("fact_rows"),
        total("in_facts").alias("fact_revenue"),
        count("in_mart").alias("mart_weeks"),
        total("in_mart").alias("mart_revenue"),
    )


def stale_weeks(source: TableSource, warehouse: TableSource) -> DataFrame:
    """Find source weeks that differ from the mart (``stale``) or are not in it (``missing``)."""
    week_key = ["branch_code", "week_start_date"]

    def select_measures(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*week_key, struct(*COMPARED_MEASURES.values()).alias(alias))

    current = select_measures(aggregate_orders_weekly(sale_orders(source)), "current")
    joined = current.join(
        select_measures(read_mart(warehouse), "stored"), week_key, "left"
    )
    return joined.filter(~col("stored").eqNullSafe(col("current"))).select(
        *week_key,
        when(isnull("stored"), "missing").otherwise("stale").alias("status"),
        *(
            col(side)[measure].alias(f"{side}_{name}")
            for name, measure in COMPARED_MEASURES.items()
            for side in ("stored", "current")
        ),
    )
