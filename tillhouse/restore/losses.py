"""Report the data a branch would lose if it were restored from the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillhouse.model.branch import (
    BRANCH_CATEGORY,
    BRANCH_CUSTOMER,
    BRANCH_PRODUCT,
    BRANCH_PRODUCT_CATEGORY,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    CATEGORY_KEY,
    CUSTOMER_KEY,
    LINE_KEY,
    LOCAL_TABLE_BY_CHAIN_TABLE,
    PRODUCT_KEY,
    SALE_KEY,
)
from tillhouse.model.table import TOTAL_AMOUNT, Table, TableSource
from tillhouse.operators.groups import union_all
from tillhouse.operators.joins import anti_join, semi_join, with_exists_flag
from tillhouse.plans.sales import judged_lines, valid_category_links
from tillhouse.storage.scratch import materialize


def find_restore_losses(source: TableSource) -> DataFrame:
    """Return one row per record that a full load and restore round trip would lose or change.

    ``problem`` is ``lost``, or ``total_changed`` for a sale whose facts sum to a different total.
    """
    lines = materialize(
        judged_lines(source).select(
            *LINE_KEY, "customer_id", "product_id", "line_amount", "problem"
        )
    )
    facts = lines.filter(isnull("problem"))
    sold_products = facts.select(*PRODUCT_KEY).distinct()
    categories = source.read(BRANCH_CATEGORY)
    links = source.read(BRANCH_PRODUCT_CATEGORY)

    links = with_exists_flag(links, categories, CATEGORY_KEY, "has_category")
    links = with_exists_flag(links, sold_products, PRODUCT_KEY, "is_sold")
    restored_totals = facts.groupBy(*SALE_KEY).agg(
        F.sum("line_amount").alias("restored_total")
    )
    sales = source.read(BRANCH_SALE).join(restored_totals, SALE_KEY, "left")
    sales = sales.withColumn(
        "amount_change", col("restored_total") - col("total_amount")
    )

    # A branch without facts cannot be restored, so its categories are lost too.
    restorable_links = semi_join(valid_category_links(source), facts, ["branch_code"])
    losses_by_table = {
        BRANCH_CUSTOMER: anti_join(source.read(BRANCH_CUSTOMER), facts, CUSTOMER_KEY),
        BRANCH_CATEGORY: anti_join(categories, restorable_links, CATEGORY_KEY),
        BRANCH_PRODUCT: source.read(BRANCH_PRODUCT).join(
            sold_products, PRODUCT_KEY, "left_anti"
        ),
        BRANCH_PRODUCT_CATEGORY: links.filter("NOT (has_category AND is_sold)"),
        BRANCH_SALE: sales.filter(~col("amount_change").eqNullSafe(0)),
        BRANCH_SALE_ITEM: lines.filter(isnotnull("problem")),
    }
    return union_all(
        _build_report_rows(table, df) for table, df in losses_by_table.items()
    )


def _build_report_rows(table: Table, df: DataFrame) -> DataFrame:
    local_table = LOCAL_TABLE_BY_CHAIN_TABLE[table]
    category_id = col("category_id") if table is BRANCH_PRODUCT_CATEGORY else lit(None)
    amount_change = col("amount_change") if table is BRANCH_SALE else lit(None)
    return df.select(
        lit(local_table.name).alias("table_name"),
        "branch_code",
        col(local_table.key[0]).alias("row_id"),
        category_id.cast("bigint").alias("category_id"),
        when(amount_change.isNull(), "lost")
        .otherwise("total_changed")
        .alias("problem"),
        amount_change.cast(TOTAL_AMOUNT).alias("amount_change"),
    )
