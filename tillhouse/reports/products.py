"""Product, category and pricing reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from tillhouse.functions.dates import calendar_parts, week_start
from tillhouse.functions.money import (
    line_amount_at_price,
    coalesce_zero,
    safe_ratio,
    total,
)
from tillhouse.model.branch import CATEGORY_KEY, PRODUCT_KEY
from tillhouse.model.table import TOTAL_AMOUNT, TOTAL_QUANTITY
from tillhouse.operators.groups import top_n_per_key
from tillhouse.operators.joins import join_summary
from tillhouse.operators.ordering import range_partition_and_sort, with_running_sums

# ABC class cutoffs: exclusive upper bounds on the cumulative revenue share before a product.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_products_weekly(
    lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue per branch and week, breaking ties by lowest id.

    Lines whose product is not in ``products`` are excluded.
    """
    weekly_sales = lines.groupBy(
        *PRODUCT_KEY, week_start("sale_date").alias("week_start_date")
    ).agg(
        total("line_amount").alias("revenue"),
        total("quantity", TOTAL_QUANTITY).alias("items_qty"),
    )
    week_key = ["branch_code", "week_start_date"]
    matched_sales = weekly_sales.join(products, PRODUCT_KEY, "left_semi")
    top_products = top_n_per_key(
        matched_sales, week_key, [desc("revenue"), "product_id"], top_n
    )
    return top_products.join(products, PRODUCT_KEY).select(
        *week_key, "position", "product_id", "product_name", "revenue", "items_qty"
    )


def category_week_sales(
    lines: DataFrame, links: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate weekly sales per category.

    ``links`` must reference existing products and categories. ``revenue`` counts a line in full
    under each of its categories. ``shared_revenue`` allocates it evenly among them, so it is
    additive across categories.
    """
    category_count = count("*").over(Window.partitionBy(*PRODUCT_KEY)).alias("siblings")
    product_categories = links.select(*PRODUCT_KEY, "category_id", category_count)
    weekly_totals = (
        join_summary(lines, product_categories, PRODUCT_KEY)
        .groupBy(*CATEGORY_KEY, week_start("sale_date").alias("week_start_date"))
        .agg(
            total("line_amount").alias("revenue"),
            F.sum(safe_ratio(col("line_amount"), col("siblings"))).alias(
                "shared_revenue"
            ),
            count_distinct("sale_id").alias("orders"),
        )
    )
    return weekly_totals.join(categories, CATEGORY_KEY).select(
        *CATEGORY_KEY,
        "category_name",
        "week_start_date",
        "revenue",
        "shared_revenue",
        "orders"
    )


def discount_report(facts: DataFrame) -> DataFrame:
    """Compare actual revenue with revenue at list price, per branch and month."""
    monthly_totals = (
        facts.withColumns(calendar_parts("sale_date"))
        .groupBy("branch_code", "year", "month")
        .agg(
            count("*").alias("line_count"),
            count_if(col("unit_price") < col("list_price")).alias("below_list"),
            count_if(col("unit_price") > col("list_price")).alias("above_list"),
            total("line_amount").alias("revenue"),
            total(line_amount_at_price("list_price", TOTAL_AMOUNT)).alias("list_value"),
        )
    )
    discount = (col("list_value") - col("revenue")).cast(TOTAL_AMOUNT)
    return monthly_totals.withColumns(
        {"discount": discount, "discount_rate": safe_ratio(discount, col("list_value"))}
    )


def abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Assign every product, sold or not, an ABC class by cumulative share of branch revenue.

    A branch's catalogue grows with the data, so ranking uses range partitions rather than a single
    window per branch.
    """
    product_revenue = lines.groupBy(*PRODUCT_KEY).agg(
        F.sum("line_amount").alias("revenue")
    )
    catalogue = products.join(product_revenue, PRODUCT_KEY, "left")
    sorted_products = range_partition_and_sort(
        catalogue.select(*PRODUCT_KEY, coalesce_zero("revenue").alias("revenue")),
        ["branch_code", desc("revenue"), "product_id"],
    )
    branch_totals = sorted_products.groupBy("branch_code").agg(
        F.sum("revenue").alias("branch_revenue")
    )
    running_totals = with_running_sums(
        sorted_products,
        ["branch_code"],
        position=lit(1),
        running_revenue=col("revenue"),
    ).withColumn("running_revenue", col("running_revenue").cast(TOTAL_AMOUNT))

    def is_below_cutoff(percent: int) -> Column:
        preceding_revenue = col("running_revenue") - col("revenue")
        return preceding_revenue * 100 < col("branch_revenue") * percent

    abc_class = (
        when(is_below_cutoff(CLASS_A_PERCENT), "A")
        .when(is_below_cutoff(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return running_totals.join(broadcast(branch_totals), "branch_code").select(
        *PRODUCT_KEY,
        "revenue",
        "position",
        "running_revenue",
        abc_class.alias("abc_class")
    )


def price_spread(products: DataFrame) -> DataFrame:
    """Return the min and max list price of each product name found in at least two branches.

    Ties between branches are broken by lowest branch code.
    """
    branch_prices = products.groupBy("product_name", "branch_code").agg(
        count("*").alias("products"),
        F.min("list_price").alias("lowest"),
        F.max("list_price").alias("highest"),
    )
    return (
        branch_prices.groupBy("product_name")
        .agg(
            count("*").alias("branch_count"),
            F.sum("products").alias("product_count"),
            F.min("lowest").alias("min_price"),
            F.max("highest").alias("max_price"),
            expr("min_by(branch_code, struct(lowest, branch_code))").alias(
                "cheapest_branch"
            ),
            expr("min_by(branch_code, struct(-highest, branch_code))").alias(
                "dearest_branch"
            ),
        )
        .filter("branch_count > 1")
    )
