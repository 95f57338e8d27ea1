"""Recommend products from a customer's branch that they have not purchased yet.

A shelf is a candidate pool: either a category the customer has purchased from or the whole branch.
The model assumes a customer picks a shelf, then a product on it by popularity. A product's score is
its buyer count times the customer's highest affinity (``appeal``) for any of its shelves.

The ranking within a shelf is therefore the same for everyone, and a customer who has purchased n of
its products has their top ``count`` within its first n + ``count``. Scoring only those candidates
gives exactly the same result as scoring all products, and the work scales only with purchases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, least, lit, sequence

from tillhouse.model.branch import CUSTOMER_KEY, PRODUCT_KEY
from tillhouse.operators.groups import top_n_per_key, union_all
from tillhouse.operators.joins import join_summary
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.storage.scratch import materialize

PURCHASE_KEY = [*CUSTOMER_KEY, "product_id"]
SHELF_KEY = ["branch_code", "shelf"]
GLOBAL_SHELF = "all"

# The branch-wide shelf has the same weight as this many products purchased from one category.
GLOBAL_SHELF_WEIGHT = 8
RANKS_PER_ROW = 1024


def recommend(
    facts: DataFrame, category_links: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products per buyer in ``facts``, or all remaining ones if fewer.

    Only products with at least one buyer are candidates. Ties are broken by lowest product id.
    """
    purchases = materialize(facts.select(*PURCHASE_KEY).distinct())
    ranked_products = _rank_candidates(purchases, category_links)

    # Explode ranks in two steps so a customer with millions of candidates spans many tasks.
    candidates = (
        _customer_rank_ranges(purchases, ranked_products, count)
        .withColumn("start", explode(sequence("first", "last", lit(RANKS_PER_ROW))))
        .repartition(*CUSTOMER_KEY, "start")
        .withColumn("stop", least("last", col("start") + (RANKS_PER_ROW - 1)))
        .select(
            "customer_id", "appeal", explode(sequence("start", "stop")).alias("rank")
        )
        .join(ranked_products, "rank")
    )
    scored = candidates.groupBy(*PURCHASE_KEY).agg(
        expr("max(appeal * buyers) AS score")
    )
    unpurchased = scored.join(purchases, PURCHASE_KEY, "left_anti")
    top_products = top_n_per_key(
        unpurchased, CUSTOMER_KEY, [desc("score"), "product_id"], count
    )
    return top_products.select(*CUSTOMER_KEY, "position", "product_id")


def _rank_candidates(purchases: DataFrame, category_links: DataFrame) -> DataFrame:
    """Return one row per product and shelf, with a global ``rank`` by shelf, most popular first."""
    popularity = purchases.groupBy(*PRODUCT_KEY).agg(F.count("*").alias("buyers"))
    # Decimal sums are order-independent, so partitioning cannot affect tie-breaking.
    share = (1 / F.count("*").over(Window.partitionBy(*PRODUCT_KEY))).cast(
        "decimal(8,7)"
    )
    category_shelves = category_links.select(
        *PRODUCT_KEY, expr("string(category_id) shelf"), share.alias("share")
    )
    global_shelf = popularity.withColumns({"shelf": lit(GLOBAL_SHELF), "share": lit(0)})
    candidates = union_all(
        [category_shelves.join(popularity, PRODUCT_KEY), global_shelf]
    )
    return with_row_numbers(
        candidates, [*SHELF_KEY, desc("buyers"), "product_id"], "rank"
    )


def _customer_rank_ranges(
    purchases: DataFrame, ranked_products: DataFrame, count: int
) -> DataFrame:
    """Return the ``appeal`` and the ``first`` and ``last`` rank to score per customer and shelf."""
    branch_total = F.max("on_shelf").over(Window.partitionBy("branch_code"))
    shelf_aggs = map(
        expr, ("sum(buyers) AS on_shelf", "min(rank) AS first", "max(rank) AS back")
    )
    shelf_stats = (
        ranked_products.groupBy(*SHELF_KEY)
        .agg(*shelf_aggs)
        .withColumn("in_shop", branch_total)
    )
    preferences = (
        purchases.join(ranked_products, PRODUCT_KEY)
        .groupBy(*CUSTOMER_KEY, "shelf")
        .agg(F.sum("share").cast("double").alias("taste"), F.count("*").alias("owned"))
    )
    return join_summary(preferences, shelf_stats, SHELF_KEY).selectExpr(
        *CUSTOMER_KEY,
        f"taste / on_shelf + {GLOBAL_SHELF_WEIGHT} / in_shop AS appeal",
        "first",
        f"least(first + owned + {count - 1}, back) AS last",
    )
