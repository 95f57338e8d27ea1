"""Market basket analysis: find products that are bought together.

``baskets`` arguments come from ``tillhouse.plans.sales.sale_baskets``. They are read several times,
so pass a stored or materialized table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    size,
)

from tillhouse.mining.pairs import (
    PAIR_KEY,
    count_baskets_per_product,
    count_cooccurrences,
)
from tillhouse.model.branch import PRODUCT_KEY, SALE_KEY
from tillhouse.operators.components import connected_components
from tillhouse.operators.groups import union_all, with_group_totals
from tillhouse.storage.scratch import materialize


def mine_pair_rules(baskets: DataFrame, min_support: int = 3) -> DataFrame:
    """Return product pairs that meet ``min_support``, with lift and confidence in each direction."""
    pairs = count_cooccurrences(baskets, min_support)
    return pairs.join(
        broadcast(_count_baskets_per_branch(baskets)), "branch_code"
    ).selectExpr(
        *PAIR_KEY,
        "together",
        "together / baskets_a AS confidence_ab",
        "together / baskets_b AS confidence_ba",
        "double(together) * branch_baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def find_affinity_groups(
    baskets: DataFrame, min_support: int = 3, one_in: int = 10
) -> DataFrame:
    """Group products into connected components of strong pairs, labeled by minimum product id.

    A pair is strong if it co-occurs in at least ``min_support`` baskets and in at least
    1/``one_in`` of each product's baskets.
    """
    threshold = expr(f"greatest({min_support}, (baskets + {one_in - 1}) DIV {one_in})")
    products = materialize(
        count_baskets_per_product(baskets).withColumn("needed", threshold)
    )
    strong_pairs = count_cooccurrences(baskets, products)
    edges = strong_pairs.selectExpr("branch_code", "product_a AS a", "product_b AS b")

    components = connected_components(edges, ["branch_code"]).withColumnRenamed(
        "node", "product_id"
    )
    groups = with_group_totals(
        materialize(components),
        ["branch_code", "component"],
        F.min("product_id").alias("group_id"),
        count("*").alias("group_size"),
        spread_by=["product_id"],
    )
    return products.join(groups, PRODUCT_KEY, "left").selectExpr(
        *PRODUCT_KEY,
        "nvl(group_id, product_id) AS group_id",
        "nvl(group_size, 1) AS group_size",
    )


def mine_frequent_itemsets(
    baskets: DataFrame, min_support: int = 5, one_in: int = 2000, max_size: int = 4
) -> DataFrame:
    """Return the frequent itemsets of 2 to ``max_size`` products with their ``support`` counts.

    An itemset is frequent if it occurs in at least ``min_support`` baskets and in at least
    1/``one_in`` of the branch's baskets.

    Itemsets are extended one product at a time, and only by a product that forms a frequent pair
    with every member. Products are added in ascending order of frequency, so a best seller, which
    pairs with almost everything, is always added last and causes no fan-out.
    """
    relative_threshold = f"(branch_baskets + {one_in - 1}) DIV {one_in}"
    thresholds = _count_baskets_per_branch(baskets).selectExpr(
        "branch_code", f"greatest({min_support}, {relative_threshold})"
    )
    thresholds = broadcast(materialize(thresholds.toDF("branch_code", "needed")))

    def filter_frequent(counts: DataFrame, count_col: str = "support") -> DataFrame:
        return materialize(
            counts.join(thresholds, "branch_code").filter(f"{count_col} >= needed")
        )

    products = filter_frequent(count_baskets_per_product(baskets), "baskets")
    baskets = baskets.join(products, PRODUCT_KEY, "left_semi")
    pairs = filter_frequent(_pairs_to_itemsets(count_cooccurrences(baskets, products)))
    adjacency = materialize(
        pairs.groupBy("branch_code", col("members")[0].alias("product_id")).agg(
            collect_list(col("members")[1]).alias("partners")
        )
    )

    levels = [pairs]
    candidates = _extend_itemsets(
        _prune_candidates(_extend_itemsets(_init_itemsets(baskets)), adjacency)
    )
    for _ in range(3, max_size + 1):
        candidates = _extend_itemsets(_prune_candidates(candidates, adjacency))
        counts = candidates.groupBy("branch_code", "members").agg(
            count("*").alias("support")
        )
        levels.append(filter_frequent(counts))
        candidates = candidates.join(
            levels[-1], ["branch_code", "members"], "left_semi"
        )

    return union_all(levels).selectExpr(
        "branch_code",
        "array_join(sort_array(members), ',') AS product_ids",
        "size(members) AS set_size",
        "support",
    )


def _pairs_to_itemsets(pairs: DataFrame) -> DataFrame:
    members_expr = "IF(baskets_a <= baskets_b, array(product_a, product_b), array(product_b, product_a))"
    return pairs.selectExpr(
        "branch_code", f"{members_expr} AS members", "together AS support"
    )


def _init_itemsets(baskets: DataFrame) -> DataFrame:
    """Create an empty itemset per basket, with its frequent products as extension ``options``.

    Regardless of branch size, the number of frequent products is at most ``one_in`` times the mean
    basket size. This bounds both the ``options`` and ``partners`` arrays.
    """
    return (
        baskets.groupBy(*SALE_KEY)
        .agg(collect_list("product_id").alias("options"))
        .filter(size("options") > 2)
        .selectExpr(
            "branch_code", "CAST(array() AS array<bigint>) AS members", "options"
        )
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Explode each itemset's ``options``, appending one product to ``members`` per output row."""
    exploded = candidates.withColumn("product_id", explode("options"))
    return exploded.withColumn("members", array_append("members", col("product_id")))


def _prune_candidates(candidates: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Keep only the ``options`` that form a frequent pair with the most recently added product."""
    options = array_intersect("partners", "options").alias("options")
    return candidates.join(adjacency, PRODUCT_KEY).select(
        "branch_code", "members", options
    )


def _count_baskets_per_branch(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("branch_code").agg(
        count_distinct("sale_id").alias("branch_baskets")
    )
