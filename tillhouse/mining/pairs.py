"""Exact product co-occurrence counts that avoid a full pair explosion on very large baskets.

A small basket yields a bounded number of pairs per product. Large baskets use prefix filtering: if
a product's pairs need n shared baskets, its n - 1 largest can be skipped, because the smallest
shared basket is never among them. A few very large baskets therefore generate no pairs at all.
The skipped baskets are then checked for each candidate pair, which makes every count exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.model.branch import PRODUCT_KEY, SALE_KEY
from tillhouse.operators.groups import with_group_totals
from tillhouse.operators.joins import join_summary
from tillhouse.operators.ordering import range_partition_and_sort, with_running_sums
from tillhouse.storage.scratch import materialize

PAIR_KEY = ["branch_code", "product_a", "product_b"]

# Large baskets are split into blocks of about this many products to bound the work per task.
BLOCK_SIZE = 128


def count_baskets_per_product(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each product."""
    return baskets.groupBy(*PRODUCT_KEY).agg(count("*").alias("baskets"))


def count_cooccurrences(
    baskets: DataFrame, min_support: int | DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs (``product_a < product_b``) whose ``together`` count meets ``min_support``.

    ``baskets`` has one row per branch, sale and product, and is read several times. ``min_support``
    is a global basket count, or :func:`count_baskets_per_product` with a per-product threshold in
    ``needed``. Each product's own basket count is also returned, as ``baskets_a`` or ``baskets_b``.
    """
    products = min_support
    if isinstance(min_support, int):
        products = count_baskets_per_product(baskets).withColumn(
            "needed", lit(min_support)
        )
    products = products.select(*PRODUCT_KEY, "baskets", "needed")
    basket_sizes = baskets.groupBy(*SALE_KEY).agg(count("*").alias("size"))
    large_sales = materialize(basket_sizes.filter(col("size") > block_size))
    if large_sales.isEmpty():
        pairs = _join_product_columns(
            _count_pairs(_explode_small_basket_pairs(baskets)), products
        )
    else:
        small_pairs = _explode_small_basket_pairs(
            baskets.join(large_sales, SALE_KEY, "left_anti")
        )
        pairs = _count_with_large_baskets(
            small_pairs, baskets.join(large_sales, SALE_KEY), products, block_size
        )
    frequent_pairs = pairs.filter("together >= greatest(needed_a, needed_b)")
    return frequent_pairs.select(*PAIR_KEY, "together", "baskets_a", "baskets_b")


def _count_with_large_baskets(
    small_pairs: DataFrame,
    large_baskets: DataFrame,
    products: DataFrame,
    block_size: int,
) -> DataFrame:
    """Count co-occurrences across ``small_pairs`` and the prefix-filtered ``large_baskets``."""
    largest_first = [*PRODUCT_KEY, desc("size"), "sale_id"]
    partitioned = range_partition_and_sort(
        join_summary(large_baskets, products, PRODUCT_KEY), largest_first
    )
    ranked = with_running_sums(partitioned, PRODUCT_KEY, place=lit(1))
    large_baskets = materialize(
        ranked.selectExpr(*SALE_KEY, "product_id", "place < needed AS sits_out")
    )

    skip_counts = large_baskets.groupBy(*PRODUCT_KEY).agg(
        count_if("sits_out").alias("absent")
    )
    products = products.join(skip_counts, PRODUCT_KEY, "left").fillna({"absent": 0})
    partial_counts = _count_pairs(
        small_pairs.union(
            _pairs_by_block(large_baskets.filter("NOT sits_out"), block_size)
        )
    )
    upper_bound = least(
        expr("together + absent_a + absent_b"), "baskets_a", "baskets_b"
    )
    pruned = _join_product_columns(partial_counts, products).filter(
        upper_bound >= greatest("needed_a", "needed_b")
    )
    candidates = materialize(pruned)

    missed_counts = _count_pairs(
        _find_skipped_cooccurrences(candidates, large_baskets)
    ).withColumnRenamed("together", "more")
    total_count = col("together") + coalesce("more", lit(0))
    return candidates.join(missed_counts, PAIR_KEY, "left").withColumn(
        "together", total_count
    )


def _join_product_columns(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Join the non-key columns of ``products`` to both sides of each pair, suffixed _a and _b."""
    for side in ("a", "b"):
        renames = {
            name: f"{name}_{side}"
            for name in products.columns
            if name not in PRODUCT_KEY
        }
        side_products = products.withColumnsRenamed(
            {"product_id": f"product_{side}", **renames}
        )
        pairs = join_summary(pairs, side_products, ["branch_code", f"product_{side}"])
    return pairs


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEY).agg(count("*").alias("together"))


def _explode_small_basket_pairs(baskets: DataFrame) -> DataFrame:
    return (
        baskets.groupBy(*SALE_KEY)
        .agg(collect_list("product_id").alias("products"))
        .withColumn("product_a", explode("products"))
        .select("branch_code", "product_a", explode("products").alias("product_b"))
        .filter("product_a < product_b")
    )


def _pairs_by_block(baskets: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs by hashing each filtered basket into blocks and distributing block pairs."""
    num_blocks = ceil(count("*") / block_size).alias("blocks")
    blocks = (
        with_group_totals(baskets, SALE_KEY, num_blocks, spread_by=["product_id"])
        .groupBy(
            *SALE_KEY, "blocks", pmod(xxhash64("product_id"), "blocks").alias("block")
        )
        .agg(collect_list("product_id").alias("products"))
    )
    other_blocks = blocks.selectExpr(
        *SALE_KEY, "block AS other_block", "products AS others"
    )
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.withColumn("other_block", expr("explode(sequence(block, blocks - 1))"))
        .join(other_blocks, [*SALE_KEY, "other_block"])
        .repartition(num_partitions, *SALE_KEY, "block", "other_block")
        .withColumn("one", explode("products"))
        .withColumn("other", explode("others"))
        .filter("block < other_block OR one < other")
        .selectExpr("branch_code", "least(one, other)", "greatest(one, other)")
        .toDF(*PAIR_KEY)
    )


def _find_skipped_cooccurrences(
    pairs: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row per pair and basket that contains both products but was skipped for either."""

    def find_skipped(
        skipped_col: str, other_col: str, basket_items: DataFrame
    ) -> DataFrame:
        skipped = large_baskets.filter("sits_out").withColumnRenamed(
            "product_id", skipped_col
        )
        probes = pairs.join(skipped, ["branch_code", skipped_col]).select(
            *PAIR_KEY, "sale_id"
        )
        basket_items = basket_items.withColumnRenamed("product_id", other_col)
        return probes.join(basket_items, [*SALE_KEY, other_col], "left_semi")

    only_b_skipped = find_skipped(
        "product_b", "product_a", large_baskets.filter("NOT sits_out")
    )
    return find_skipped("product_a", "product_b", large_baskets).unionByName(
        only_b_skipped
    )
