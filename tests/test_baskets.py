"""Test market basket mining against brute force, including baskets far above the block size."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import expr

from tests.tables import make_df, values
from tillhouse.mining import pairs
from tillhouse.mining.baskets import find_affinity_groups, mine_frequent_itemsets
from tillhouse.mining.pairs import (
    PAIR_KEY,
    count_baskets_per_product,
    count_cooccurrences,
)

BASKET_SCHEMA = "branch_code string, sale_id bigint, product_id bigint"


def random_baskets(seed, sizes, n_products):
    rng = random.Random(seed)
    return {
        (branch, sale_id): sorted(rng.sample(range(-5, n_products - 5), size))
        for branch in ("west", "east")
        for sale_id, size in enumerate(sizes)
    }


def baskets_to_df(spark, baskets):
    return make_df(
        spark,
        BASKET_SCHEMA,
        [(*key, item) for key, items in baskets.items() for item in items],
    )


def brute_force_itemset_counts(baskets, size):
    return Counter(
        (branch, itemset)
        for (branch, _), items in baskets.items()
        for itemset in combinations(items, size)
    )


@pytest.mark.parametrize("at_least", [1, 3, 5])
def test_pair_counts_are_exact_with_small_and_large_baskets(spark, at_least):
    baskets = random_baskets(
        at_least, [1, 2, 3, 4, 4] * 30 + [5, 9, 20, 20, 20, 33, 40], 40
    )
    counts = brute_force_itemset_counts(baskets, 2).items()
    expected = sorted(
        (branch, *pair, n) for (branch, pair), n in counts if n >= at_least
    )
    actual_df = count_cooccurrences(
        baskets_to_df(spark, baskets), at_least, block_size=4
    )
    assert values(actual_df, *PAIR_KEY, "together") == expected


def test_pair_counts_are_exact_with_per_product_thresholds(spark):
    baskets = random_baskets(0, [2, 3, 4] * 30 + [5, 9, 9, 12, 20, 20, 20, 33, 40], 40)
    counts = brute_force_itemset_counts(baskets, 2).items()
    expected = [
        (branch, *pair, n)
        for (branch, pair), n in counts
        if n > max(p % 7 for p in pair)
    ]
    baskets_df = baskets_to_df(spark, baskets)
    products_df = count_baskets_per_product(baskets_df).withColumn(
        "needed", expr("pmod(product_id, 7) + 1")
    )
    actual_df = count_cooccurrences(baskets_df, products_df, block_size=4)
    assert values(actual_df, *PAIR_KEY, "together") == sorted(expected)


def test_large_baskets_of_unrelated_frequent_items_skip_pair_generation(
    spark, monkeypatch
):
    captured_dfs = []
    original_fn = pairs._pairs_by_block
    monkeypatch.setattr(
        pairs,
        "_pairs_by_block",
        lambda df, size: captured_dfs.append(df) or original_fn(df, size),
    )
    baskets = {("west", sale_id): [sale_id % 500] for sale_id in range(500 * 30)}
    baskets |= {("west", -i): range(500) for i in (1, 2, 3)}
    assert set(
        values(find_affinity_groups(baskets_to_df(spark, baskets)), "group_size")
    ) == {(1,)}
    assert [df.count() for df in captured_dfs] == [0]


def test_large_baskets_are_counted_without_generating_all_pairs(spark):
    # Generating every item pair for these two baskets would produce ten billion rows.
    large_baskets_df = spark.range(200_000).selectExpr("'west'", "id % 2", "id DIV 2")
    baskets_df = baskets_to_df(spark, {("west", 7): [1, 2, -1]}).union(large_baskets_df)
    assert values(count_cooccurrences(baskets_df, 3)) == [("west", 1, 2, 3, 3, 3)]


def test_frequent_itemsets_are_exactly_those_meeting_both_support_thresholds(spark):
    baskets = random_baskets(1, [2, 3, 5, 6] * 10 + [12], 12)
    expected = sorted(
        (branch, ",".join(map(str, itemset)), size, support)
        for size in (2, 3, 4)
        for (branch, itemset), support in brute_force_itemset_counts(
            baskets, size
        ).items()
        if support * 20 >= 41
    )
    assert {size for _, _, size, _ in expected} == {2, 3, 4}
    assert (
        values(
            mine_frequent_itemsets(
                baskets_to_df(spark, baskets), min_support=2, one_in=20
            )
        )
        == expected
    )
