"""Tests for physical plan properties that let jobs scale to very large, skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.plans import get_query_plan
from tests.shop import make_feed_row, period
from tests.tables import make_df, values
from tillhouse.model.branch import (
    BRANCH_CUSTOMER,
    BRANCH_PRODUCT,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    SALE_ITEM,
)
from tillhouse.model.incoming import SALE_FEED
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_PRODUCT, FACT
from tillhouse.operators import groups, joins, ranges
from tillhouse.plans.sales import judged_lines, sale_baskets, sale_facts, sale_orders
from tillhouse.plans.star import read_facts_for_period, read_facts_for_weeks
from tillhouse.sources.parquet import DataFolder
from tillhouse.streaming.facts import load_deliveries
from tillhouse.warehouse import articles
from tillhouse.warehouse.load import (
    Match,
    resolve_dimension_keys,
    load_by_branch,
    find_new_lines,
)

NUM_ROWS = 60_000


@pytest.fixture
def as_if_huge(settings):
    """Simulate large data: disable auto-broadcast and coalescing, and lower the skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which half the rows share one hot key."""
    df = spark.range(NUM_ROWS, numPartitions=8)
    return df.selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 500) AS key", "DATE '2025-01-01' AS day"
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, summary_df: joins.join_summary(df, summary_df, ["key"]),
        lambda df, summary_df: joins.not_stored(
            df, summary_df.filter("key > 0"), ["key"]
        ),
        lambda df, summary_df: joins.join_as_of(
            df, summary_df, ["key"], on="day", since="since"
        ),
    ],
    ids=["summary", "not_stored", "as_of"],
)
def test_skew_join_applies_when_one_side_is_aggregated(as_if_huge, hot, join):
    summary_df = hot.groupBy("key").agg(
        F.min("day").alias("since"), F.max("id").alias("top")
    )
    joined_df = join(hot, summary_df)
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize("plan", [sale_facts, sale_orders, sale_baskets, judged_lines])
def test_sales_plans_use_skew_joins_for_hot_product_and_customer_keys(
    as_if_huge, spark, hot, plan
):
    ids_by_table = {
        BRANCH_CUSTOMER: spark.range(500).toDF("customer_id"),
        BRANCH_PRODUCT: spark.range(500).toDF("product_id"),
        BRANCH_SALE: hot.selectExpr("id AS sale_id", "key AS customer_id"),
        BRANCH_SALE_ITEM: hot.selectExpr("id AS sale_id", "key AS product_id"),
    }

    def read(table):
        df = ids_by_table[table].withColumn("branch_code", lit("west"))
        return groups.union_all([table.empty(spark), df])

    result_df = plan(SimpleNamespace(read=read))
    assert len(result_df.collect()) == NUM_ROWS
    assert (
        len(
            re.findall(
                r"^\(\d+\) \w+Join\(skew=true\)",
                get_query_plan(result_df),
                re.MULTILINE,
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    ("products", "customers"), [(NUM_ROWS, 500), (1, NUM_ROWS), (1, 1)]
)
def test_weekly_article_aggregation_has_bounded_task_size(
    spark, store, monkeypatch, written, products, customers
):
    monkeypatch.setattr(articles, "LINES_PER_TASK", NUM_ROWS // 24, raising=False)
    sales_df = spark.range(NUM_ROWS).selectExpr(
        "'west' AS branch_code",
        "id AS sale_id",
        f"id % {customers} AS customer_id",
        f"id % {products} AS product_id",
        "DATE '2025-01-01' AS sale_date",
    )
    columns = {
        BRANCH_CUSTOMER: ["customer_id"],
        BRANCH_PRODUCT: ["product_id", "string(product_id) AS product_name"],
        BRANCH_SALE: ["sale_id", "customer_id", "sale_date"],
        BRANCH_SALE_ITEM: [
            "sale_id",
            "product_id",
            "1 AS quantity",
            "2 AS line_amount",
        ],
    }

    def read(table):
        df = sales_df.selectExpr("branch_code", *columns[table]).distinct()
        return groups.union_all([table.empty(spark), df])

    articles.build_article_mart(SimpleNamespace(read=read), store)
    weekly_df = store.read(articles.ARTICLE_WEEK_SALES)
    measures = ("revenue_total", "branches_count", "orders_count", "customers_count")
    order_count = NUM_ROWS // products
    expected = (
        f"{2 * order_count}.00",
        1,
        order_count,
        min(order_count, customers),
        products,
    )
    assert values(weekly_df.groupBy(*measures).count()) == [expected]

    shuffle_regex = (
        r"hashpartitioning\(article_key#\d+L, week_start_date.*, (\d+)\), (\w+)"
    )
    num_tasks = max(24, spark.sparkContext.defaultParallelism)
    assert set(re.findall(shuffle_regex, written[-1])) == {
        (str(num_tasks), "REPARTITION_BY_NUM")
    }


def test_group_totals_distribute_hot_key_without_aqe(as_if_huge, settings, hot):
    settings({"spark.sql.adaptive.enabled": "false"})
    totals_df = groups.with_group_totals(
        hot, ["key"], count("*").alias("size"), spread_by=["id"]
    )
    partition_sizes_df = totals_df.groupBy(spark_partition_id()).agg(
        count("size").alias("rows")
    )
    assert partition_sizes_df.agg(F.max("rows")).first()[0] < NUM_ROWS / 5


def test_first_and_top_n_per_key_reduce_rows_before_shuffle(hot):
    assert "partial_min_by" in get_query_plan(groups.first_per_key(hot, ["key"], "id"))
    assert "row_number(), 10, Partial" in get_query_plan(
        groups.top_n_per_key(hot, ["key"], ["id"], 10)
    )


def test_period_read_prunes_month_partitions_and_pushes_down_branch_filter(warehouse):
    plan = get_query_plan(
        read_facts_for_period(warehouse, 1, period("2025-01-01", "2025-01-05"))
    )
    assert re.search(r"PartitionFilters: .*dynamicpruningexpression\(sale_month", plan)
    assert "EqualTo(branch_key,1)" in plan


def test_week_read_prunes_month_partitions_and_pushes_down_branch_filter(
    spark, warehouse
):
    weeks_df = make_df(
        spark, "branch_key bigint, week_start_date date", [(1, "2025-01-06")]
    )
    facts_df = read_facts_for_weeks(warehouse, weeks_df)
    assert re.search(
        r"PartitionFilters: .*\(sale_month#\d+ = 202501\)", get_query_plan(facts_df)
    )
    assert "EqualTo(branch_key,1)" in get_query_plan(facts_df)
    assert values(facts_df, "sale_item_id") == [(5,)]


def test_short_period_filters_lines_before_product_join(spark, sample_dir):
    orders_df = sale_orders(
        DataFolder(spark, sample_dir), period("2025-06-23", "2025-06-29")
    )
    join_keys = re.findall(
        r"Left keys \[2\]: \[branch_code#\d+, (\w+)#", get_query_plan(orders_df)
    )
    assert join_keys[:2] == ["sale_id", "product_id"]


def get_pushed_filters(table, plans):
    """Return the filters pushed down to each scan of a stored table."""
    scan_regex = rf"Location: .*/{table.name}/batch=v1-.*\n(?:Partition.*\n)?(PushedFilters: .*)?"
    filters = re.findall(scan_regex, "".join(plans))
    assert filters
    return filters


def test_batch_load_pushes_down_id_filters_to_table_scans(spark, warehouse, written):
    load_deliveries(
        warehouse, make_df(spark, SALE_FEED, [make_feed_row(1, customer_id=2)])
    )
    id_filters = {
        FACT: "sale_id,10",
        DIM_CUSTOMER: "customer_id,2",
        DIM_PRODUCT: "product_id,1",
    }
    for table, id_filter in id_filters.items():
        for filters in get_pushed_filters(table, written):
            assert (
                "EqualTo(branch_key,1)" in filters
                and f"EqualTo({id_filter})" in filters
            )


def test_load_by_branch_pushes_down_branch_filter_to_fact_scans(
    shop, warehouse, written
):
    shop.put("west", SALE_ITEM, (6, 2, 1, "1", "10.00", "10.00"))
    assert next(load_by_branch(shop, warehouse)) == ("west", 1)
    assert all(
        "EqualTo(branch_key,1)" in filters
        for filters in get_pushed_filters(FACT, written)
    )


@pytest.mark.parametrize("match", Match)
def test_new_lines_are_found_before_dimension_lookups(
    as_if_huge, shop, warehouse, written, match
):
    shop.put("west", SALE_ITEM, (6, 1, 2, "1", "1.01", "1.01"))
    with find_new_lines(
        warehouse.snapshot(), shop.read(BRANCH_SALE_ITEM), match
    ) as new_lines_df:
        assert values(new_lines_df, "sale_item_id") == [(6,)]
    (plan,) = written
    assert plan.count("hashpartitioning") == 2 and DIM_PRODUCT.name not in plan


def test_load_uses_skew_joins_for_hot_product_and_customer_keys(
    as_if_huge, spark, hot, warehouse
):
    def read(table):
        if table not in (DIM_CUSTOMER, DIM_PRODUCT):
            return warehouse.read(table)
        id_exprs = (
            f"id AS {column}"
            for column in (table.surrogate, table.key[1], "list_price")
        )
        return spark.range(500).selectExpr(
            "sign(id + 1)::bigint AS branch_key", *id_exprs
        )

    sales_df = hot.selectExpr(
        "'west' branch_code", "id sale_id", "key customer_id", "day sale_date"
    )
    lines_df = hot.selectExpr(
        "sign(id + 1)::bigint branch_key", "id sale_id", "key product_id"
    )
    facts_df = resolve_dimension_keys(
        SimpleNamespace(read=read), sales_df, lines_df
    ).select("sale_id")
    assert len(facts_df.collect()) == NUM_ROWS
    skew_join_keys = re.findall(
        r"Join\(skew=true\).*\nLeft keys .* \[?(\w+)#\d+L\]", get_query_plan(facts_df)
    )
    assert {"product_id", "customer_id"} <= set(skew_join_keys)


@pytest.mark.parametrize(
    ("max_ranges", "max_blocks"), [(32, 4096), (3, 4096), (1, 4), (32, 1)]
)
def test_key_range_filter_always_covers_all_batch_keys(
    spark, monkeypatch, max_ranges, max_blocks
):
    monkeypatch.setattr(ranges, "MAX_RANGES", max_ranges)
    monkeypatch.setattr(ranges, "MAX_BLOCKS", max_blocks)
    schema = "branch string, id bigint"
    keys = [("a", 7), ("a", 90_000), ("a", 91_000), ("c", 5), ("c", 6)]
    batch_df = make_df(spark, schema, [*keys, (None, 1), ("a", None)])
    stored_df = make_df(spark, schema, [*keys, ("a", 40_000), ("b", 7), ("c", 7)])
    matched = values(
        stored_df.filter(ranges.build_key_range_filter(batch_df, ["branch", "id"]))
    )
    assert matched == keys if max_blocks > 4 else set(matched) >= set(keys)


def test_order_totals_prune_unused_columns(spark, sample_dir):
    revenue_df = sale_orders(DataFolder(spark, sample_dir)).agg(F.sum("line_amount"))
    scan = re.search(
        rf"{BRANCH_SALE_ITEM.name}.*?ReadSchema: (\S+)",
        get_query_plan(revenue_df),
        re.DOTALL,
    )
    columns = set(re.findall(r"(\w+):", scan[1]))
    assert columns == {"branch_code", "sale_id", "product_id", "line_amount"}
