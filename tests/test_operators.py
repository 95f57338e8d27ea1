"""Tests comparing distributed operators with plain Python and built-in window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, lit, row_number

from tests.tables import make_df, values
from tillhouse.operators import groups, joins, ordering
from tillhouse.operators.components import connected_components


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about two thirds of its rows in one group and some null scores."""
    rng = random.Random(1)
    rows = [
        (rng.choice([5, 5, n % 20]), n, rng.choice([None, 1, 2, 7])) for n in range(300)
    ]
    return make_df(spark, "team bigint, id bigint, score bigint", rows)


@pytest.mark.parametrize("partitions", [1, 17])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    many_slices, skewed, partitions
):
    df = skewed.repartition(partitions)
    numbered_df = ordering.with_row_numbers(
        df, [desc("team"), "id"], "number", after=2**40
    )
    expected = sorted(values(skewed, "team", "id"), key=lambda row: (-row[0], row[1]))
    assert values(numbered_df, "number", "team", "id") == [
        (number, *row) for number, row in enumerate(expected, start=2**40 + 1)
    ]


def test_range_partitioned_windows_match_builtin_windows(many_slices, skewed):
    sorted_df = ordering.range_partition_and_sort(skewed, ["team", "id"])
    assert (
        sorted_df.filter("team = 5").select(ordering.PARTITION_COL).distinct().count()
        > 3
    )

    result_df = ordering.with_running_sums(
        sorted_df, ["team"], place=lit(1), so_far=col("id")
    )
    result_df = ordering.with_lag(result_df, ["team"], "score", "before")
    result_df = ordering.with_lead(result_df, ["team"], "score", "after")

    window = Window.partitionBy("team").orderBy("id")
    window_exprs = (row_number(), F.sum("id"), lag("score"), lead("score"))
    expected_df = skewed.select("id", *(expr.over(window) for expr in window_exprs))
    assert values(result_df, "id", "place", "so_far", "before", "after") == values(
        expected_df
    )


def test_group_totals_match_window_aggregates(skewed):
    aggregates = [F.min("id").alias("lowest"), count("*").alias("size")]
    result_df = groups.with_group_totals(
        skewed, ["team"], *aggregates, spread_by=["id"]
    )
    window = Window.partitionBy("team")
    expected_df = skewed.select("*", F.min("id").over(window), count("*").over(window))
    assert values(result_df, *skewed.columns, "lowest", "size") == values(expected_df)


@pytest.mark.parametrize("order", [["time"], ["time", "id"]])
def test_first_and_last_per_key_sort_nulls_first_and_keep_whole_rows(spark, order):
    first = ("a", None, 9, None)
    middle = ("a", 1, 2, "x")
    last = ("a", 2, 1, None)
    null_key_row = (None, None, 3, "z")
    schema = "key string, time bigint, id bigint, label string"
    df = make_df(spark, schema, [middle, first, last, null_key_row] * 2)
    assert values(groups.first_per_key(df, ["key"], *order)) == [null_key_row, first]
    assert values(groups.last_per_key(df, ["key"], *order)) == [null_key_row, last]


def test_secondary_sort_columns_break_ties(spark):
    df = make_df(
        spark, "key string, time bigint, id bigint", [("a", 1, n) for n in (2, 3, 1)]
    )
    assert values(groups.first_per_key(df, ["key"], "time", "id")) == [("a", 1, 1)]
    assert values(groups.last_per_key(df, ["key"], "time", "id")) == [("a", 1, 3)]


def test_as_of_join_selects_effective_version_and_keeps_unmatched_rows(spark):
    changes = [(1, "2025-01-02", 5), (1, "2025-01-04", 6)]
    prices_df = make_df(spark, "id bigint, day date, price int", changes)
    expected = [
        (None, "2025-01-05", None),
        (1, None, None),
        (1, "2025-01-01", None),
        (1, "2025-01-02", 5),
        (1, "2025-01-03", 5),
        (1, "2025-01-04", 6),
        (2, "2025-01-04", None),
    ]
    sales_df = make_df(spark, "id bigint, sold date", expected)
    assert (
        values(joins.join_as_of(sales_df, prices_df, ["id"], on="sold", since="day"))
        == expected
    )


def test_connected_components_span_long_chains_and_respect_scope(spark):
    chain = random.Random(1).sample(range(-100, 100), 60)
    edges = [("x", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("x", 500, leaf) for leaf in range(501, 550)] + [("x", 900, 900)]
    edges += [("y", chain[0], 500), ("y", 500, chain[0])]

    result_df = connected_components(
        make_df(spark, "scope string, a bigint, b bigint", edges), ["scope"]
    )
    members = {}
    for scope, node, component in values(result_df):
        members.setdefault((scope, component), []).append(node)
    assert all(component in nodes for (_, component), nodes in members.items())
    assert sorted(members.values()) == sorted(
        [sorted(chain), [*range(500, 550)], [chain[0], 500]]
    )
