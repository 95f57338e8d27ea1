"""Tests for refreshing the weekly mart from the shop fixture."""

import pytest

from tests.shop import ALL_WEEKS, period
from tests.tables import values
from tillhouse.errors import PartialWeekOverwriteError
from tillhouse.model.branch import SALE, SALE_ITEM
from tillhouse.model.warehouse import DIM_WEEK, FACT, FACT_WEEK_SALES, WEEK_MEASURES
from tillhouse.quality.reconcile import stale_weeks
from tillhouse.warehouse import mart
from tillhouse.warehouse.load import Match, incremental_load


def collect_revenues(warehouse):
    return values(mart.read_mart(warehouse), "branch_code", "iso_week", "revenue_total")


def test_measures_aggregate_by_iso_week_and_round_half_up(warehouse):
    mart.refresh_mart(warehouse, ALL_WEEKS)
    columns = ("branch_code", "iso_year", "iso_week", *WEEK_MEASURES)
    assert values(mart.read_mart(warehouse), *columns) == [
        ("east", 2025, 1, "12.00", "3.000", 1, 1, "12.00", "3.000"),
        ("west", 2024, 52, "20.00", "2.000", 1, 1, "20.00", "2.000"),
        ("west", 2025, 1, "26.01", "3.500", 2, 2, "13.01", "1.750"),
        ("west", 2025, 2, "3.03", "3.000", 1, 1, "3.03", "3.000"),
    ]


def test_partial_week_overwrite_is_rejected_unless_expanded(warehouse):
    from_wednesday = period("2025-01-01", "2025-01-05")
    mart.refresh_mart(warehouse, from_wednesday)
    day_without_sales = period("2025-01-02", "2025-01-02")
    for date_range in (from_wednesday, day_without_sales):
        with pytest.raises(PartialWeekOverwriteError, match="week of 2024-12-30"):
            mart.refresh_mart(warehouse, date_range)
    assert collect_revenues(warehouse) == [("east", 1, "12.00"), ("west", 1, "15.00")]
    assert values(warehouse.read(DIM_WEEK)) == [
        (1, 2025, 1, "2024-12-30", "2025-01-05")
    ]

    for _ in range(2):
        mart.refresh_mart(warehouse, from_wednesday, mart.Edges.EXPAND)
        assert collect_revenues(warehouse) == [
            ("east", 1, "12.00"),
            ("west", 1, "26.01"),
        ]


@pytest.mark.parametrize("bounds", [("2025-01-03", "2025-01-02"), (None, "2025-01-02")])
def test_invalid_period_is_noop(warehouse, bounds):
    for policy in mart.Edges:
        mart.refresh_mart(warehouse, period(*bounds), policy)
    mart.evict_weeks(warehouse, period(*bounds))
    with warehouse.change() as txn:
        assert mart.add_weeks(txn, period(*bounds)) == 0
    assert warehouse.snapshot().version == 1


def test_eviction_skips_partial_weeks_and_refresh_removes_weeks_without_facts(
    warehouse,
):
    mart.refresh_mart(warehouse, ALL_WEEKS)
    mart.evict_weeks(warehouse, period("2024-12-24", "2025-01-11"))
    assert collect_revenues(warehouse) == [("west", 2, "3.03"), ("west", 52, "20.00")]

    with warehouse.change() as txn:
        txn.clear(FACT)
    mart.refresh_mart(warehouse, period("2025-01-07", "2025-01-07"), mart.Edges.EXPAND)
    assert collect_revenues(warehouse) == [("west", 52, "20.00")]
    assert values(warehouse.read(DIM_WEEK), "iso_week") == [(2,), (52,)]


def test_nightly_refresh_includes_facts_loaded_since_last_refresh(shop, warehouse):
    mart.refresh_mart_incrementally(warehouse)
    before = warehouse.snapshot()
    shop.put("west", SALE_ITEM, (6, 1, 1, "1", "10.00", "10.00"))
    incremental_load(shop, warehouse, Match.LINE)

    assert mart.nightly_refresh(shop, warehouse).new_facts == 0
    mart_df = mart.read_mart_with_new_fact_counts(warehouse.snapshot(), since=before)
    assert values(
        mart_df, "iso_week", "revenue_total", "orders_count", "new_facts"
    ) == [
        (1, "12.00", 1, 0),
        (1, "26.01", 2, 0),
        (2, "3.03", 1, 0),
        (52, "30.00", 1, 1),
    ]
    unchanged_df = warehouse.read(FACT_WEEK_SALES).intersect(
        before.read(FACT_WEEK_SALES)
    )
    assert unchanged_df.count() == 3


def test_incremental_refresh_preserves_other_branches_in_same_week(shop, warehouse):
    mart.refresh_mart_incrementally(warehouse)
    before_df = warehouse.read(FACT_WEEK_SALES)
    shop.put("east", SALE_ITEM, (3, 1, 1, "1", "4.00", "4.00"))
    mart.nightly_refresh(shop, warehouse)
    assert values(
        warehouse.read(FACT_WEEK_SALES).subtract(before_df), "revenue_total"
    ) == [("16.00",)]
    assert warehouse.read(FACT_WEEK_SALES).count() == before_df.count()


def test_stale_weeks_reports_outdated_and_missing_weeks(shop, store):
    mart.build_mart(store, shop)
    shop.put("west", SALE, (6, 1, "2025-02-03", "1.00"))
    shop.put(
        "west",
        SALE_ITEM,
        (6, 1, 1, "1", "5.00", "5.00"),
        (7, 6, 1, "1", "1.00", "1.00"),
    )
    columns = ("week_start_date", "status", "stored_revenue", "current_revenue")
    assert values(stale_weeks(shop, store), *columns) == [
        ("2024-12-23", "stale", "20.00", "25.00"),
        ("2025-02-03", "missing", None, "1.00"),
    ]
