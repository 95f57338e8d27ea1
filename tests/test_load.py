"""Test full, incremental and per-branch warehouse loads using the shop fixture."""

import pytest

from tests.tables import values
from tillhouse.errors import ConstraintViolation, WarehouseNotEmptyError
from tillhouse.model.branch import CUSTOMER, PRODUCT, PRODUCT_CATEGORY, SALE, SALE_ITEM
from tillhouse.model.warehouse import DIM_BRANCH, DIM_DATE, FACT, STAR_TABLES
from tillhouse.plans.sales import sale_orders
from tillhouse.plans.star import (
    FACT_COLUMNS,
    denormalize_facts,
    aggregate_facts_to_orders,
)
from tillhouse.reports.timeline import calendar_rollup
from tillhouse.warehouse.load import (
    LoadCounts,
    Match,
    full_load,
    incremental_load,
    load_by_branch,
    find_missing_facts,
)

ZERO_COUNTS = LoadCounts(0, 0, 0, 0, 0, 0, 0)


def test_full_load_populates_all_tables_and_scopes_ids_by_branch(warehouse):
    snapshot = warehouse.snapshot()
    assert snapshot.version == 1
    assert [snapshot.row_count(table) for table in STAR_TABLES] == [2, 9, 5, 4, 5, 5, 7]
    assert values(snapshot.read(DIM_BRANCH)) == [(1, "west"), (2, "east")]
    first_lines_df = denormalize_facts(snapshot).filter("sale_item_id = 1")
    assert values(
        first_lines_df, "branch_code", "full_date", "customer_name", "product_name"
    ) == [
        ("east", "2025-01-01", "Борис Петров", "Green Ball"),
        ("west", "2024-12-29", "Анна Иванова", "Blue Lamp"),
    ]


def test_warehouse_and_branch_sources_produce_identical_reports(shop, warehouse):
    warehouse_orders_df = aggregate_facts_to_orders(warehouse)
    branch_orders_df = sale_orders(shop)
    assert values(calendar_rollup(warehouse_orders_df)) == values(
        calendar_rollup(branch_orders_df)
    )


def test_full_load_rejects_non_empty_warehouse(shop, warehouse):
    with pytest.raises(WarehouseNotEmptyError):
        full_load(shop, warehouse)
    assert warehouse.snapshot().version == 1


def test_incremental_load_is_append_only(shop, warehouse):
    before = warehouse.snapshot()
    shop.put("north", CUSTOMER, (1, "New Branch"))
    shop.put("west", CUSTOMER, (1, "Renamed"))
    shop.put("west", PRODUCT, (1, "Blue Lamp", "12.00"))
    shop.put("west", PRODUCT_CATEGORY, (2, 2), (2, 99))
    shop.put("west", SALE, (6, 1, "2024-12-27", "24.00"), (7, 99, "2025-01-01", "1.00"))
    same_product_lines = [
        (6, 6, 1, "1", "12.00", "12.00"),
        (7, 6, 1, "1", "12.00", "12.00"),
    ]
    orphan_lines = [
        (8, 7, 1, "1", "1", "1"),
        (9, 99, 1, "1", "1", "1"),
        (10, 6, 99, "1", "1", "1"),
    ]
    shop.put("west", SALE_ITEM, *same_product_lines, *orphan_lines)

    assert incremental_load(shop, warehouse) == LoadCounts(1, 2, 1, 0, 0, 1, 2)
    assert incremental_load(shop, warehouse) == ZERO_COUNTS

    after = warehouse.snapshot()
    assert after.version == before.version + 1
    for table in STAR_TABLES:
        assert set(values(before.read(table))) <= set(values(after.read(table)))
    assert values(after.read_after(DIM_BRANCH, 2)) == [(3, "north")]
    new_dates = values(after.read_after(DIM_DATE, 9), "date_key", "full_date")
    assert new_dates == [(10, "2024-12-27"), (11, "2024-12-28")]
    new_facts_df = denormalize_facts(
        after, after.read_after(FACT, before.last_key(FACT))
    )
    expected_row = ("Анна Иванова", "10.00", "12.00")
    assert (
        values(new_facts_df, "customer_name", "list_price", "unit_price")
        == [expected_row] * 2
    )


def test_late_arriving_line_for_same_product_is_skipped_unless_matched_by_line(
    shop, warehouse
):
    shop.put("west", SALE_ITEM, (6, 2, 1, "1", "10.00", "10.00"))
    assert incremental_load(shop, warehouse, Match.SALE_PRODUCT) == ZERO_COUNTS
    assert values(find_missing_facts(shop, warehouse), "sale_item_id") == [(6,)]
    assert incremental_load(shop, warehouse, Match.LINE).new_facts == 1
    assert values(find_missing_facts(shop, warehouse)) == []


def test_constraint_violations_leave_all_tables_unchanged(shop, warehouse):
    shop.put("west", CUSTOMER, (5, "Sound"))
    shop.put("west", PRODUCT, (4, "Refund", "-1.00"))
    # Changing the product makes the default match strategy treat this existing line as new.
    shop.put("west", SALE_ITEM, (4, 3, 2, "1.5", "10.00", "15.00"))
    with pytest.raises(ConstraintViolation) as exc_info:
        incremental_load(shop, warehouse)
    actual = [
        (violation.table_name, violation.constraint)
        for violation in exc_info.value.violations
    ]
    assert actual == [("dim_product", "domain"), ("fact_sale_item", "unique")]
    assert warehouse.snapshot().version == 1


def test_interrupted_load_by_branch_resumes_on_rerun(shop, store, warehouse):
    assert next(load_by_branch(shop, store)) == ("east", 2)
    assert denormalize_facts(store).count() == 2
    assert list(load_by_branch(shop, store)) == [("east", 0), ("west", 5)]
    resumed = store.snapshot()
    expected = warehouse.snapshot()
    assert all(
        resumed.row_count(table) == expected.row_count(table) for table in STAR_TABLES
    )
    assert values(denormalize_facts(resumed), *FACT_COLUMNS) == values(
        denormalize_facts(expected), *FACT_COLUMNS
    )
