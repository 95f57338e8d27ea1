"""Tests for restoring the shop fixture by ID and by name, and for full recovery."""

import pytest

from tests.shop import ALL_WEEKS, AUDIT_VALUES, FIRST_WEEK, period
from tests.tables import make_df, values
from tillhouse.errors import RestoreRejectedError
from tillhouse.model.branch import (
    BRANCH_SALE_ITEM,
    CUSTOMER,
    LOCAL_TABLES,
    PRODUCT,
    SALE,
    SALE_ITEM,
    business_columns,
)
from tillhouse.model.warehouse import RESTORE_LOG
from tillhouse.operators.groups import union_all
from tillhouse.plans.sales import sale_facts
from tillhouse.restore.by_name import merge_branch, preview_merge
from tillhouse.restore.clearing import delete_sales
from tillhouse.restore.recovery import recover_chain, iter_recovery_steps
from tillhouse.sources.branches import BranchFolders, BranchStore, SingleBranchSource
from tillhouse.storage.layers import copy_tables
from tillhouse.streaming.facts import load_deliveries
from tillhouse.warehouse.load import Match, incremental_load

REJECTION_CASES = [
    ("west", "2025-01-05", "2025-01-01", "invalid_range"),
    ("north", None, "2025-01-01", "invalid_range"),
    ("West", "2025-01-01", "2025-01-05", "unknown_branch"),
    (None, "2025-01-01", "2025-01-05", "unknown_branch"),
    ("west", "2025-01-02", "2025-01-02", "no_facts"),
    ("west", "2025-01-01", "2025-01-05", "target_not_empty"),
]


@pytest.fixture
def target(spark, tmp_path):
    return BranchStore(spark, str(tmp_path / "target"))


def populate_tables(target, rows_by_table):
    with target.change() as txn:
        for table, rows in rows_by_table.items():
            txn.append(
                table,
                make_df(target.spark, table, [(*row, *AUDIT_VALUES) for row in rows]),
            )


def read_business_rows(target, table):
    return values(target.read(table), *business_columns(table))


def test_merge_deduplicates_by_name_and_rerun_duplicates_only_sales(warehouse, target):
    first_merge = merge_branch(warehouse, target, "west", ALL_WEEKS)
    assert [first_merge.inserted[table] for table in LOCAL_TABLES] == [2, 3, 2, 3, 4, 5]
    customers_df = first_merge.outcomes.filter("entity = 'customer'")
    assert values(customers_df, "old_id", "new_id", "outcome") == [
        (1, 1, "inserted"),
        (2, 2, "inserted"),
        (3, 1, "existing"),
    ]
    second_merge = merge_branch(warehouse, target, "west", ALL_WEEKS)
    assert [second_merge.inserted[table] for table in LOCAL_TABLES] == [
        0,
        0,
        0,
        0,
        4,
        5,
    ]
    assert read_business_rows(target, SALE)[-1] == (8, 1, "2025-01-06", "3.03")
    assert read_business_rows(target, SALE_ITEM)[-1] == (
        10,
        8,
        2,
        "3.000",
        "1.01",
        "3.03",
    )


def test_merge_matches_on_name_and_price_and_links_existing_products(
    warehouse, target, store
):
    products = [(9, "Unsold", "5.00"), (8, "Unsold", "5.00"), (7, "Blue Lamp", "10.01")]
    populate_tables(target, {PRODUCT: products})
    outcomes_df = preview_merge(
        warehouse, target, "west", period("2024-12-29", "2024-12-29"), store
    )
    assert values(outcomes_df.filter("entity IN ('product', 'link')")) == [
        ("link", 1, 1, 10, 1, "inserted"),
        ("link", 1, 2, 10, 2, "inserted"),
        ("link", 2, 1, None, None, "skipped"),
        ("link", 3, 3, 8, 3, "inserted"),
        ("product", 1, None, 10, None, "inserted"),
    ]
    assert target.snapshot().version == 1


@pytest.mark.parametrize(("ignore_spaces", "new_id"), [(False, 7), (True, 5)])
def test_merge_optionally_ignores_name_whitespace(
    warehouse, target, store, ignore_spaces, new_id
):
    populate_tables(target, {CUSTOMER: [(5, " Pat\tO'Neil")]})
    outcomes_df = preview_merge(
        warehouse, target, "west", FIRST_WEEK, store, ignore_spaces
    )
    assert values(
        outcomes_df.filter("entity = 'customer' AND old_id = 2"), "new_id"
    ) == [(new_id,)]


def test_interrupted_recovery_resumes_from_original_snapshot(
    spark, shop, warehouse, tmp_path
):
    expected = values(sale_facts(shop))
    targets = BranchFolders(spark, str(tmp_path / "branches"))
    for written_tables in iter_recovery_steps(warehouse, targets):
        if SALE in written_tables:
            break
    assert (
        targets.read(BRANCH_SALE_ITEM).isEmpty()
        and warehouse.read(RESTORE_LOG).isEmpty()
    )

    shop.put("west", SALE_ITEM, (6, 1, 2, "1", "1.01", "1.01"))
    incremental_load(shop, warehouse, Match.LINE)
    recover_chain(warehouse, targets)
    recover_chain(warehouse, targets)

    assert values(sale_facts(targets)) == expected
    assert values(warehouse.read(RESTORE_LOG).drop("run_at")) == [
        (1, "west", "2024-12-29", "2025-01-06", 3, 2, 3, 4, 5),
        (2, "east", "2025-01-01", "2025-01-01", 1, 1, 1, 1, 2),
    ]


def test_recovery_rejects_targets_with_preexisting_data(spark, warehouse, tmp_path):
    targets = BranchFolders(spark, str(tmp_path / "branches"))
    populate_tables(targets.store("east"), {PRODUCT: [(1, "Other", "1.00")]})
    with pytest.raises(RestoreRejectedError, match="east already holds rows"):
        recover_chain(warehouse, targets)


def test_delete_sales_cascades_to_line_items_and_is_idempotent(shop, target):
    shop.put("west", SALE_ITEM, (9, 99, 1, "1", "1.00", "1.00"))
    copy_tables(SingleBranchSource(shop, "west"), target, [SALE, SALE_ITEM])
    assert delete_sales(target, FIRST_WEEK) == {SALE_ITEM: 3, SALE: 2}
    assert delete_sales(target, FIRST_WEEK) == {SALE_ITEM: 0, SALE: 0}
    assert delete_sales(target, period(None, "2030-01-01")) == {SALE_ITEM: 0, SALE: 0}
    assert values(target.read(SALE_ITEM), "sale_item_id") == [(1,), (5,), (9,)]
