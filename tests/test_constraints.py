"""Test detection of constraint violations."""

import pytest

from tests.shop import AUDIT_VALUES
from tests.tables import make_df, values
from tillhouse.errors import ConstraintViolation
from tillhouse.model.branch import (
    CATEGORY,
    CHAIN_TABLES,
    CUSTOMER,
    PRODUCT,
    SALE,
    SALE_ITEM,
)
from tillhouse.model.warehouse import DIM_WEEK, STAR_TABLES
from tillhouse.operators.constraints import require_valid, violations
from tillhouse.quality.checks import audit
from tillhouse.quality.queries import audit_branches, check_foreign_keys


def test_valid_tables_have_no_violations(shop, warehouse):
    assert values(audit(shop, CHAIN_TABLES)) == []
    assert values(audit(warehouse, STAR_TABLES)) == []


def test_detects_every_violation_type(shop):
    shop.put("west", CUSTOMER, (8, None), (9, None))
    shop.put("west", PRODUCT, (9, "Refund", "-0.01"))
    shop.put("west", CATEGORY, (9, "Books"))
    shop.put("west", SALE_ITEM, (9, 1, 1, "0", "1.00", "1.00"))
    # Customer 2 exists only in the west branch.
    shop.put("east", SALE, (9, 2, "2025-01-01", "1.00"))
    assert values(audit(shop, CHAIN_TABLES)) == [
        (
            "branch_category",
            "unique",
            "branch_code, category_name",
            1,
            '["west","Books"]',
        ),
        ("branch_customer", "not_null", "customer_name", 2, "west, 8"),
        ("branch_product", "domain", "list_price", 1, "west, 9"),
        ("branch_sale", "foreign_key", "branch_code, customer_id", 1, "east, 2"),
        ("branch_sale_item", "domain", "quantity", 1, "west, 9"),
    ]


def test_row_is_reported_once_per_violated_constraint(shop):
    shop.put("west", SALE_ITEM, (9, 1, 1, "0", "-1.00", "-1.00"))
    assert values(audit(shop, CHAIN_TABLES), "columns", "violations", "example") == [
        (column, 1, "west, 9") for column in ("line_amount", "quantity", "unit_price")
    ]


def test_validates_new_rows_against_existing_and_ignores_preexisting_violations(spark):
    def make_sales(*id_pairs):
        return make_df(
            spark,
            SALE,
            [(*pair, "2025-01-01", "1", *AUDIT_VALUES) for pair in id_pairs],
        )

    customers_df = make_df(spark, CUSTOMER, [(1, "A", *AUDIT_VALUES)] * 2)
    existing = {CUSTOMER: customers_df, SALE: make_sales((1, 1), (2, 7), (2, 7))}
    incoming = {SALE: make_sales((1, 1), (3, 1), (4, 8))}
    expected = [("sale", "foreign_key", "8"), ("sale", "unique", "1")]
    assert (
        values(
            violations(incoming, existing.get), "table_name", "constraint", "example"
        )
        == expected
    )

    for customer_id, key_conflicts in ((5, []), (1, [("customer", "unique", "1")])):
        incoming[CUSTOMER] = make_df(
            spark, CUSTOMER, [(customer_id, "B", *AUDIT_VALUES)]
        )
        actual = values(
            violations(incoming, existing.get), "table_name", "constraint", "example"
        )
        assert actual == key_conflicts + expected


def test_error_message_identifies_violated_constraint(spark):
    weeks_df = make_df(spark, DIM_WEEK, [(1, 2025, 54, "2025-12-29", "2026-01-04")])
    with pytest.raises(
        ConstraintViolation, match=r"dim_week breaks domain\(iso_week\) 1 time"
    ):
        require_valid({DIM_WEEK: weeks_df}, lambda table: None)


def test_branch_audit_matches_orphaned_foreign_key_counts(spark, awkward_dir):
    orphan_counts_df = (
        check_foreign_keys(spark, awkward_dir)
        .groupBy("child_table", "column_name")
        .count()
    )
    expected = [
        (table, f"branch_code, {column}", n)
        for table, column, n in values(orphan_counts_df)
    ]
    actual_df = audit_branches(spark, awkward_dir)
    assert values(actual_df, "table_name", "columns", "violations") == expected
