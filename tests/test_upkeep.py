"""Tests for jobs that modify tables in place: watermarks, dimension changes, orders and purges."""

import pytest
from pyspark.sql.functions import col, lit

from tests.shop import make_feed_row
from tests.tables import make_df, values
from tillhouse.changes import corrections, marks, members
from tillhouse.errors import ReferentialIntegrityError
from tillhouse.model.branch import (
    BRANCH_CATEGORY,
    BRANCH_CUSTOMER,
    BRANCH_PRODUCT,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
)
from tillhouse.model.incoming import PRODUCT_DELTA, SALE_FEED
from tillhouse.model.warehouse import DIM_PRODUCT, FACT, STAR_TABLES
from tillhouse.operators.groups import union_all
from tillhouse.orders.prepare import correct_totals, prepare_orders
from tillhouse.plans.star import denormalize_facts, denormalize_links
from tillhouse.quality.checks import audit
from tillhouse.quality.feed import FEED_QUARANTINE, read_validation_results, gate_feed
from tillhouse.warehouse.closing import retire_branch
from tillhouse.warehouse.purge import retire_from_catalogue


def test_watermarks_advance_only_for_branches_with_changes(spark, store):
    def make_feed_df(*changes):
        rows = [
            make_feed_row(feed_id, branch_code=code, modifieddate=ts)
            for feed_id, code, ts in changes
        ]
        return make_df(spark, SALE_FEED, rows)

    loaded_df = make_feed_df((1, "west", "2025-01-02"), (2, "east", "2025-01-05"))
    marks.advance_watermarks(store, {SALE_FEED: loaded_df})
    incoming_df = make_feed_df(
        (3, "west", "2025-01-02"),
        (4, "west", "2025-01-03"),
        (5, "east", "2025-01-03"),
        (6, "east", None),
        (7, "north", None),
    )
    changed_df = marks.filter_after_watermark(store, SALE_FEED, incoming_df)
    marks.advance_watermarks(store, {SALE_FEED: changed_df})

    assert values(changed_df, "feed_id") == [(4,), (7,)]
    assert values(store.read(marks.CHANGE_WATERMARK), "branch_code", "mark") == [
        ("east", "2025-01-05 00:00:00"),
        ("west", "2025-01-03 00:00:00"),
    ]


def test_upsert_preserves_surrogate_keys_and_is_idempotent(spark, warehouse):
    versions = [
        (1, "west", 1, "Blue Lamp", "11.00", None, "2025-03-02"),
        (2, "west", 1, "Blue Lamp", "99.00", None, "2025-03-01"),
        (3, "west", 2, "Red Pen", "1.01", None, None),
        (4, "west", 3, "Unsold", "-1.00", None, "2025-03-01"),
        (5, "north", 1, "Sledge", "7.00", None, None),
    ]
    deltas_df = make_df(
        spark, PRODUCT_DELTA, [(*version, "2025-03-03") for version in versions]
    )
    before = warehouse.snapshot()
    assert members.upsert_members(warehouse, DIM_PRODUCT, deltas_df) == 2
    assert members.upsert_members(warehouse, DIM_PRODUCT, deltas_df) == 0

    assert warehouse.snapshot().version == before.version + 1
    actions_df = members.classify_member_changes(DIM_PRODUCT, before, warehouse)
    assert values(actions_df, "product_name", "list_price", "action") == [
        ("Blue Lamp", "11.00", "updated"),
        ("Green Ball", "4.00", "unchanged"),
        ("Red Pen", "1.01", "unchanged"),
        ("Sledge", "7.00", "inserted"),
        ("Unsold", "5.00", "unchanged"),
    ]


def test_feed_validation_quarantines_full_rows_and_is_idempotent(spark, shop, store):
    rows = [
        make_feed_row(1, quantity="0"),
        make_feed_row(2),
        make_feed_row(2),
        make_feed_row(3, quantity="5"),
    ]
    feed_df = make_df(spark, SALE_FEED, rows)
    for _ in range(2):
        gate_feed(store, feed_df, shop.read(BRANCH_CUSTOMER), shop.read(BRANCH_PRODUCT))

    assert store.snapshot().version == 1
    results = values(read_validation_results(store), "feed_id", "status", "copies")
    assert results == [(1, "bad_value", 1), (2, "accepted", 2), (3, "duplicate", 1)]
    quarantined_rows = values(store.read(FEED_QUARANTINE), *SALE_FEED.columns)
    assert quarantined_rows == values(feed_df.filter("feed_id <> 2"))


def test_corrected_totals_are_stored(shop, store):
    assert values(correct_totals(shop, store).filter("changed"), "sale_id") == [(3,)]
    assert values(store.read(BRANCH_SALE).filter("sale_id = 3"), "total_amount") == [
        ("15.00",)
    ]


def test_prepared_orders_have_unique_rowguids_and_same_timestamp(shop, store):
    prepare_orders(shop, store)
    stored_df = union_all(map(store.read, (BRANCH_SALE, BRANCH_SALE_ITEM)))
    rowguids, timestamps = zip(*values(stored_df, "rowguid", "modifieddate"))
    assert len(set(rowguids)) == len(rowguids) == 6 + 6
    assert len(set(timestamps)) == 1


def test_retirement_cascades_to_bridge_rows_and_keeps_products_with_facts(
    shop, warehouse
):
    before = warehouse.snapshot()
    products_df = shop.read(BRANCH_PRODUCT).filter(
        "branch_code = 'west' AND product_id IN (1, 3)"
    )
    categories_df = shop.read(BRANCH_CATEGORY).filter("category_name = 'Books'")

    assert values(retire_from_catalogue(warehouse, products_df, categories_df)) == [
        ("west", 1, 3)
    ]
    links = values(denormalize_links(warehouse), "product_name", "category_name")
    assert links == [("Blue Lamp", "Home Goods"), ("Green Ball", "Toys")]
    assert warehouse.snapshot().listing(FACT) == before.listing(FACT)
    assert values(audit(warehouse, STAR_TABLES)) == []


def test_branch_is_archived_once_and_deleted_only_when_unreferenced(warehouse, store):
    before = warehouse.snapshot()
    cross_branch_df = (
        before.read(FACT).filter("branch_key = 2").withColumn("branch_key", lit(1))
    )
    with warehouse.change() as txn:
        txn.append(FACT, cross_branch_df.drop("fact_key"))
    with pytest.raises(ReferentialIntegrityError):
        retire_branch(warehouse, store, "east")
    assert warehouse.snapshot().version == txn.version

    with warehouse.change() as txn:
        txn.replace(FACT, before.read(FACT))
    assert not any(retire_branch(warehouse, store, "east").values())
    for table_store, code in ((warehouse, "west"), (store, "east")):
        expected_df = denormalize_facts(before).filter(col("branch_code") == code)
        assert values(denormalize_facts(table_store)) == values(expected_df)
        assert values(audit(table_store, STAR_TABLES)) == []
    assert (
        retire_branch(warehouse, store, "east")
        == retire_branch(warehouse, store, "West")
        == {}
    )
    assert (warehouse.snapshot().version, store.snapshot().version) == (
        txn.version + 1,
        1,
    )


def test_post_corrections_is_idempotent_and_leaves_facts_unchanged(spark, warehouse):
    line_key = {"sale_id": 1, "sale_item_id": 1}
    redated_row = make_feed_row(1, **line_key)
    repriced_row = make_feed_row(3, **line_key, line_amount="7.00")
    all_rows = [redated_row, make_feed_row(2, **line_key), repriced_row]
    fact_listing = warehouse.snapshot().listing(FACT)
    for rows, expected_count in (([redated_row], 2), (all_rows, 2), (all_rows, 0)):
        assert (
            corrections.post_corrections(warehouse, make_df(spark, SALE_FEED, rows))
            == expected_count
        )

    snapshot = warehouse.snapshot()
    assert snapshot.listing(FACT) == fact_listing and snapshot.version == 3
    assert values(
        snapshot.read(corrections.LEDGER), "feed_id", "sale_date", "line_amount"
    ) == [
        (1, "2024-12-29", "-20.00"),
        (1, "2025-01-07", "10.00"),
        (3, "2025-01-07", "-10.00"),
        (3, "2025-01-07", "7.00"),
    ]
    assert values(
        snapshot.read(corrections.RESTATED_WEEKS).filter("branch_key = 1")
    ) == [
        (1, "2024-12-23", "20.00", 1, "-20.00", "0.00", "0.000", 0, 0),
        (1, "2024-12-30", "26.01", 0, "0.00", "26.01", "3.500", 2, 2),
        (1, "2025-01-06", "3.03", 3, "7.00", "10.03", "4.000", 2, 2),
    ]
