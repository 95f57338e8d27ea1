"""Streaming tests that restart each query between batches and then replay the last batch."""

from pathlib import Path

import pytest

from tests.shop import AUDIT_VALUES, make_feed_row
from tests.tables import write_input_file, make_df, values
from tillhouse.model.branch import (
    BRANCH_PRODUCT,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
    CUSTOMER,
)
from tillhouse.model.incoming import PRODUCT_DELTA, SALE_FEED
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_DATE, DIM_WEEK, STAR_TABLES
from tillhouse.quality.checks import audit
from tillhouse.quality.feed import FEED_QUARANTINE
from tillhouse.sources.parquet import DataFolder
from tillhouse.streaming import facts, health, pairing, products, runner, totals
from tillhouse.warehouse.load import load_dimensions
from tillhouse.warehouse.mart import refresh_mart_incrementally, read_mart


@pytest.fixture
def run(spark, tmp_path):
    """Run a stream once per input batch (a mapping of table to rows), then replay the last batch.

    The replay simulates a failure between writing a batch and committing the checkpoint.
    """
    input_dir = tmp_path / "inbox"

    def run_stream(start_query, store, *batches):
        def process_available():
            query = start_query(
                *map(DataFolder(spark, str(input_dir)).read_stream, batches[0]), store
            )
            query.awaitTermination()
            return query.recentProgress[0]["batchId"]

        for batch in batches:
            for table, rows in batch.items():
                write_input_file(input_dir, table, rows)
            last_batch_id = process_available()
        (commits_dir,) = Path(store.folder.location).glob("_progress/*/commits")
        for commit_file in commits_dir.glob(f"*{last_batch_id}*"):
            commit_file.unlink()
        assert process_available() == last_batch_id == len(batches) - 1

    return run_stream


def test_fact_stream_deduplicates_lines_and_recomputes_weeks_for_late_data(
    run, warehouse
):
    first_batch = [
        make_feed_row(1, customer_id=99),
        make_feed_row(2),
        make_feed_row(2),
        make_feed_row(3, line_amount="77.00"),
        make_feed_row(4, sale_id=1, sale_item_id=1, line_amount="88.00"),
    ]
    second_batch = [
        make_feed_row(1, customer_id=99),
        make_feed_row(5, line_amount="99.00"),
        make_feed_row(
            6, sale_id=1, sale_item_id=11, sale_date="2024-12-24", customer_id=2
        ),
        make_feed_row(7, branch_code="WEST"),
        make_feed_row(8, sale_date=None),
    ]
    run(
        facts.stream_facts,
        warehouse,
        {SALE_FEED: first_batch},
        {SALE_FEED: second_batch},
    )

    west_df = read_mart(warehouse).filter("branch_code = 'west'")
    assert values(
        west_df, "iso_week", "revenue_total", "orders_count", "customers_count"
    ) == [
        (1, "26.01", 2, 2),
        (2, "13.03", 2, 2),
        (52, "30.00", 1, 2),
    ]
    assert values(warehouse.read(FEED_QUARANTINE), "feed_id", "status") == [
        (1, "unknown_customer"),
        (7, "unknown_branch"),
        (8, "missing_value"),
    ]
    assert warehouse.snapshot().row_count(DIM_DATE) == 9 + 2
    assert values(audit(warehouse, STAR_TABLES)) == []


def test_far_future_date_adds_one_day_and_one_week(spark, warehouse):
    facts.load_deliveries(
        warehouse, make_df(spark, SALE_FEED, [make_feed_row(1, sale_date="9999-12-31")])
    )
    refresh_mart_incrementally(warehouse)
    assert [
        warehouse.snapshot().row_count(table) for table in (DIM_DATE, DIM_WEEK)
    ] == [10, 4]


def test_pairing_buffers_unmatched_lines_across_restarts_and_deduplicates(run, store):
    def make_batch(sale_ids, lines):
        return {
            BRANCH_SALE: [
                (sale_id, 7, "2025-01-01", "1", *AUDIT_VALUES, "west")
                for sale_id in sale_ids
            ],
            BRANCH_SALE_ITEM: [
                (item_id, sale_id, 1, "1", "1", "1", *AUDIT_VALUES, code)
                for code, sale_id, item_id in lines
            ],
        }

    first_batch = make_batch(
        [1, 1], [("west", 1, 10), ("west", 2, 20), ("east", 1, 30)] * 2
    )
    second_batch = make_batch(
        [1, 2, 2, 3], [("west", 1, 11), ("west", 2, 20), ("west", 4, 40)]
    )
    run(pairing.stream_pairs, store, first_batch, second_batch)

    paired_rows = values(
        store.read(pairing.PAIRED_LINES), "sale_item_id", "customer_id"
    )
    assert paired_rows == [(10, 7), (11, 7), (20, 7)]
    assert values(pairing.get_unmatched_lines(store), "sale_item_id") == [(30,), (40,)]


def test_running_stream_processes_backlog_in_batches_and_compacts(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_SMALL_FOLDERS", 2)
    write_input_file(
        tmp_path, BRANCH_SALE, [(1, 7, "2025-01-01", "1", *AUDIT_VALUES, "west")]
    )
    for item_id in (10, 11):
        write_input_file(
            tmp_path,
            BRANCH_SALE_ITEM,
            [(item_id, 1, 1, "1", "1", "1", *AUDIT_VALUES, "west")],
        )
    source = DataFolder(store.spark, str(tmp_path))
    sales_df, lines_df = (
        source.read_stream(table, 1) for table in (BRANCH_SALE, BRANCH_SALE_ITEM)
    )

    query = pairing.stream_pairs(sales_df, lines_df, store, every="100 milliseconds")
    query.processAllAvailable()
    assert query.isActive and query.lastProgress["batchId"] >= 1
    query.stop()

    assert values(store.read(pairing.PAIRED_LINES), "sale_item_id") == [(10,), (11,)]
    assert len(store.snapshot().listing(pairing.PAIRED_LINES).batches) == 1


def test_quarantined_lines_are_loaded_once_their_customer_is_known(
    spark, shop, warehouse
):
    early_rows = [
        make_feed_row(1, customer_id=9),
        make_feed_row(2, sale_item_id=11, customer_id=9, product_id=9),
    ]
    assert facts.load_deliveries(warehouse, make_df(spark, SALE_FEED, early_rows)) == 0
    shop.put("west", CUSTOMER, (9, "Late Card"))
    load_dimensions(shop, warehouse, [DIM_CUSTOMER])
    assert facts.retry_quarantined(warehouse) == 1
    assert values(warehouse.read(FEED_QUARANTINE), "feed_id", "status") == [
        (2, "unknown_product")
    ]


def test_totals_use_highest_feed_id_per_line_regardless_of_arrival_order(run, store):
    first_batch = [
        make_feed_row(5),
        make_feed_row(5),
        make_feed_row(2, sale_item_id=11),
        make_feed_row(3, sale_id=20),
    ]
    second_batch = [
        make_feed_row(1, line_amount="99.00"),
        make_feed_row(6, sale_item_id=11, quantity="0.5", line_amount="4.00"),
        make_feed_row(7, line_amount="-1.00"),
        make_feed_row(8, sale_item_id=12),
    ]
    run(
        totals.stream_sale_totals,
        store,
        {SALE_FEED: first_batch},
        {SALE_FEED: second_batch},
    )
    assert values(store.read(totals.SALE_TOTALS)) == [
        ("west", 10, 3, "2.500", "24.00"),
        ("west", 20, 1, "1.000", "10.00"),
    ]


def test_product_stream_preserves_surrogate_keys_and_ignores_stale_versions(
    run, shop, store
):
    def make_batch(*rows):
        return {
            PRODUCT_DELTA: [
                (n, "west", p, name, "1", None, ts, ts) for n, p, name, ts in rows
            ]
        }

    products.merge_catalogue(
        store, shop.read(BRANCH_PRODUCT).filter("branch_code = 'west'")
    )
    original_keys = values(
        store.read(products.CURRENT_PRODUCT), "product_id", "product_key"
    )
    first_batch = make_batch(
        (5, 1, "newest", "2025-03-02"), (6, 2, "tie", AUDIT_VALUES[1])
    )
    second_batch = make_batch(
        (7, 1, "older", "2025-03-01"),
        (4, 2, "lower tie", AUDIT_VALUES[1]),
        (8, 3, "before the copy", "2020-01-01"),
        (9, 4, "new", "2020-01-01"),
        (10, 4, None, "2030-01-01"),
    )
    run(products.stream_products, store, first_batch, second_batch)

    current_df = store.read(products.CURRENT_PRODUCT)
    names = values(current_df, "product_id", "product_name")
    assert names == [(1, "newest"), (2, "tie"), (3, "Unsold"), (4, "new")]
    *existing_keys, (_, new_key) = values(current_df, "product_id", "product_key")
    assert existing_keys == original_keys and new_key > max(
        key for _, key in original_keys
    )


def test_feed_health_counts_duplicates_once_and_includes_late_data(run, store):
    first_batch = [make_feed_row(1), make_feed_row(9, received_at="2025-06-01")]
    second_batch = [
        make_feed_row(1),
        make_feed_row(2, sale_date="2025-01-05"),
        make_feed_row(3, quantity=None),
    ]
    run(
        health.stream_feed_health,
        store,
        {SALE_FEED: first_batch},
        {SALE_FEED: second_batch},
    )
    assert values(store.read(health.FEED_HEALTH)) == [
        ("west", "2025-01-07 10:00:00", 3, 1, 1, "20.00"),
        ("west", "2025-06-01 00:00:00", 1, 0, 1, "10.00"),
    ]
