"""Test the CLI end to end, from loading source files to restoring a branch."""

import json

import pytest

from tests.shop import AUDIT_VALUES, make_feed_row
from tests.tables import write_input_file, values
from tillhouse.cli import COMMANDS, build_parser, main
from tillhouse.errors import TillhouseError
from tillhouse.model.branch import (
    BRANCH_CUSTOMER,
    BRANCH_PRODUCT,
    CHAIN_TABLES,
    LOCAL_TABLES,
)
from tillhouse.model.incoming import (
    CUSTOMER_DELTA,
    PRODUCT_DELTA,
    RAW_EXTRACT,
    SALE_FEED,
)
from tillhouse.sources.locations import open_target


@pytest.fixture
def run(spark, capsys):
    """Run a command in the test Spark session and return its exit code and captured output."""

    def run_command(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_load_report_and_restore(spark, shop, tmp_path, run):
    for table in CHAIN_TABLES:
        write_input_file(tmp_path / "data", table, shop.rows(table))
    data_dir, dwh_dir, west_dir, out_dir = (
        str(tmp_path / name) for name in ("data", "dwh", "west", "out")
    )

    assert (
        "new_facts=7"
        in run("full-load", data_dir, dwh_dir, "--first-branches", "west")[1]
    )
    assert run("full-load", data_dir, dwh_dir) == (
        1,
        f"tillhouse: {dwh_dir} already holds a load\n",
    )
    assert (
        run("refresh-mart", dwh_dir, "2025-01-01", "2025-01-01", "--edges", "expand")[0]
        == 0
    )
    assert (
        "38.01"
        in run("sql", dwh_dir, "SELECT sum(revenue_total) FROM fact_week_sales")[1]
    )
    assert run("check", "dm", dwh_dir) == (0, "all constraints hold\n")

    restore_args = ("restore", dwh_dir, west_dir, "west", "2024-12-30", "2025-01-05")
    assert "sale=2, sale_item=3" in run(*restore_args)[1]
    assert "target_not_empty" in run(*restore_args)[1]
    assert "2024-12-30" in run("restore-log", dwh_dir)[1]

    assert "missing" in run("stale-weeks", data_dir, dwh_dir)[1]
    assert "refused" in run("purge-records", west_dir, "2999-01-01")[1]
    assert "Toys" not in run("sql", west_dir, "SELECT category_name FROM category")[1]
    assert run("clear", west_dir, "west") == (0, "")
    assert not any(map(open_target(spark, west_dir, "west").has_rows, LOCAL_TABLES))
    assert (
        run("retire-products", data_dir, dwh_dir, "2999-01-01", "--categories", "Toys")[
            0
        ]
        == 0
    )
    assert "east" in run("sql", dwh_dir, "SELECT * FROM refused_products")[1]
    assert (
        "fact_sale_item=2"
        in run("retire-branch", dwh_dir, tmp_path / "archive", "east")[1]
    )

    query_args = ("query", "mart_dim_week", data_dir, "--output", out_dir, "--set")
    assert run(*query_args, "last=2025-01-01") == (
        1,
        "tillhouse: mart_dim_week takes: first\n",
    )
    assert "cannot read" in run(*query_args, "first=2025-01-01")[1]
    assert run(*query_args, "first=2025-01-01..2025-01-02")[0] == 0
    assert values(spark.read.parquet(out_dir), "week_key", "iso_week") == [
        (1, 1),
        (2, 52),
        (3, 2),
    ]


def test_ingested_data_is_stored_and_queryable(shop, warehouse, tmp_path, run):
    data_dir = tmp_path / "data"
    dwh_dir = warehouse.folder.location
    for table in (BRANCH_CUSTOMER, BRANCH_PRODUCT):
        write_input_file(data_dir, table, shop.rows(table))
    write_input_file(
        data_dir,
        SALE_FEED,
        [make_feed_row(1), make_feed_row(2, sale_item_id=11, customer_id=9)],
    )
    write_input_file(
        data_dir,
        CUSTOMER_DELTA,
        [(1, "west", 9, "Late Card", *AUDIT_VALUES, AUDIT_VALUES[1])],
    )
    write_input_file(data_dir, PRODUCT_DELTA, [])
    write_input_file(
        data_dir, RAW_EXTRACT, [(1, "west", "product", "7|Tea | green|1.5")]
    )

    assert "unknown_customer" in run("gate-feed", data_dir, dwh_dir)[1]
    assert "dim_customer=1, dim_product=0" in run("apply-changes", data_dir, dwh_dir)[1]
    assert "product_extract=1" in run("ingest", data_dir, dwh_dir)[1]
    assert run("stream", "totals", data_dir, dwh_dir)[0] == 0
    assert "20.00" in run("sql", dwh_dir, "SELECT total_amount FROM sale_totals")[1]


def test_help_describes_every_command():
    help_text = " ".join(build_parser().format_help().split())
    assert all(command.__doc__ in help_text for command in COMMANDS)


def test_connection_settings_are_loaded_per_branch_and_hidden_from_repr(
    spark, tmp_path
):
    # Dummy settings; no connection is opened.
    west_config = {"url": "jdbc:example://west", "properties": {"password": "made-up"}}
    config_path = tmp_path / "branches.json"
    config_path.write_text(json.dumps({"west": west_config}))
    target = open_target(spark, str(config_path), "west")
    assert (target.url, target.properties) == (
        west_config["url"],
        west_config["properties"],
    )
    assert "made-up" not in repr(target)
    with pytest.raises(TillhouseError, match="no connection settings"):
        open_target(spark, str(config_path), "east")


@pytest.mark.parametrize(
    "command",
    [
        "nightly TYPO STORE",
        "check dwh TYPO",
        "stream totals TYPO STORE",
        "clear TYPO west",
    ],
)
def test_nonexistent_path_fails_instead_of_returning_empty_result(
    tmp_path, run, command
):
    exit_code, output = run(
        *(tmp_path / arg if arg.isupper() else arg for arg in command.split())
    )
    assert exit_code == 1 and "TYPO" in output
    assert list(tmp_path.iterdir()) == []
