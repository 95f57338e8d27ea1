"""Tests for data sources: branch folders, delimited text and text exports."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from tests.shop import AUDIT_VALUES
from tests.tables import write_input_file, make_df, values
from tillhouse.errors import ConstraintViolation, SchemaMismatchError
from tillhouse.model.branch import BRANCH_CUSTOMER, BRANCH_SALE, CUSTOMER
from tillhouse.model.incoming import RAW_EXTRACT
from tillhouse.sources.branches import BranchFolders
from tillhouse.sources.delimited import read_extract, write_extract
from tillhouse.sources.extracts import SALE_EXPORT, ingest, read_ingested_lines


def test_branch_folders_round_trip_arbitrary_branch_codes(spark, shop, tmp_path):
    codes = [
        "",
        "007",
        "West",
        "west ",
        "_x",
        "a/b=c%2F*[{",
        "юг",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    for code in codes:
        shop.put(code, CUSTOMER, (1, f"of {code}"))
    folders = BranchFolders(spark, str(tmp_path))
    tables = (BRANCH_CUSTOMER, BRANCH_SALE)
    folders.distribute({table: shop.read(table) for table in tables})

    assert folders.codes() == sorted([*codes, "east", "west"])
    assert len(list(tmp_path.iterdir())) == len(folders.codes())
    for table in tables:
        assert values(folders.read(table)) == values(shop.read(table))


def test_distribute_rejects_orphan_rows_and_writes_nothing(spark, shop, tmp_path):
    with pytest.raises(ConstraintViolation):
        BranchFolders(spark, str(tmp_path)).distribute(
            {BRANCH_SALE: shop.read(BRANCH_SALE)}
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("changed", [{"customer_id": "int"}, {"note": "string"}])
def test_plain_export_must_match_declared_schema(spark, tmp_path, changed):
    folders = BranchFolders(spark, str(tmp_path))
    row = (1, "A", *AUDIT_VALUES, "a note")
    write_input_file(tmp_path / "branch_west", CUSTOMER, [row])
    assert values(folders.read(BRANCH_CUSTOMER), "branch_code", "customer_id") == [
        ("west", 1)
    ]

    write_input_file(
        tmp_path / "branch_east",
        replace(CUSTOMER, types={**CUSTOMER.types, **changed}),
        [row],
    )
    with pytest.raises(SchemaMismatchError, match=next(iter(changed))):
        folders.read(BRANCH_CUSTOMER)


def test_delimited_extract_round_trips_arbitrary_text_with_one_record_per_line(
    spark, tmp_path
):
    # Synthetic fuzz inputs; the garbled text is intentional.
    tokens = [
        *"|\"\\\n\r\t\0 #,'nN",
        "\\134",
        "NULL",
        "я🙂",
        "\N{BYTE ORDER MARK}",
        "\x85",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)]
    texts += [None, "\\N", '""', "x" * 50_000]
    rows = [(text, "-0.10", "2025-03-30 01:59:59.000001", text) for text in texts]
    schema = "first string, price decimal(12,2), at timestamp, last string"
    original_df = make_df(spark, schema, [*rows, (None,) * 4])
    location = str(tmp_path / "extract")

    write_extract(original_df, location)
    assert values(read_extract(spark, location, schema)) == values(original_df)
    line_count = sum(
        part.read_bytes().count(b"\n") for part in Path(location).glob("*.csv")
    )
    assert line_count == len(rows) + 1


def test_ingest_appends_only_new_lines_and_detects_duplicates_across_batches(
    spark, store
):
    initial_lines = [
        (1, "west", "sale", "7|2026-01-01|1|1.005"),
        (2, "west", "sale", "(1 row)"),
    ]
    new_lines = [
        (3, "west", "sale", "007|2026-01-02|1|2"),
        (4, "east", "sale", "7|2026-01-02|1|2"),
    ]
    for lines in (initial_lines, initial_lines + new_lines):
        ingest(store, make_df(spark, RAW_EXTRACT, lines), SALE_EXPORT)
    assert values(
        read_ingested_lines(store, SALE_EXPORT), "line_id", "status", "total_amount"
    ) == [
        (1, "ok", "1.01"),
        (2, "malformed", None),
        (3, "duplicate", "2.00"),
        (4, "ok", "2.00"),
    ]
    quarantined = values(store.read(SALE_EXPORT.quarantine), "raw_line")
    assert quarantined == [("(1 row)",), ("007|2026-01-02|1|2",)]
