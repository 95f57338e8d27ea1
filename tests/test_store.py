"""Tests for table store commits, reads and maintenance."""

from dataclasses import replace
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.tables import make_df, values
from tillhouse.errors import ConcurrentWriteError, SchemaMismatchError, TillhouseError
from tillhouse.model.table import Table
from tillhouse.model.warehouse import LAYERS
from tillhouse.storage import layers
from tillhouse.storage.scratch import materialize, scratch_table, shared_folder
from tillhouse.storage.store import TableStore

ITEMS = Table(
    "items",
    {"item_key": "bigint", "id": "bigint", "label": "string"},
    ("id",),
    "item_key",
)
TAGS = Table("tags", {"id": "bigint"}, key=("id",))


def items(spark, ids, label="old"):
    return make_df(
        spark, "id bigint, label string", [(item_id, label) for item_id in ids]
    )


def append(store, df):
    with store.change() as txn:
        return txn.append(ITEMS, df)


def test_multi_table_commit_is_atomic(spark, store):
    other_reader = TableStore(spark, store.folder.location)
    with store.change() as txn:
        txn.append(ITEMS, items(spark, [1]))
        txn.append(TAGS, items(spark, [2]))
        pre_commit_snapshot = other_reader.snapshot()
        assert values(txn.read(ITEMS), "id") == [(1,)]
    assert (
        values(pre_commit_snapshot.read(ITEMS))
        == values(pre_commit_snapshot.read(TAGS))
        == []
    )
    assert values(other_reader.read(ITEMS), "id") == [(1,)]
    assert values(other_reader.read(TAGS)) == [(2,)]


def test_failed_transaction_removes_only_its_own_files(spark, store):
    append(store, items(spark, [1]))
    files = set(Path(store.folder.location).rglob("*"))
    with pytest.raises(RuntimeError), store.change() as txn:
        txn.replace(ITEMS, items(spark, [2]))
        raise RuntimeError
    assert set(Path(store.folder.location).rglob("*")) == files
    assert values(store.read(ITEMS), "id") == [(1,)]


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.change() as stale_txn:
        stale_txn.append(ITEMS, items(spark, [1]))
        append(TableStore(spark, store.folder.location), items(spark, [2]))
    assert values(store.read(ITEMS), "id") == [(2,)]


def test_surrogate_keys_are_unique_increase_across_commits_and_are_never_reused(
    spark, store
):
    assert append(store, items(spark, range(20)).repartition(3)) == 20
    initial_keys = {key for (key,) in values(store.read(ITEMS), "item_key")}
    with store.change() as txn:
        txn.clear(ITEMS)
    append(store, items(spark, [99]))
    assert len(initial_keys) == 20 and min(initial_keys) > 0
    assert values(store.snapshot().read_after(ITEMS, max(initial_keys)), "id") == [
        (99,)
    ]


def test_empty_append_creates_no_version(spark, store):
    assert append(store, items(spark, [])) == 0
    assert store.snapshot().version == 0


def test_small_upserts_defer_table_rewrite_until_threshold(spark, store):
    append(store, items(spark, range(20)))
    original_batches = store.snapshot().listing(ITEMS).batches
    expected = dict.fromkeys(range(20), "old")
    upserts = [([1], "a", False), ([1, 50], "b", False), ([2, 3, 4], "c", True)]
    for ids, label, is_rewritten in upserts:
        with store.change() as txn:
            assert txn.upsert(ITEMS, items(spark, ids, label)) == len(ids)
        expected |= dict.fromkeys(ids, label)
        assert values(store.read(ITEMS), "id", "label") == sorted(expected.items())
        assert store.snapshot().row_count(ITEMS) == len(expected)
        assert (
            store.snapshot().listing(ITEMS).batches != original_batches
        ) == is_rewritten


def test_compaction_preserves_rows_and_keys_and_leaves_old_folders_unreferenced(
    spark, store
):
    for item_id in range(3):
        append(store, items(spark, [item_id]))
    before = store.snapshot()
    layers.compact_tables(store, [ITEMS], min_folders=4)
    assert store.snapshot().version == before.version

    layers.compact_tables(store, [ITEMS])
    assert len(store.snapshot().listing(ITEMS).batches) == 1
    assert values(store.read(ITEMS)) == values(before.read(ITEMS))
    unreferenced = {
        Path(folder).name for folder in layers.find_unreferenced_folders(store)
    }
    assert unreferenced == before.listing(ITEMS).folders


def test_read_rejects_schema_mismatch(store):
    with store.change() as txn:
        txn.create(replace(TAGS, types={"id": "string"}))
    with pytest.raises(SchemaMismatchError):
        store.read(TAGS)


@pytest.mark.parametrize("layer", LAYERS)
def test_create_tables_uses_declared_schema_and_is_idempotent(store, layer):
    layers.create_tables(layer, store)
    layers.create_tables(layer, store)
    assert store.snapshot().version == 1
    assert layers.existing_tables(store, chain(*LAYERS.values())) == list(LAYERS[layer])
    for table in LAYERS[layer]:
        assert store.read(table).dtypes == list(table.types.items())


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_path = Path(shared_folder(spark))
    assert all(
        str(shared_path) in file for file in materialize(spark.range(3)).inputFiles()
    )
    with scratch_table(spark, spark.range(3)) as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert data_file.is_relative_to(shared_path) and data_file.exists()
    assert not data_file.parent.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TillhouseError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
