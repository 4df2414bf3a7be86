"""Tests for atomic commits to the table store."""

import shutil
from pathlib import Path

import pytest

from pricetide.errors import ConcurrentWriteError, TableExistsError
from pricetide.frames import create_literal_df
from pricetide.sources import store as store_module
from pricetide.sources.store import TableStore
from tests.support import rows


def make_amounts_df(spark, *values):
    return create_literal_df(spark, values, "name string, amount int")


def test_uncommitted_writes_are_not_visible_to_readers(spark, store):
    with store.transaction() as transaction:
        transaction.replace("a", make_amounts_df(spark, ("x", 1)))
        transaction.replace("b", transaction["a"])
        assert not store.snapshot()
    assert rows(TableStore(spark, store.root).read("b")) == [("x", 1)]


def test_failed_transaction_rolls_back_and_removes_only_staged_data(spark, store):
    initial_snapshot = store.publish({"a": make_amounts_df(spark, ("x", 1))})
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.replace("a", make_amounts_df(spark, ("y", 2)))
        raise ZeroDivisionError
    assert store.snapshot().version == initial_snapshot.version
    assert store.superseded_folders() == []
    assert rows(store.read("a")) == [("x", 1)]


def test_snapshot_remains_readable_after_next_commit(spark, store):
    old_snapshot = store.publish({"a": make_amounts_df(spark, ("x", 1))})
    new_snapshot = store.publish({"a": make_amounts_df(spark, ("y", 2))})
    assert (rows(old_snapshot["a"]), rows(new_snapshot["a"])) == (
        [("x", 1)],
        [("y", 2)],
    )
    assert store.superseded_folders() == list(old_snapshot.stored["a"].folders)


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as transaction:
        transaction.replace("a", make_amounts_df(spark, ("slow", 1)))
        TableStore(spark, store.root).publish(
            {"a": make_amounts_df(spark, ("quick", 2))}
        )
    assert rows(store.read("a")) == [("quick", 2)]
    assert store.superseded_folders() == []


def test_overwriting_adopted_table_does_not_modify_source(spark, store, tmp_path):
    source_store = TableStore(spark, str(tmp_path / "original"))
    store.adopt(source_store.publish({"a": make_amounts_df(spark, ("x", 1))}).stored)
    assert rows(store.read("a")) == [("x", 1)]
    store.publish({"a": make_amounts_df(spark)})
    assert (rows(store.read("a")), rows(source_store.read("a"))) == ([], [("x", 1)])
    with pytest.raises(TableExistsError):
        store.adopt(source_store.snapshot().stored)


def test_copied_store_reads_from_new_location(spark, tmp_path):
    TableStore(spark, str(tmp_path / "old place")).publish(
        {"a": make_amounts_df(spark, ("x", 1))}
    )
    shutil.copytree(tmp_path / "old place", tmp_path / "new place")
    df = TableStore(spark, str(tmp_path / "new place")).read("a")
    assert rows(df) == [("x", 1)]
    assert all("new" in Path(file).parts[-4] for file in df.inputFiles())


def test_upserts_keep_latest_row_per_key_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPDATES", 2)
    expected = {}
    for batch_id, names in enumerate([["a", None], ["b", None], ["b", "c"], [], ["a"]]):
        updates = dict.fromkeys(names, batch_id)
        with store.transaction() as transaction:
            transaction.upsert("t", make_amounts_df(spark, *updates.items()), ["name"])
        expected |= updates
        assert rows(store.read("t")) == rows(make_amounts_df(spark, *expected.items()))
        assert len(store.snapshot().stored["t"].folders) <= 3


def test_compaction_rewrites_base_only_when_updates_approach_its_size(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPDATES", 1)

    def upsert(row_count):
        with store.transaction() as transaction:
            transaction.upsert("t", spark.range(row_count).coalesce(1), ["id"])
        return store.snapshot().stored["t"].folders

    (base_folder,) = upsert(50_000)
    assert [upsert(row_count)[:-1] for row_count in (1, 2, 3)] == [(base_folder,)] * 3
    assert base_folder not in upsert(40_000)
    assert store.read("t").count() == 50_000


def test_appends_preserve_all_rows_and_commit_metadata_with_each_version(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPDATES", 1)
    for batch_id in range(3):
        with store.transaction() as transaction:
            transaction.append("t", make_amounts_df(spark, ("x", 1)))
            transaction.notes["batch"] = batch_id
    assert (rows(store.read("t")), store.snapshot().notes) == (
        [("x", 1)] * 3,
        {"batch": 2},
    )
