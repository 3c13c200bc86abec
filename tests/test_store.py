"""Tests for batch writes and compaction in the table store."""

from pathlib import Path

import pytest

from cupel.sources import store as store_module
from cupel.sources.store import Store, StoredTable
from tests.support import to_multiset, create_df

KEYED_TABLE = StoredTable("keyed", {"key": "int", "value": "bigint"}, ("key",))
UNKEYED_TABLE = StoredTable("plain", KEYED_TABLE.columns)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, KEYED_TABLE.columns)


def test_upsert_replaces_all_rows_with_matching_keys(store, rows, either_scale):
    with store.batch() as batch:
        batch.replace(
            KEYED_TABLE, rows((1, 1), (1, 2), (2, 1), (3, 1), (4, 1), (None, 1))
        )
    with store.batch() as batch:
        deletes_df = rows((2, 0), (3, 0))
        batch.upsert(
            KEYED_TABLE, rows((1, 7), (None, 7), (None, 7), (5, 7)), removed=deletes_df
        )
    with store.batch() as batch:
        batch.upsert(KEYED_TABLE, rows((2, 9), (5, 9)))
        batch.remove(KEYED_TABLE, rows((5, 0)))
    assert to_multiset(store.read(KEYED_TABLE)) == to_multiset(
        [(1, 7), (2, 9), (4, 1), (None, 7), (None, 7)]
    )
    assert store.state(1).read(KEYED_TABLE).count() == 6


def test_aborted_batch_leaves_tables_and_progress_unchanged(store, rows):
    with pytest.raises(KeyboardInterrupt), store.batch() as batch:
        batch.append(UNKEYED_TABLE, rows((1, 1)))
        batch.progress["done"] = True
        raise KeyboardInterrupt
    assert store.read(UNKEYED_TABLE).isEmpty()
    assert store.state().progress == {}
    assert store.unused_folders() == []
    with store.batch() as batch:
        batch.append(UNKEYED_TABLE, rows((2, 2)))
    assert len(store.unused_folders()) == 1


def test_concurrent_batches_conflict_on_second_commit(store, rows):
    with pytest.raises(FileExistsError), store.batch() as outer_batch:
        outer_batch.append(UNKEYED_TABLE, rows((1, 1)))
        with store.batch() as inner_batch:
            inner_batch.append(UNKEYED_TABLE, rows((2, 2)))
    assert to_multiset(store.read(UNKEYED_TABLE)) == to_multiset([(2, 2)])


def test_compacts_when_change_folders_exceed_limit(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    store = Store(spark, str(tmp_path))
    for batch_number in range(1, 4):
        with store.batch() as batch:
            batch.upsert(KEYED_TABLE, rows((0, batch_number), (batch_number, 0)))
    df = store.read(KEYED_TABLE)
    assert to_multiset(df) == to_multiset([(0, 3), (1, 0), (2, 0), (3, 0)])
    (active_folder,) = {Path(file).parent.name for file in df.inputFiles()}
    unused_folders = [Path(folder).name for folder in store.unused_folders()]
    assert len(unused_folders) == 3 and active_folder not in unused_folders
    assert len(store.unused_folders(keep=[1])) == 2


def test_keyed_table_rejects_appends(store, rows):
    with pytest.raises(ValueError, match="upsert"), store.batch() as batch:
        batch.append(KEYED_TABLE, rows((1, 1)))


def test_small_changes_are_merged_without_rewriting_large_table(
    spark, store, rows, at_scale, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    expected = dict(enumerate(range(20_000))) | {None: 0}
    with store.batch() as batch:
        batch.replace_in_buckets(KEYED_TABLE, rows(*expected.items(), *[(-1, -1)] * 50))
        initial_folders = batch.snapshot().folders[KEYED_TABLE.name]
        for n in range(1, 4):
            batch.upsert(KEYED_TABLE, rows((0, n), (None, n)), removed=rows((n, 0)))
            expected |= {0: n, None: n}
            del expected[n]
    folders = store.state().folders[KEYED_TABLE.name]
    assert (
        folders["bucketed"] == initial_folders["bucketed"]
        and len(folders["changes"]) == 1
    )
    assert to_multiset(store.read(KEYED_TABLE)) == to_multiset(
        [*expected.items(), *[(-1, -1)] * 50]
    )

    with store.batch() as batch:
        batch.compact(KEYED_TABLE)
        batch.remove(KEYED_TABLE, rows((None, 0), (-1, 0), (7, 0)))
    assert to_multiset(store.read(KEYED_TABLE)) == to_multiset(
        row for row in expected.items() if row[0] not in (None, 7)
    )


def test_appended_folder_count_stays_bounded(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "APPENDS_PER_MERGE", 3)
    for batch_number in range(1, 12):
        with store.batch() as batch:
            assert to_multiset(
                batch.append(UNKEYED_TABLE, rows((batch_number, 0)))
            ) == to_multiset([(batch_number, 0)])
        assert store.state().number == batch_number
        assert len(store.state().folders[UNKEYED_TABLE.name]["rows"]) <= 4
    assert to_multiset(store.read(UNKEYED_TABLE)) == to_multiset(
        (batch_number, 0) for batch_number in range(1, 12)
    )
