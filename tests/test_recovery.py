"""Test that operations that crash at critical points lose no data and complete on retry."""

from __future__ import annotations

import math
import shutil
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from tapehouse import TICK, MarketStore
from tapehouse.sources.tables import UnpartitionedTable, PartitionedTable
from tapehouse.store.series import SeriesStore
from tests.builders import at, list_data_files, feed, row, make_stored_df, table, values


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_in(
    target: object, method_name: str, before_crash: Callable = lambda *_: None
):
    """Patch a method to call ``before_crash`` and raise, then expect that ``SimulatedCrash``."""

    def crash(*args, **_) -> None:
        before_crash(*args)
        raise SimulatedCrash

    with mock.patch.object(target, method_name, crash), pytest.raises(SimulatedCrash):
        yield


def crash_after_append(series_store: SeriesStore):
    return stopped_in(series_store._table, "append", series_store._table.append)


def crash_during_overwrite(target: UnpartitionedTable | PartitionedTable):
    """Simulate a crash after the table's old files are deleted but before new ones are in place."""

    def delete_data_files(*_) -> None:
        for file in list_data_files(target.folder.path):
            file.unlink()

    return stopped_in(target, "overwrite_from", delete_data_files)


def test_save_recovers_from_crash_before_overview_update(spark, store):
    records = feed(spark, TICK, [row(1), row(2)])
    with crash_after_append(store.ticks):
        store.ticks.save(records)
    ticks = MarketStore(spark, store.root).ticks
    ticks.save(records)
    assert ticks.rows().count() == 2
    assert values(ticks.overview()) == [("A", "EAST", 2, at(1), at(2))]


def test_stream_recounts_after_failed_save(spark, store):
    store.ticks.save(feed(spark, TICK, [row(1)]), stream=True)
    with crash_after_append(store.ticks):
        store.ticks.save(feed(spark, TICK, [row(2)]), stream=True)
    assert store.ticks.save(feed(spark, TICK, [row(2)]), stream=True).isEmpty()
    assert values(store.ticks.overview()) == [("A", "EAST", 2, at(1), at(2))]


def test_append_does_not_commit_orphaned_files_from_killed_append(
    spark, store, tmp_path
):
    other_store = MarketStore(spark, str(tmp_path / "other"))
    other_store.ticks.append(make_stored_df(spark, TICK, [row(1)]))
    orphaned_task_dir = Path(
        store.root, "ticks/_temporary/0/task_202411040900_0001_m_000000"
    )
    shutil.copytree(Path(other_store.root, "ticks"), orphaned_task_dir)
    store.ticks.save(feed(spark, TICK, [row(1)]))
    assert store.ticks.rows().count() == 1


@pytest.mark.parametrize("reopen", [True, False])
def test_compaction_recovers_from_crash_during_overwrite(spark, store, reopen):
    for minute in (1, 2):
        store.ticks.append(make_stored_df(spark, TICK, [row(minute)]))
    with crash_during_overwrite(store.ticks._table):
        store.ticks.compact()
    ticks = MarketStore(spark, store.root).ticks if reopen else store.ticks
    assert values(ticks.file_counts(), "stored_rows", "files") == [(2, 1)]

    ticks.append(make_stored_df(spark, TICK, [row(3)]))
    assert MarketStore(spark, store.root).ticks.rows().count() == 3


def test_delete_recovers_from_crash_during_overview_overwrite(spark, store):
    store.ticks.save(feed(spark, TICK, [row(), row(symbol="B")]))
    with crash_during_overwrite(store.ticks._overview):
        store.ticks.delete("A", "EAST")
    ticks = MarketStore(spark, store.root).ticks
    assert (
        values(ticks.rows(), "symbol") == values(ticks.overview(), "symbol") == [("B",)]
    )
