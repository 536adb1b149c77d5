"""Test that file creation, listing and reads are minimized, since each series has at least one file."""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tapehouse import TICK, MarketStore, SeriesStore
from tapehouse.operators.time_joins import range_join
from tapehouse.sources.folder import Folder
from tapehouse.sources.mounted import append_files
from tests.builders import at, list_data_files, feed, row, make_stored_df, values


def test_large_append_bypasses_hadoop_and_matches_small_append_layout(spark, tmp_path):
    symbols = ["A", "", "测", "a b", "50%/x=y", "__A", "[*]", "L" * 300]
    df = make_stored_df(
        spark, TICK, [row(-n, symbol=name) for n in range(200) for name in symbols]
    )
    large_root = tmp_path / "large 100%"
    small_root = tmp_path / "small"
    ticks = MarketStore(spark, str(large_root)).ticks
    ticks.append(df)
    MarketStore(spark, str(small_root)).ticks.append(
        df.filter(f"row_id < {len(symbols)}")
    )

    def list_partition_dirs(root: Path) -> list[Path]:
        return sorted(
            file.parents[1].relative_to(root) for file in list_data_files(root)
        )

    assert values(ticks.rows()) == values(df) and list_partition_dirs(
        large_root
    ) == list_partition_dirs(small_root)
    for file in list_data_files(large_root):
        assert pq.ParquetFile(file).read()["datetime"].to_pylist() == [
            *map(at, range(-199, 1))
        ]
    assert [path.name for path in (large_root / "ticks").iterdir()] == ["exchange=EAST"]
    assert not list((large_root / "ticks").rglob("*.crc"))


def test_measure_filter_matches_nan_after_large_append(spark, store):
    store.ticks.append(
        make_stored_df(spark, TICK, [*map(row, range(1_500)), row(7, price=math.nan)])
    )
    assert values(store.ticks.rows().filter("last_price > float(2)"), "row_id") == [
        (1_500,)
    ]


def test_append_leaves_no_files_after_task_failure(spark, tmp_path):
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id", "if(id < 3, id, raise_error('no')) n"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        append_files(failing_df, Folder(spark, str(tmp_path)), ["id"])
    assert not list(tmp_path.iterdir())


def count_file_listings(ticks: SeriesStore, job: Callable[[], object]) -> int:
    """Run ``job`` and return how many times it lists the table's files."""
    listings, list_files = [], ticks._table._listed

    def record_listing(folders: frozenset[str]):
        listings.append(list_files(folders))
        return listings[-1]

    with mock.patch.object(ticks._table, "_listed", record_listing):
        job()
    return len(set(map(id, listings)))


def test_compaction_lists_files_once(spark, store):
    for minute in (1, 2):
        store.ticks.append(
            make_stored_df(spark, TICK, [row(minute), row(symbol=f"S{minute}")])
        )
    assert count_file_listings(store.ticks, store.ticks.compact) == 1
    assert values(store.ticks.file_counts(), "stored_rows", "files") == [
        (1, 1),
        (1, 1),
        (2, 1),
    ]


def test_cached_listing_is_invalidated_on_write_and_context_exit(spark, store):
    ticks = store.ticks
    with ticks.listed_once():
        assert ticks.rows().isEmpty()
        ticks.append(make_stored_df(spark, TICK, [row(), row(symbol="B")]))
        assert ticks.rows().count() == 2 and ticks.delete("A", "EAST") == 1
        assert values(ticks.rows(), "symbol") == [("B",)]
    MarketStore(spark, store.root).ticks.append(
        make_stored_df(spark, TICK, [row(symbol="C")])
    )
    assert values(ticks.rows(), "symbol") == [("B",), ("C",)]


def test_save_lists_files_once(spark, store):
    store.ticks.append(make_stored_df(spark, TICK, [row(1)]))
    assert (
        count_file_listings(
            store.ticks, lambda: store.ticks.save(feed(spark, TICK, [row(1), row(2)]))
        )
        == 1
    )
    assert values(store.ticks.overview()) == [("A", "EAST", 2, at(1), at(2))]


@pytest.mark.parametrize("stream", [False, True])
def test_save_to_many_series_scans_files_once(any_session, tmp_path, stream):
    ticks = MarketStore(any_session, str(tmp_path)).ticks
    symbols = [f"S{n:02}" for n in range(70)]
    existing_ticks = [(1, 1.0), (1, 1.0), (2, None), (500, 1.0)]
    existing_rows = [
        row(minute, symbol=name, price=price)
        for name in symbols
        for minute, price in existing_ticks
    ]
    ticks.append(make_stored_df(any_session, TICK, existing_rows))
    incoming_rows = [
        row(n, symbol=name, batch_id=n) for name in symbols for n in (1, 2, 3)
    ]
    with mock.patch.object(ticks._table, "read", wraps=ticks._table.read) as read_spy:
        added_df = ticks.save_feed(
            feed(any_session, TICK, incoming_rows), stream=stream
        ).added
    assert read_spy.call_count == 1
    assert values(added_df, "symbol", "datetime") == [(name, at(3)) for name in symbols]
    assert values(ticks.overview(), "symbol", "overview_count") == [
        (name, 4) for name in symbols
    ]


def test_small_files_share_partitions_unless_open_cost_is_overridden(spark, tmp_path):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    for session in (default_session, custom_session):
        session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
        session.conf.set("spark.sql.files.minPartitionNum", "1")
    custom_session.conf.set("spark.sql.files.openCostInBytes", "16m")
    ticks = MarketStore(default_session, str(tmp_path)).ticks
    ticks.append(
        make_stored_df(
            default_session, TICK, [row(n, symbol=f"S{n % 40}") for n in range(1_200)]
        )
    )
    assert ticks.rows().rdd.getNumPartitions() == 1
    assert (
        MarketStore(custom_session, str(tmp_path)).ticks.rows().rdd.getNumPartitions()
        == 40
    )


def test_replace_series_does_not_open_old_files(spark, store):
    store.ticks.append(make_stored_df(spark, TICK, [row(1)]))
    (file,) = list_data_files(f"{store.root}/ticks")
    # Deliberately corrupt the file so that any scan that opens it fails.
    file.write_text("-")
    store.ticks.replace_series(make_stored_df(spark, TICK, [row(2)]))
    assert values(store.ticks.rows(), "datetime") == [(at(2),)]


def test_range_join_scans_input_once_when_requests_exceed_broadcast_limit(crowded):
    rows_read = crowded.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_stored_df(crowded, TICK, map(row, range(3)))
    requests = df.selectExpr(
        "row_id request_id", *TICK.series, "datetime range_start", "datetime range_end"
    )
    result = range_join(df.mapInArrow(count_rows, df.schema), requests, TICK.series)
    assert values(result, "request_id", "row_id") == [(0, 0), (1, 1), (2, 2)]
    assert rows_read.value == 3


def test_staged_files_use_same_encoding_as_table_files(spark, store):
    df = (
        make_stored_df(spark, TICK, map(row, range(100)))
        .selectExpr("*", "1L AS segment")
        .coalesce(1)
    )
    with store.ticks._rewrites.change() as stage:
        stage("rows", df)
        (file,) = list_data_files(f"{store.root}/staging")
        price_metadata = (
            pq.read_metadata(file).row_group(0).column(df.columns.index("last_price"))
        )
    assert (
        price_metadata.compression == "ZSTD" and not price_metadata.has_dictionary_page
    )
