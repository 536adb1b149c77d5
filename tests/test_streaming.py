"""Tests that streaming output is independent of micro-batch order, size and replays."""

from __future__ import annotations

import os
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tapehouse import BAR, TICK, MarketStore
from tapehouse.functions.times import DAY
from tapehouse.plans.expected import expected_sql
from tapehouse.sources.inputs import InputTables
from tapehouse.streaming import feeds, live_tables
from tests.builders import at, list_data_files, feed, row, series, values
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("kind", [BAR, TICK], ids=lambda kind: kind.table)
def test_ingestion_handles_failure_redelivery_and_late_data(
    spark, store, tmp_path, kind
):
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "progress")
    first_batch = [row(1, price=1.0), row(2, price=None)]
    late_batch = [row(-90_000, batch_id=2), row(1, batch_id=2, price=9.0)]
    invalid_batch = [row(3, batch_id=3), row(4, batch_id=3, symbol=None)]
    for mtime, batch in enumerate(
        (first_batch, [], late_batch, invalid_batch, first_batch)
    ):
        files_before = list_data_files(input_dir)
        feed(spark, kind, batch).coalesce(1).write.mode("append").parquet(input_dir)
        (file,) = list_data_files(input_dir) - files_before
        os.utime(file, (mtime, mtime))

    def run_stream(target: MarketStore) -> None:
        stream = feeds.read_feed(spark, kind, input_dir, max_files=1)
        feeds.record(
            stream, target.of(kind), checkpoint_dir, availableNow=True
        ).awaitTermination()

    failure_patch = mock.patch.object(
        store.of(kind)._overview, "overwrite_from", side_effect=OSError
    )
    with failure_patch, pytest.raises(StreamingQueryException):
        run_stream(store)
    run_stream(MarketStore(spark, store.root))
    expected = [(at(-90_000), 1.0), (at(1), 1.0), (at(2), None)]
    assert values(store.of(kind).rows(), "datetime", kind.price) == expected
    assert values(store.of(kind).overview()) == [(*series(kind), 2, at(-90_000), at(2))]
    assert values(store.of(kind).quarantined(), "batch_id") == [(3,), (3,)]


def test_ingestion_preserves_batch_boundaries_and_compacts_files(
    spark, store, tmp_path
):
    records = [
        row(minute, batch_id=n, price=float(n)) for n in range(4) for minute in (9, n)
    ]
    repartitioned_df = feed(
        spark, TICK, [*records, row(batch_id=0, symbol="")]
    ).repartition(5)
    start_query = partial(
        feeds.record, store=store.ticks, progress=str(tmp_path / "p"), compact_every=2
    )
    feeds.replay(
        [repartitioned_df], TICK, str(tmp_path / "inbox"), start_query, max_files=1
    )
    expected = [(at(1), 1.0), (at(2), 2.0), (at(3), 3.0), (at(9), 1.0)]
    assert values(store.ticks.rows(), "datetime", "last_price") == expected
    assert len(list_data_files(f"{store.root}/ticks")) <= 2

    files_before = list_data_files(store.root)
    store.ticks.save_feed(repartitioned_df, stream=True)
    assert list_data_files(store.root) == files_before


@pytest.mark.parametrize(
    ("table_type", "job"),
    [
        (live_tables.LatestQuotes, "stream_latest_quotes"),
        (live_tables.MinuteBars, "stream_minute_bars"),
        (live_tables.RecordingSessions, "stream_recording_runs"),
        (live_tables.FeedHealth, "stream_feed_health"),
    ],
)
def test_live_table_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, table_type, job
):
    # Round-robin assignment also spreads duplicates of a record across micro-batches.
    feed_df = InputTables(spark, awkward_dir).feed(TICK)
    indexed_df = feed_df.selectExpr("*", "monotonically_increasing_id() AS n")
    for epoch in (0, 1, 2, 2):
        micro_batch = indexed_df.filter(f"n % 2 * 2 = {epoch}")
        table_type(spark, str(tmp_path), partition_seconds=DAY, buckets=2).apply(
            micro_batch, epoch
        )
    result_df = table_type(spark, str(tmp_path)).read()
    assert_same_rows(result_df.toArrow(), run_sql(expected_sql(job), awkward_dir))


def test_late_tick_merges_sessions_across_partitions(spark, tmp_path):
    sessions = live_tables.RecordingSessions(spark, str(tmp_path), partition_seconds=60)
    sessions.apply(feed(spark, TICK, [row(-30), row(0), row(10), row(30)]), 0)
    files_before = list_data_files(tmp_path / "table")
    sessions.apply(feed(spark, TICK, [row(5)]), 1)
    assert values(sessions.read(), "run_start", "run_end", "tick_times") == [
        (at(-30), at(-30), 1),
        (at(0), at(10), 3),
        (at(30), at(30), 1),
    ]
    assert len(files_before & list_data_files(tmp_path / "table")) == 2


@pytest.mark.parametrize(
    "table_type", [live_tables.MinuteBars, live_tables.RecordingSessions]
)
def test_very_late_tick_rewrites_one_bucket_and_ledger_is_compacted(
    spark, tmp_path, table_type
):
    table = table_type(spark, str(tmp_path), buckets=4)
    table.apply(
        feed(spark, TICK, [row(m, symbol=s) for s in "ABCDEFGH" for m in (-30_000, 0)]),
        0,
    )
    files_before = list_data_files(tmp_path / "table")
    late_df = feed(spark, TICK, [row(-29_999, record_id=99)])
    table.apply(late_df, 1)
    assert (
        len(files_before) > 4
        and len(files_before - list_data_files(tmp_path / "table")) == 1
    )

    rows_before = values(table.read())
    table.compact()
    assert len(list_data_files(tmp_path / "ledger")) == len(files_before)
    table.apply(late_df, 2)
    assert values(table.read()) == rows_before
