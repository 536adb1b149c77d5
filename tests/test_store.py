"""Example-based tests for individual store operations."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapehouse import BAR, TICK, InvalidRecords, MarketStore
from tapehouse.sources.inputs import exchange_codes
from tests.awkward_tables import MICROSECOND, SYMBOLS
from tests.builders import (
    ALL_TIME,
    at,
    list_data_files,
    feed,
    row,
    series,
    make_stored_df,
    values,
)

parametrize_bar_and_tick = pytest.mark.parametrize(
    "kind", [BAR, TICK], ids=lambda kind: kind.table
)


@parametrize_bar_and_tick
def test_series_lifecycle(spark, store, kind):
    series_store = store.of(kind)
    series_key = series(kind)
    series_store.save(
        feed(
            spark,
            kind,
            [row(2, price=None), row(1, price=10.0), row(3, price=math.nan)],
        )
    )
    assert values(series_store.overview()) == [(*series_key, 3, at(1), at(3))]

    added_df = series_store.save(
        feed(spark, kind, [row(1, price=20.0), row(0), row(4)])
    )
    assert values(added_df, "datetime") == [(at(0),), (at(4),)]
    assert values(series_store.overview_of(*series_key)) == [
        (*series_key, 4, at(0), at(4))
    ]
    loaded_rows = series_store.load(*series_key, **ALL_TIME).collect()
    assert [record.datetime for record in loaded_rows] == [
        at(minute) for minute in range(5)
    ]
    assert (loaded_rows[1][kind.price], loaded_rows[1].gateway_name) == (10.0, "DB")

    assert series_store.count(*series_key) == series_store.delete(*series_key) == 4
    reopened_store = MarketStore(spark, store.root).of(kind)
    assert reopened_store.rows().isEmpty() and reopened_store.overview().isEmpty()
    assert reopened_store.delete(*series_key) == 0

    reopened_store.save(feed(spark, kind, [row(1, price=30.0)]))
    assert values(reopened_store.rows(), kind.price) == [(30.0,)]


def test_load_bounds_are_inclusive_in_any_time_zone(spark, store):
    times = [at(1) - MICROSECOND, at(1), at(2), at(2) + MICROSECOND]
    store.ticks.append(
        make_stored_df(spark, TICK, [row(datetime=time) for time in times])
    )
    storage_tz = timezone(timedelta(hours=8))
    utc_times = [time.replace(tzinfo=storage_tz).astimezone(UTC) for time in times[1:3]]
    for start, end in (times[1:3], utc_times):
        rows = store.ticks.load(*series(TICK), start=start, end=end).collect()
        assert [tick.datetime for tick in rows] == times[1:3]
        assert [tick.epoch_us for tick in rows] == [
            time.timestamp() * 1e6 for time in utc_times
        ]


def test_load_is_empty_for_reversed_range_or_unknown_series(spark, store):
    store.bars.append(make_stored_df(spark, BAR, [row(1)]))
    empty_dfs = (
        store.bars.load(*series(BAR), start=at(2), end=at(0)),
        store.bars.load(*series(BAR, symbol="a"), **ALL_TIME),
        store.bars.load(*series(BAR, exchange=None), **ALL_TIME),
    )
    for loaded_df in empty_dfs:
        assert loaded_df.columns == [*BAR.columns, "epoch_us", "gateway_name"]
        assert loaded_df.collect() == []
    with pytest.raises(TypeError, match="bar_interval"):
        store.bars.load(*series(TICK), **ALL_TIME)


def test_series_stay_isolated_with_special_characters_in_symbols_and_root(
    spark, tmp_path
):
    ticks = MarketStore(spark, str(tmp_path / "odd {root} [1]")).ticks
    ticks.append(
        make_stored_df(spark, TICK, [row(symbol=symbol) for symbol in SYMBOLS])
    )
    for symbol in SYMBOLS:
        assert values(ticks.load(symbol, "EAST", **ALL_TIME), "symbol") == [(symbol,)]
    ticks.delete_series(
        make_stored_df(spark, TICK, [row(symbol=symbol) for symbol in SYMBOLS[::2]])
    )
    assert values(ticks.rows(), "symbol") == sorted(
        (symbol,) for symbol in SYMBOLS[1::2]
    )


def test_delete_preserves_series_that_differ_in_one_key_column(spark, store):
    other_records = [row(symbol="A "), row(exchange="WEST"), row(bar_interval="d")]
    store.bars.save(feed(spark, BAR, [row(price=7.0), *other_records]))
    files_before = list_data_files(f"{store.root}/bars")
    assert store.bars.delete(*series(BAR)) == 1

    files_after = list_data_files(f"{store.root}/bars")
    assert (
        len(files_before & files_after)
        == store.bars.rows().count()
        == store.bars.overview().count()
        == 3
    )
    assert pq.read_table(f"{store.root}/bars")["close_price"].to_pylist() == [1.0] * 3


def test_deduplication_is_independent_of_input_order(spark, tmp_path):
    duplicates = [row(price=1.0), row(price=2.0), row(price=None, volume=2.0)]
    results = []
    for i, records in enumerate((duplicates, duplicates[::-1])):
        bars = MarketStore(spark, str(tmp_path / str(i))).bars
        bars.save(feed(spark, BAR, records).select(*BAR.columns).repartition(i + 1))
        results.append(values(bars.rows()))
    assert len(results[0]) == 1 and results[0] == results[1]


@pytest.mark.parametrize(
    ("fault", "reason"),
    [
        ({"symbol": ""}, "symbol"),
        ({"exchange": "east"}, "exchange"),
        ({"bar_interval": None}, "interval"),
        ({"datetime": None}, "datetime"),
    ],
)
def test_save_rejects_invalid_record_before_writing(spark, store, fault, reason):
    with pytest.raises(InvalidRecords, match=reason):
        store.bars.save(feed(spark, BAR, [row(1), row(**fault)]), exchanges=["EAST"])
    assert not list_data_files(store.root)


def test_entire_rejected_batch_is_quarantined(spark, store):
    feed_df = feed(
        spark, TICK, [row(1), row(2, batch_id=2), row(3, batch_id=2, exchange="GONE")]
    )
    for _ in range(2):
        report = store.ticks.save_feed(feed_df, ["EAST"])
    assert (report.refused_batches, values(report.refusals)) == (1, [(2, "exchange")])
    assert report.added.isEmpty()
    assert values(store.ticks.rows(), "datetime") == [(at(1),)]
    assert values(store.ticks.quarantined(), "record_id", "reason") == [
        (1, None),
        (2, "exchange"),
    ]


def test_empty_feed_writes_no_data_files(spark, store):
    store.bars.save_feed(feed(spark, BAR, []))
    assert not list_data_files(store.root)


@pytest.mark.parametrize(
    ("measure_type", "expected"),
    [
        ("float", (3456.780029296875, 16777216.0, math.inf)),
        ("double", (3456.78, 16777217.0, 1e300)),
    ],
)
def test_measures_are_cast_to_configured_precision(
    spark, tmp_path, measure_type, expected
):
    MarketStore(spark, str(tmp_path), measure_type=measure_type)
    bars = MarketStore(spark, str(tmp_path)).bars
    bars.save(feed(spark, BAR, [row(price=3456.78, volume=16777217.0, turnover=1e300)]))
    assert values(bars.rows(), "close_price", "volume", "turnover") == [expected]


def test_ambiguous_dst_times_in_storage_zone_share_a_key(spark, tmp_path):
    ticks = MarketStore(spark, str(tmp_path), zone="America/New_York").ticks
    instants = [datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (5, 6)]
    ticks.save(feed(spark, TICK, [row(datetime=instant) for instant in instants]))
    assert values(ticks.rows(), "row_id", "datetime") == [
        (0, datetime(2024, 11, 3, 1, 30))
    ]


def test_settings_are_validated_and_immutable(spark, store, tmp_path):
    with pytest.raises(ValueError, match="zone"):
        MarketStore(spark, store.root, zone="UTC")
    with pytest.raises(ValueError, match="measure_type"):
        MarketStore(spark, str(tmp_path / "new"), measure_type="decimal")
    with pytest.raises(Exception, match="Atlantis"):
        MarketStore(spark, str(tmp_path / "new"), zone="Atlantis/Capital")
    with pytest.raises(FileNotFoundError):
        MarketStore(spark, str(tmp_path / "new"), read_only=True)
    with pytest.raises(PermissionError):
        MarketStore(spark, store.root, read_only=True).bars.delete(*series(BAR))


def test_store_opens_table_written_by_plain_spark(spark, tmp_path):
    bars_df = make_stored_df(
        spark, BAR, [row(symbol="000001"), row(symbol="A/B")]
    ).drop("row_id")
    bars_df.write.partitionBy(*BAR.partition_columns).parquet(str(tmp_path / "bars"))
    store = MarketStore(spark, str(tmp_path))
    assert store.bars.save(bars_df).isEmpty() and store.ticks.rows().isEmpty()
    for symbol in ("000001", "A/B"):
        assert store.bars.load(*series(BAR, symbol=symbol), **ALL_TIME).count() == 1


NONSTANDARD_SYMBOLS = ["合约", "x" * 81, "__a", "A B&C/D"]


@pytest.mark.parametrize("writer", ["spark", "arrow"])
def test_adopted_partitions_support_load_save_compact_and_delete(
    spark, tmp_path, writer
):
    table_dir = str(tmp_path / "bars")
    for minute in (1, 2):
        bars_df = make_stored_df(
            spark, BAR, [row(minute, symbol=s) for s in NONSTANDARD_SYMBOLS]
        ).drop("row_id")
        if writer == "spark":
            bars_df.write.mode("append").partitionBy(*BAR.partition_columns).parquet(
                table_dir
            )
        else:
            pq.write_to_dataset(bars_df.toArrow(), table_dir, list(BAR.series))
    contents = sorted(map(Path.read_bytes, list_data_files(table_dir)))

    adopted_store = MarketStore.adopt(spark, str(tmp_path)).bars
    assert sorted(map(Path.read_bytes, list_data_files(table_dir))) == contents
    assert values(adopted_store.overview(), "symbol") == sorted(
        zip(NONSTANDARD_SYMBOLS)
    )
    adopted_store.save(
        feed(spark, BAR, [row(3, symbol=s) for s in (*NONSTANDARD_SYMBOLS, "y" * 300)])
    )
    adopted_store.compact()
    assert len(list_data_files(table_dir)) == len(NONSTANDARD_SYMBOLS) + 1
    for symbol in NONSTANDARD_SYMBOLS[1:]:
        assert adopted_store.load(*series(BAR, symbol=symbol), **ALL_TIME).count() == 3
    adopted_store.delete_series(adopted_store.overview().filter("symbol != '合约'"))
    assert values(spark.read.parquet(table_dir), "symbol") == [("合约",)] * 3


def test_store_rejects_table_with_different_partitioning(spark, tmp_path):
    make_stored_df(spark, BAR, [row()]).write.partitionBy("exchange").parquet(
        str(tmp_path / "bars")
    )
    with pytest.raises(ValueError, match="not partitioned by"):
        MarketStore(spark, str(tmp_path))


def test_row_ids_increase_across_saves_even_if_counter_file_is_empty(spark, store):
    store.ticks.append(make_stored_df(spark, TICK, [row(1), row(2)]))
    store.ticks.save_feed(feed(spark, TICK, [row(4, batch_id=2), row(3)]))
    Path(store.root, "next_row_id/ticks").write_text("")
    MarketStore(spark, store.root).ticks.save(
        feed(spark, TICK, [row(5)]).drop("record_id")
    )
    assert values(store.ticks.rows(), "row_id", "datetime") == [
        (n, at(n + 1)) for n in range(5)
    ]


def test_exchange_validation_supports_large_code_lists(spark, store):
    codes = exchange_codes(
        spark.range(10_001).selectExpr("concat('X', id) AS exchange")
    )
    records = [
        row(batch_id=n, exchange=code)
        for n, code in enumerate(("X10000", "X10001", None))
    ]
    report = store.ticks.save_feed(feed(spark, TICK, records), codes)
    assert values(report.refusals) == [(1, "exchange"), (2, "exchange")]
    assert values(report.added, "exchange") == [("X10000",)]
    assert store.ticks.unknown_series(codes).isEmpty()


def test_erase_preserves_unaffected_files_and_allows_reinsert(spark, store):
    store.ticks.save(feed(spark, TICK, [row(1), row(2), row(2, symbol="B")]))
    store.ticks.save(feed(spark, TICK, [row(3)]))
    store.ticks.save(feed(spark, TICK, [row(4, price=None)]))
    files_before = list_data_files(f"{store.root}/ticks")
    assert [
        store.ticks.erase("A", "EAST", start=at(2), end=at(3)) for _ in range(2)
    ] == [2, 0]
    assert len(files_before & list_data_files(f"{store.root}/ticks")) == 2
    assert values(store.ticks.overview_of("A", "EAST")) == [
        ("A", "EAST", 1, at(1), at(4))
    ]
    assert store.ticks.save(feed(spark, TICK, [row(1), row(2)])).count() == 1


@pytest.mark.parametrize(
    "statement", ["DELETE FROM bars", "INSERT INTO bars SELECT * FROM bars"]
)
def test_sql_rejects_write_statements_and_suggests_alternatives(store, statement):
    with pytest.raises(ValueError, match="save, delete or erase"):
        store.sql(statement)


def test_files_are_sorted_by_time_when_series_columns_are_literals(spark, store):
    unsorted_df = feed(spark, BAR, [row(minute * 37 % 101) for minute in range(101)])
    store.bars.save(
        unsorted_df.withColumns(dict(zip(BAR.series, map(F.lit, series(BAR)))))
    )
    (file,) = list_data_files(
        f"{store.root}/bars/bar_interval=1m/exchange=EAST/symbol=A"
    )
    assert pq.ParquetFile(file).read()["datetime"].to_pylist() == [
        at(n) for n in range(101)
    ]


def test_compaction_rewrites_only_fragmented_series(spark, store):
    store.ticks.append(make_stored_df(spark, TICK, [row(2), row(symbol="WHOLE")]))
    store.ticks.append(make_stored_df(spark, TICK, [row(2), row(1, price=math.inf)]))
    rows_before = values(store.ticks.rows())
    unfragmented_files = list_data_files(
        f"{store.root}/ticks/exchange=EAST/symbol=WHOLE"
    )

    store.compact()
    files_after = list_data_files(store.root)
    assert values(store.ticks.rows()) == rows_before
    (merged_file,) = files_after - unfragmented_files
    assert pq.ParquetFile(merged_file).read()["datetime"].to_pylist() == [
        at(1),
        at(2),
        at(2),
    ]
    store.compact()
    assert list_data_files(store.root) == files_after


def test_sql_binds_parameters_safely_and_restores_temp_views(spark, store):
    injection = "x' OR '1'='1"
    store.bars.append(
        make_stored_df(
            spark, BAR, [row(0, symbol=injection), row(1, symbol=injection), row(1)]
        )
    )
    spark.range(5).createTempView("bars")
    result_df = store.sql(
        "SELECT datetime FROM bars WHERE symbol = :symbol AND datetime >= :since",
        {"symbol": injection, "since": datetime(2024, 11, 4, 1, 1, tzinfo=UTC)},
    )
    assert values(result_df) == [(at(1),)]
    assert spark.table("bars").count() == 5 and not spark.catalog.tableExists("ticks")
    spark.catalog.dropTempView("bars")


def test_rows_saved_after_returns_rows_added_since_row_id(spark, store):
    ticks = store.ticks
    ticks.append(make_stored_df(spark, TICK, [row(5, row_id=70), row(6, row_id=None)]))
    ticks.save(feed(spark, TICK, [row(1), row(5), row(9)]))
    ticks.compact()
    assert values(ticks.rows_saved_after(70), "datetime") == [(at(1),), (at(9),)]
    assert values(ticks.rows_saved_after(None), "row_id") == [(70,), (71,), (72,)]
