"""Test the outputs that built-in jobs write in addition to the rows they return."""

from __future__ import annotations

from tapehouse import BAR, MarketStore
from tapehouse.operators.overviews import compute_overview
from tapehouse.plans import feed_checks, maintenance, storing, studies
from tapehouse.sources.inputs import InputTables
from tests.builders import values
from tests.compare import assert_same_rows


def assert_store_holds(store: MarketStore, expected_bars) -> None:
    stored_bars = store.bars.rows()
    assert_same_rows(
        stored_bars.select(*BAR.columns).toArrow(),
        expected_bars.select(*BAR.columns).toArrow(),
    )
    assert (
        values(store.bars.overview())
        == values(compute_overview(stored_bars, BAR, "stored_rows"))
        != []
    )


def test_resampled_bars_are_saved(spark, awkward_dir, tmp_path):
    resampled_bars = studies.resample_bars(spark, awkward_dir, root=str(tmp_path))
    assert_store_holds(MarketStore(spark, str(tmp_path)), resampled_bars)


def test_converted_bars_are_saved_in_target_timezone(spark, awkward_dir, tmp_path):
    converted_bars = maintenance.rezone_bars(spark, awkward_dir, root=str(tmp_path))
    assert_store_holds(
        MarketStore(spark, str(tmp_path), zone="America/New_York"), converted_bars
    )


def test_invalid_record_quarantines_entire_batch(spark, awkward_dir, tmp_path):
    invalid_df = feed_checks.validate_feeds(spark, awkward_dir, str(tmp_path)).filter(
        "kind = 'bar'"
    )
    rejected_df = (
        InputTables(spark, awkward_dir)
        .feed(BAR)
        .join(invalid_df, "batch_id", "left_semi")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "bars"))
    assert values(quarantined_df, "record_id") == values(rejected_df, "record_id") != []


def test_tick_overview_reports_series_with_unknown_codes(spark, awkward_dir, tmp_path):
    report_path = str(tmp_path / "unknown")
    exchange_codes = InputTables(spark, awkward_dir).exchange_codes()
    listed_series = values(
        storing.list_tick_overview(spark, awkward_dir, report_path),
        "symbol",
        "exchange",
    )
    unknown_series = [
        (symbol, code)
        for symbol, code in listed_series
        if code not in exchange_codes or not symbol
    ]
    assert (
        values(spark.read.parquet(report_path), "symbol", "exchange")
        == unknown_series
        != []
    )


def test_backtests_write_all_fills_and_per_bar_equity(spark, awkward_dir, tmp_path):
    results = studies.sweep_backtests(
        spark, awkward_dir, [2, 3], 0.01, str(tmp_path)
    ).collect()
    fills, equity = (
        spark.read.parquet(str(tmp_path / name)) for name in ("fills", "equity")
    )
    assert fills.count() == sum(run.fill_count for run in results) > 0
    short_lookback_keys, long_lookback_keys = (
        values(equity.filter(f"lookback = {n}"), *BAR.key) for n in (2, 3)
    )
    assert (
        short_lookback_keys == long_lookback_keys
        and len(short_lookback_keys) > fills.count() / 2
    )
