"""Test reports on small inputs against hand-calculated expected values."""

from __future__ import annotations

import math

import pytest

from tapehouse import BAR, TICK
from tapehouse.operators import (
    backtests,
    bar_studies,
    feed_reports,
    loading,
    overviews,
    quality,
    resampling,
    tick_studies,
    trading_hours,
)
from tapehouse.schema import BAR_PRICES
from tapehouse.sources.inputs import SCHEMAS
from tests.builders import START, at, feed, row, make_stored_df, table, values

MICROS_PER_MINUTE = 60_000_000
TODAY = START.date()
MINUTES_PER_DAY = 24 * 60
MIDNIGHT_OFFSET_MINUTES = -9 * 60


@pytest.fixture
def sessions(spark):
    """Return two trading sessions covering minutes 0 to 2 and 10 to 12."""
    session_rows = [
        row(
            session_id=start,
            trading_day=TODAY,
            open_time=at(start),
            close_time=at(start + 3),
        )
        for start in (0, 10)
    ]
    return table(spark, session_rows, SCHEMAS["trading_sessions"])


def bar(minute: float, *prices: float, **overrides: object) -> dict:
    return row(minute, volume=1.0, **dict(zip(BAR_PRICES, prices))) | overrides


def make_quote(
    minute: float, bid: float | None, ask: float | None, **overrides: object
) -> dict:
    return row(minute, bid_price_1=bid, ask_price_1=ask, **overrides)


def test_preview_assigns_each_record_to_one_category(spark):
    records = [
        row(1),
        row(2),
        row(2),
        row(4),
        row(5, batch_id=2),
        row(batch_id=2, symbol=None),
    ]
    preview = feed_reports.preview_save(
        feed(spark, TICK, records), make_stored_df(spark, TICK, [row(1)]), TICK, None
    )
    assert values(preview) == [("A", "EAST", 5, 1, 1, 2, 1, at(2), at(4), False)]


def test_save_history_count_drops_to_number_of_priced_rows(spark):
    records = [
        row(1, price=None),
        row(2, price=None),
        row(2, batch_id=2),
        row(0, batch_id=2),
    ]
    assert values(
        feed_reports.simulate_save_history(feed(spark, BAR, records), BAR, None)
    ) == [
        (1, "A", "EAST", "1m", 2, 2, 2, at(1), at(2)),
        (2, "A", "EAST", "1m", 2, 1, 1, at(0), at(2)),
    ]


def test_batch_summary_flags_mixed_and_unsorted_batch(spark):
    records = feed(spark, TICK, [row(5, symbol="B"), row(2), row(2), row(1)])
    assert values(feed_reports.summarize_batches(records, TICK)) == [
        (1, "A", "EAST", 3, 2, at(1), at(2), False, 2, False),
        (1, "B", "EAST", 1, 1, at(5), at(5), True, 2, True),
    ]


def test_corrections_are_reported_only_if_different_after_float_cast(spark):
    records = feed(
        spark, BAR, [row(price=1 + 1e-12), row(price=2.0), row(1, price=3.0)]
    )
    result = feed_reports.report_ignored_corrections(
        records, make_stored_df(spark, BAR, [row()]), BAR
    )
    assert values(result) == [(1, "close_price", 0, "A", "EAST", "1m", at(0), 1.0, 2.0)]


def test_distinct_ticks_with_same_timestamp_count_as_data_loss(spark):
    records = feed(spark, TICK, [row(), row(), row(price=2.0), row(price=None), row(1)])
    assert values(feed_reports.report_timestamp_collisions(records, TICK)) == [
        ("A", "EAST", 5, 2, 1, 2, 1, 3)
    ]


def test_lateness_is_measured_against_earlier_batches(spark):
    records = feed(
        spark, TICK, [row(9), row(5), *(row(n, batch_id=2) for n in (9, 7, 3))]
    )
    expected = [("A", "EAST", 5, 2, 2, 1, 6 * MICROS_PER_MINUTE)]
    assert values(feed_reports.report_late_arrivals(records, TICK)) == expected


def test_gateways_are_compared_on_shared_ticks(spark):
    records = [
        *(row(minute, gateway_name="X", local_time=at(5)) for minute in (0, 1, 2)),
        row(0, gateway_name="Y", local_time=at(6), price=2.0),
        row(1, gateway_name="Y", local_time=at(5), price=None),
    ]
    result = feed_reports.compare_gateways(feed(spark, TICK, records))
    assert values(result) == [("EAST", "X", "Y", 2, 1, 1, 0)]


def test_gap_spans_session_break_and_closes_are_forward_filled(spark, sessions):
    bars = make_stored_df(spark, BAR, [row(1, price=5.0), row(11, price=6.0)])
    assert values(trading_hours.detect_bar_gaps(bars, sessions)) == [
        ("A", "EAST", at(2), at(10), 2)
    ]
    panel = trading_hours.align_closes(bars, sessions)
    assert values(panel, "datetime", "close_price", "carried") == [
        (at(1), 5.0, False),
        (at(2), 5.0, True),
        (at(10), 5.0, True),
        (at(11), 6.0, False),
    ]


def test_tick_at_close_time_is_outside_session(spark, sessions):
    ticks = make_stored_df(spark, TICK, [row(0), row(0.5), row(3), row(20)])
    assert values(trading_hours.find_off_session_ticks(ticks, sessions)) == [
        (2, "A", "EAST", at(3), at(3), at(10)),
        (3, "A", "EAST", at(20), at(13), None),
    ]
    assert values(trading_hours.compute_session_coverage(ticks, sessions)) == [
        ("A", "EAST", 0, TODAY, 2, 1, 2.5 * MICROS_PER_MINUTE),
        ("A", "EAST", 10, TODAY, 0, 0, 3 * MICROS_PER_MINUTE),
    ]


def test_hourly_bar_reconciliation_checks_each_ohlc_price(spark):
    bars = [
        bar(0, 2, 5, 1, 3),
        bar(59, 3, 4, 2, 4),
        bar(0, 2, 4, 1, 4, bar_interval="1h"),
    ]
    result = quality.reconcile_hourly_bars(
        make_stored_df(spark, BAR, [*bars, bar(60, 9, 9, 9, 9)])
    )
    assert values(result) == [
        ("A", "EAST", at(0), 2, True, False, True, True, 1.0, 2.0)
    ]


def test_ticks_are_reconciled_against_minute_bars(spark):
    bars = make_stored_df(spark, BAR, [bar(0, 2, 3, 2, 3), bar(1, 2, 1, 2, 2)])
    ticks = [
        row(2),
        row(1),
        *(row(0.5, price=price) for price in (4.0, 1.0, 2.0, 3.0, 0.0)),
    ]
    result = quality.reconcile_ticks(make_stored_df(spark, TICK, ticks), bars)
    assert values(result) == [("A", "EAST", TODAY, 6, 1, 1, 1, 1, 2)]


def test_limit_episode_ends_on_long_gap_or_price_change(spark):
    price_points = ((0, 9.0), (5, 9.0), (11, 9.0), (12, 8.0), (13, 9.0))
    ticks = make_stored_df(
        spark,
        TICK,
        [row(minute, price=price, limit_up=9.0) for minute, price in price_points],
    )
    result = values(
        tick_studies.find_limit_episodes(ticks),
        "first_row_id",
        "end_time",
        "tick_count",
    )
    assert result == [(0, at(5), 2), (2, at(11), 1), (4, at(13), 1)]


def test_turnover_share_is_relative_to_total_turnover(spark):
    turnovers = {"C": 3.0, "B": 3.0, "A": 2.0}
    daily_bars = [
        row(-540, symbol=s, turnover=t, bar_interval="d") for s, t in turnovers.items()
    ]
    top_ranked = bar_studies.rank_by_turnover(
        make_stored_df(spark, BAR, daily_bars), count=2
    )
    result = values(top_ranked, "rank_no", "symbol", "turnover_share")
    assert result == [(1, "B", 0.375), (2, "C", 0.375)]


def test_overview_audit_reports_status_of_each_series(spark):
    ticks = make_stored_df(
        spark, TICK, [row(symbol=name) for name in ("ok", "count", "span", "missing")]
    )
    overview_stats = {"ok": (1, 0), "count": (2, 0), "span": (1, 1), "orphan": (1, 0)}
    overview_rows = [
        row(symbol=name, overview_count=count, start_time=at(0), end_time=at(end))
        for name, (count, end) in overview_stats.items()
    ]
    audit = overviews.audit_overview(
        ticks, table(spark, overview_rows, TICK.overview_schema()), TICK
    )
    assert [
        symbol == status for symbol, status in values(audit, "symbol", "status")
    ] == [True] * 5


def test_breakout_fills_at_next_open_and_reverses_with_two_units(any_session):
    # The close of 12 breaks out upwards and 9 downwards. The last signal has no next bar to fill on.
    opens_and_closes = [
        (10, 10),
        (10, 11),
        (11, 12),
        (13, 15),
        (14, 9),
        (8, 7),
        (7, 20),
    ]
    bars = [row(n, open_price=o, price=c) for n, (o, c) in enumerate(opens_and_closes)]
    curves = backtests.compute_equity_curves(
        make_stored_df(any_session, BAR, bars), [2], fee_rate=0.125
    )
    assert values(
        backtests.extract_fills(curves), "datetime", "price", "traded", "fee"
    ) == [
        (at(3), 13, 1, 1.625),
        (at(5), 8, -2, 2.0),
    ]
    expected = [("A", "EAST", "1m", 2, 2, -1, 3.625, -20.625, 21.0)]
    assert values(backtests.summarize_runs(curves)) == expected


def test_trades_are_classified_by_quote_rule_then_tick_rule(spark):
    # (minute, cumulative volume, price, mid price): 1 unclassified, 2 bought, 4 sold, and a final
    # trade that comes too late to be counted.
    tick_data = [
        (0, 0, 10, 10),
        (0.25, 1, 10, 10),
        (0.5, 3, 12, 11),
        (1.5, 7, 11, 14),
        (2.75, 9, 9, 9),
    ]
    ticks = [
        row(
            minute, volume=volume, price=price, bid_price_1=mid - 1, ask_price_1=mid + 1
        )
        for minute, volume, price, mid in tick_data
    ]
    result = tick_studies.compute_trading_costs(make_stored_df(spark, TICK, ticks))
    assert values(result) == [("A", "EAST", TODAY, 3, 2, 4, 1, 2 * 2, 2 * 4 - 4 * 3)]


def test_bar_checks_report_each_fault_and_allow_negative_prices(spark):
    bars = [
        bar(0, -2, 0, -3, -1),
        bar(1, 2, math.nan, 1, 2),
        bar(2, 2, 3, 1, 4),
        bar(3.5, 2, 3, 1, 2, turnover=-1.0),
        bar(0, 2, 3, 1, 2),
        bar(MIDNIGHT_OFFSET_MINUTES, 2, 3, 1, 2, bar_interval="w"),
        bar(MIDNIGHT_OFFSET_MINUTES + MINUTES_PER_DAY, 2, 3, 1, 2, bar_interval="w"),
    ]
    assert values(
        quality.check_bars(make_stored_df(spark, BAR, bars)), "row_id", "fault"
    ) == [
        (1, "missing_price"),
        (2, "bad_range"),
        (3, "negative_amount"),
        (3, "off_grid"),
        (4, "repeated_key"),
        (6, "off_grid"),
    ]


def test_order_book_checks_report_each_fault_and_allow_missing_levels(spark):
    quotes_by_fault = {
        "no_book": make_quote(0, 0, None),
        "one_sided": make_quote(0, 1, math.inf),
        "crossed": make_quote(0, 3, 2),
        "locked": make_quote(0, 2, 2),
        "unordered": make_quote(0, 1, 2, ask_price_2=2),
        "negative_size": make_quote(0, 1, 2, bid_volume_5=-1),
        "outside_limits": make_quote(0, 1, 2, limit_down=1.5),
    }
    valid_quote = make_quote(0, -2, -1, bid_price_2=0, limit_up=0)
    result = quality.check_order_books(
        make_stored_df(spark, TICK, [*quotes_by_fault.values(), valid_quote])
    )
    assert values(result, "row_id", "fault") == list(enumerate(quotes_by_fault))


def test_spike_requires_neighbours_on_both_sides_and_deviation_over_ten_percent(spark):
    prices = [99, 10, 10, 11, 10, 10, 0, 12, 10, 10]
    ticks = make_stored_df(
        spark, TICK, [row(n, price=price) for n, price in enumerate(prices)]
    )
    assert values(quality.detect_price_spikes(ticks)) == [
        (7, "A", "EAST", at(7), 12, 10)
    ]


def test_rolling_stats_are_null_until_window_is_full(spark):
    bars = make_stored_df(
        spark, BAR, [row(n, price=price) for n, price in enumerate([1, 2, 0, 8])]
    )
    log_two = math.log(2)
    result = bar_studies.compute_rolling_stats(bars, length=2).drop(*BAR.series)
    assert values(result) == [
        (at(0), None, None, None, None, None),
        (at(1), pytest.approx(log_two), 1.5, 2, 1, None),
        (
            at(3),
            pytest.approx(2 * log_two),
            5,
            8,
            2,
            pytest.approx(log_two / math.sqrt(2)),
        ),
    ]


def test_three_bar_ema_uses_smoothing_factor_of_one_half(spark):
    bars = make_stored_df(
        spark,
        BAR,
        [row(0, price=8), row(1, price=4), row(1, price=99), row(2, price=2)],
    )
    result = values(bar_studies.compute_emas(bars, [3]), "datetime", "ema_3")
    assert result == [(at(n), pytest.approx(ema)) for n, ema in enumerate([8, 6, 4])]


def test_futures_roll_back_adjusts_only_earlier_closes(spark):
    # Daily (close, open interest) for each contract.
    contracts = {
        "cu2411": [(10, 5), (20, 4), (21, 1)],
        "cu2412": [(11, 5), (30, 6), (33, 9)],
    }
    bars = [
        row(
            MIDNIGHT_OFFSET_MINUTES + day * MINUTES_PER_DAY,
            symbol=symbol,
            bar_interval="d",
            price=close,
            open_interest=open_interest,
        )
        for symbol, daily_values in contracts.items()
        for day, (close, open_interest) in enumerate(daily_values)
    ]
    result = bar_studies.build_continuous_futures(make_stored_df(spark, BAR, bars))
    assert values(result, "adjusted_close", "symbol", "rolled") == [
        (pytest.approx(15), "cu2411", False),
        (30, "cu2412", True),
        (33, "cu2412", False),
    ]


def test_quotes_are_weighted_by_duration_capped_at_one_minute(spark):
    ticks = [
        make_quote(0, 99, 101, bid_volume_1=1, bid_volume_5=2, ask_volume_1=-5),
        make_quote(0.25, 101, 99),
        make_quote(0.5, 96, 104, bid_volume_1=6, ask_volume_2=3),
        make_quote(30, 1, 2),
    ]
    result = tick_studies.compute_book_liquidity(make_stored_df(spark, TICK, ticks))
    assert values(result) == [("A", "EAST", at(0), 90, (200 + 2 * 800) / 3, 5, 2)]


def test_infers_negative_timezone_shift_for_series_two_hours_late(spark, sessions):
    bars = make_stored_df(
        spark, BAR, [*map(row, (1, 120, 120, 131)), row(exchange="WEST")]
    )
    assert values(trading_hours.infer_timezone_shifts(bars, sessions)) == [
        ("A", "EAST", 3, 1, 2, -2),
        ("A", "WEST", 1, 0, 0, 0),
    ]


def test_daily_bar_aggregates_sessions_and_excludes_breaks(spark, sessions):
    bars = [bar(0, 2, 5, 1, 4), bar(5, 9, 9, 9, 9), bar(10, 4, 8, 3, 8, volume=3.0)]
    result = trading_hours.build_trading_day_bars(
        make_stored_df(spark, BAR, bars), sessions
    )
    assert values(result) == [("A", "EAST", TODAY, 2, 8, 1, 8, 4, (4 + 3 * 8) / 4, 2)]


def test_minute_bar_volume_sums_positive_cumulative_volume_deltas(spark):
    # (minute, price, cumulative volume). The volume resets at the fourth tick.
    tick_data = [
        (0, 5, 100),
        (0.5, 7, 103),
        (1, 6, 107),
        (1.25, 4, 2),
        (1.5, 0, 50),
        (1.75, 5, 3),
    ]
    ticks = [
        row(minute, price=price, volume=volume) for minute, price, volume in tick_data
    ]
    result = resampling.build_minute_bars(make_stored_df(spark, TICK, ticks))
    assert values(result, "datetime", "volume", *BAR_PRICES) == [
        (at(0), 3, 5, 7, 5, 7),
        (at(1), 5, 6, 6, 4, 5),
    ]


def test_hourly_resampling_excludes_minute_bars_with_missing_prices(spark):
    bars = [
        bar(0, 2, 5, 1, 3),
        bar(1, 9, 9, None, 9),
        bar(59, 3, 6, 2, 4),
        bar(60, 7, 7, 7, 7),
    ]
    result = resampling.resample(make_stored_df(spark, BAR, bars))
    assert values(
        result, "bar_interval", "datetime", "volume", *BAR_PRICES, "source_bars"
    ) == [
        ("1h", at(0), 2, 2, 6, 1, 4, 2),
        ("1h", at(60), 1, 7, 7, 7, 7, 1),
    ]


def test_missing_ranges_exclude_range_covered_by_overview(spark):
    requested_ranges = [
        ("A", 0, 30),
        ("A", 10, 20),
        ("A", 25, 30),
        ("B", 0, 5),
        ("B", 5, 0),
    ]
    requests = [
        row(
            request_id=n,
            kind="tick",
            symbol=symbol,
            range_start=at(start),
            range_end=at(end),
        )
        for n, (symbol, start, end) in enumerate(requested_ranges)
    ]
    result = loading.find_missing_ranges(
        table(spark, requests, SCHEMAS["load_requests"]),
        table(spark, [], BAR.overview_schema()),
        table(spark, [row(start_time=at(10), end_time=at(20))], TICK.overview_schema()),
    )
    assert values(result) == [
        (0, "after", at(20), at(30)),
        (0, "before", at(0), at(10)),
        (2, "after", at(25), at(30)),
        (3, "all", at(0), at(5)),
    ]


def test_bar_is_replayed_at_end_time_before_tick_with_same_timestamp(spark):
    bars = make_stored_df(spark, BAR, [row(0), row(0)])
    ticks = make_stored_df(spark, TICK, [row(1), row(0.5)])
    assert values(loading.build_replay_events(bars, ticks), *loading.REPLAY_ORDER) == [
        (at(0.5), "tick", 1),
        (at(1), "bar", 0),
        (at(1), "tick", 0),
    ]


def test_closing_quote_is_two_sided_fresh_and_before_bar_end(spark):
    ticks = [
        make_quote(0.5, 1, 2),
        make_quote(0.5, 3, 4),
        make_quote(0.75, 5, 0),
        make_quote(1, 6, 7),
    ]
    bars = make_stored_df(spark, BAR, map(row, (0, 5, 6)))
    result = loading.join_closing_quotes(bars, make_stored_df(spark, TICK, ticks))
    assert values(result, "datetime", "quote_time", "bid_price_1") == [
        (at(0), at(0.5), 1),
        (at(5), at(1), 6),
        (at(6), None, None),
    ]


def test_inventory_counts_each_instrument_once_per_subtotal(spark):
    bars = make_stored_df(
        spark, BAR, [row(0), row(1, price=None), row(2, bar_interval="1h")]
    )
    result = overviews.build_inventory(
        bars, make_stored_df(spark, TICK, [row(3), row(4, symbol="B")])
    )
    assert values(result.filter("detail < 2")) == [
        (0, "*", "*", "*", 4, 2, 5, 4, 2, at(0), at(4)),
        (1, "bar", "*", "*", 2, 1, 3, 2, 2, at(0), at(2)),
        (1, "tick", "*", "*", 2, 2, 2, 2, 1, at(3), at(4)),
    ]


def test_precision_loss_is_one_for_first_integer_not_representable_as_float32(spark):
    prices = 2.0**24 + 1, 0.5, 0, math.nan, 1e39
    records = feed(spark, BAR, [row(price=price) for price in prices])
    expected = [("EAST", "close_price", 3, 1, 1, 1 / (2**24 + 1))]
    assert values(feed_reports.report_precision_loss(records, BAR)) == expected
