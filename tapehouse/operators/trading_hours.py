"""Check and align stored data against exchange trading hours.

``sessions`` has one row per ``session_id`` with its ``exchange``, ``trading_day``, ``open_time``
(inclusive) and ``close_time`` (exclusive). Sessions may overlap. The calendar is first split into
disjoint intervals and indexed by day, so that each bar or tick is joined to only the few intervals
on its own day rather than to the whole calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions import times
from tapehouse.functions.measures import all_finite, all_positive, as_double
from tapehouse.operators.keyed import LookupTable, first_per_key
from tapehouse.operators.ordering import with_lead, with_lag
from tapehouse.operators.resampling import ohlc_aggregates
from tapehouse.schema import BAR_PRICES, INSTRUMENT_KEY, TICK

_EXCHANGE_DAY_KEY = ("exchange", "day")
_IN_INTERVAL_CONDITION = "since <= datetime AND datetime < until"


def find_off_session_ticks(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return ticks outside all sessions, each with the previous close and next open time."""
    calendar_bounds = _get_calendar_bounds(sessions)
    running_window = Window.partitionBy("exchange").orderBy("since")
    lookahead_window = Window.partitionBy("exchange").orderBy(F.desc("since"))
    lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)
    intervals = _split_overlapping_intervals(_sessions_to_intervals(sessions)).select(
        "exchange",
        "since",
        "until",
        "depth",
        F.max(F.when(F.col("closes"), F.col("since")))
        .over(running_window)
        .alias("previous_close"),
        F.min(F.when(F.col("opens"), F.col("since")))
        .over(lookahead_window)
        .alias("next_open"),
    )
    leading_intervals = calendar_bounds.table.selectExpr(
        "exchange", "begins AS until", "first_open AS next_open"
    )
    closed_intervals = intervals.filter("depth = 0").unionByName(
        leading_intervals, allowMissingColumns=True
    )
    # The first and last off-session intervals are unbounded; index them by the calendar's boundary days.
    days = F.expr("sequence(to_date(nvl(since, until)), to_date(nvl(until, since)))")
    closed_intervals_by_day = LookupTable(
        closed_intervals.withColumn("day", F.explode(days)), _EXCHANGE_DAY_KEY
    )

    keyed_ticks = calendar_bounds.attach(ticks.select("row_id", *TICK.key), "left")
    keyed_ticks = keyed_ticks.withColumn(
        "day", F.to_date(F.least(F.greatest("datetime", "begins"), "ends"))
    )
    in_interval = (
        "nvl(since <= datetime, until IS NOT NULL) AND nvl(datetime < until, true)"
    )
    return (
        closed_intervals_by_day.attach(keyed_ticks, "left")
        .filter(f"begins IS NULL OR ({in_interval})")
        .select("row_id", *TICK.key, "previous_close", "next_open")
    )


def compute_session_coverage(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute tick coverage for each session in a series' time range, including empty sessions."""
    tick_keys = ticks.select(*TICK.key)
    lagged_ticks = with_lag(
        tick_keys.distinct(),
        INSTRUMENT_KEY,
        ["datetime"],
        sized_like=ticks,
        time_before="datetime",
    )
    sessions_by_day = _index_intervals_by_day(_sessions_to_intervals(sessions))

    previous_time = F.when(F.col("time_before") >= F.col("since"), F.col("time_before"))
    same_minute = _truncate_to_minute(previous_time).eqNullSafe(
        _truncate_to_minute("datetime")
    )
    session_stats = (
        _join_containing_intervals(lagged_ticks, sessions_by_day)
        .groupBy(*INSTRUMENT_KEY, "session_id")
        .agg(
            F.count("*").alias("tick_times"),
            F.count_if(~same_minute).alias("active_minutes"),
            F.max(
                times.micros_between(F.coalesce(previous_time, "since"), "datetime")
            ).alias("pause"),
            F.max("datetime").alias("last_tick"),
        )
    )
    spans = tick_keys.groupBy(*INSTRUMENT_KEY).agg(
        F.min("datetime").alias("span_start"),
        _add_microsecond(F.max("datetime")).alias("span_end"),
    )
    expected_sessions = _join_overlapping_intervals(
        spans, sessions_by_day, _get_calendar_bounds(sessions)
    ).filter("day = to_date(greatest(since, span_start))")
    closing_gap_us = times.micros_between(F.coalesce("last_tick", "since"), "until")
    return (
        expected_sessions.join(session_stats, [*INSTRUMENT_KEY, "session_id"], "left")
        .select(
            *INSTRUMENT_KEY,
            "session_id",
            "trading_day",
            "tick_times",
            "active_minutes",
            F.greatest("pause", closing_gap_us).alias("longest_silence_us"),
        )
        .fillna(0)
    )


def detect_bar_gaps(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find consecutive missing trading minutes between each minute series' first and last bar.

    A gap continues across session breaks, nights and bars that are not on a trading minute. Missing
    minutes are counted, not enumerated, so a long outage costs no more than a short one.
    """
    open_intervals_by_day = _index_open_intervals_by_day(sessions)
    bar_keys = _filter_minute_bars(bars).select(*TICK.key)
    aligned_bars = _join_containing_intervals(
        bar_keys.filter(F.col("datetime") == _truncate_to_minute("datetime")),
        open_intervals_by_day,
    )
    sentinel_times = F.array(
        F.min("datetime") - times.microseconds(1), _add_microsecond(F.max("datetime"))
    )
    sentinel_rows = bar_keys.groupBy(*INSTRUMENT_KEY).agg(
        F.explode(sentinel_times).alias("datetime")
    )
    boundaries = aligned_bars.select(*TICK.key).union(sentinel_rows).distinct()

    spans = with_lag(
        boundaries,
        INSTRUMENT_KEY,
        ["datetime"],
        sized_like=bar_keys,
        span_start=_add_microsecond("datetime"),
    ).withColumnRenamed("datetime", "span_end")
    missing_ranges = _get_trading_minute_ranges(
        spans.filter("span_start IS NOT NULL"),
        open_intervals_by_day,
        _get_calendar_bounds(sessions),
    )
    minute_count = (F.col("last_minute") - F.col("first_minute")).cast(
        "bigint"
    ) / times.MINUTE + 1
    gaps = missing_ranges.groupBy(*INSTRUMENT_KEY, "span_end").agg(
        F.min("first_minute").alias("gap_start"),
        F.max("last_minute").alias("gap_end"),
        F.sum(minute_count.cast("bigint")).alias("missing_bars"),
    )
    return gaps.drop("span_end")


def align_closes(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Align each minute series to its exchange's trading minutes, forward-filling the close."""
    closes = first_per_key(_filter_minute_bars(bars), TICK.key).filter(
        all_finite("close_price")
    )
    closes_with_next_time = with_lead(
        closes, INSTRUMENT_KEY, ["datetime"], sized_like=bars, next_time="datetime"
    )
    spans = closes_with_next_time.select(
        *INSTRUMENT_KEY,
        "close_price",
        F.col("datetime").alias("span_start"),
        F.coalesce("next_time", _add_microsecond("datetime")).alias("span_end"),
    )
    minute_ranges = _get_trading_minute_ranges(
        spans, _index_open_intervals_by_day(sessions), _get_calendar_bounds(sessions)
    )
    elapsed_seconds = (F.col("last_minute") - F.col("first_minute")).cast("bigint")
    offsets = F.explode(F.sequence(F.lit(0), elapsed_seconds, F.lit(times.MINUTE)))
    return (
        minute_ranges.withColumn("offset", offsets)
        .withColumn("datetime", F.col("first_minute") + times.seconds(F.col("offset")))
        .selectExpr(
            *TICK.key,
            "close_price",
            "span_start AS source_time",
            "span_start < datetime AS carried",
        )
    )


def infer_timezone_shifts(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find each minute series' whole-hour shift (-12 to 12) that maximizes bars in trading hours.

    The calendar is shifted rather than the bars: each interval gets a bitmask of the shifts that
    place it in trading hours, so each bar is looked up once instead of 25 times.
    """
    shifts = sorted(range(-12, 13), key=lambda hours: (abs(hours), -hours))
    offset = times.seconds(F.col("hours") * times.HOUR)
    shifted_intervals = (
        _get_open_intervals(sessions)
        .select("*", F.posexplode(F.lit(shifts)).alias("bit", "hours"))
        .withColumns(
            {"since": F.col("since") - offset, "until": F.col("until") - offset}
        )
    )
    masks_by_day = _index_intervals_by_day(
        _split_overlapping_intervals(
            shifted_intervals, F.expr("shiftleft(1L, bit)")
        ).filter("depth > 0")
    )

    bar_keys = _filter_minute_bars(bars).select(*TICK.key).distinct()
    match_counts_sql = ", ".join(
        f"sum(bit_get(depth, {bit}))" for bit in range(len(shifts))
    )
    match_counts = (
        _join_containing_intervals(bar_keys, masks_by_day)
        .groupBy(*INSTRUMENT_KEY)
        .agg(F.expr(f"array({match_counts_sql}) AS fits"))
    )
    best_shift = F.get(
        F.lit(shifts), F.array_position("fits", F.array_max("fits")).cast("int") - 1
    )
    return (
        bar_keys.groupBy(*INSTRUMENT_KEY)
        .agg(F.count("*").alias("bar_times"))
        .join(match_counts, list(INSTRUMENT_KEY), "left")
        .select(
            *INSTRUMENT_KEY,
            "bar_times",
            F.col("fits")[0].alias("fit_now"),
            F.array_max("fits").alias("fit_best"),
            best_shift.alias("shift_hours"),
        )
        .fillna(0)
    )


def build_trading_day_bars(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate minute bars into daily bars, assigning night sessions to their trading day."""
    session_intervals = _sessions_to_intervals(sessions)
    interval_starts = _get_open_intervals(sessions).selectExpr(
        "exchange", "since AS datetime", "until AS ends"
    )
    trading_day_intervals = (
        _join_containing_intervals(
            interval_starts, _index_intervals_by_day(session_intervals)
        )
        .groupBy("exchange", "datetime", "ends")
        .agg(F.min_by("trading_day", "session_id").alias("trading_day"))
        .withColumnsRenamed({"datetime": "since", "ends": "until"})
    )
    minute_bars = first_per_key(_filter_minute_bars(bars), TICK.key).filter(
        all_finite(*BAR_PRICES)
    )
    volume = F.when(all_positive("volume"), as_double("volume")).otherwise(0.0)
    return (
        _join_containing_intervals(
            minute_bars, _index_intervals_by_day(trading_day_intervals)
        )
        .groupBy(*INSTRUMENT_KEY, "trading_day")
        .agg(
            *ohlc_aggregates(),
            F.sum(volume).alias("volume"),
            F.try_divide(F.sum(volume * as_double("close_price")), F.sum(volume)).alias(
                "vwap"
            ),
            F.count("*").alias("source_bars"),
        )
    )


def _filter_minute_bars(bars: DataFrame) -> DataFrame:
    return bars.filter("bar_interval = '1m'")


def _truncate_to_minute(timestamp: Column | str) -> Column:
    return times.period_start(timestamp, times.MINUTE)


def _add_microsecond(timestamp: Column | str) -> Column:
    return (
        F.col(timestamp) if isinstance(timestamp, str) else timestamp
    ) + times.microseconds(1)


def _sessions_to_intervals(sessions: DataFrame) -> DataFrame:
    return sessions.withColumnsRenamed({"open_time": "since", "close_time": "until"})


def _split_overlapping_intervals(
    intervals: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Split each exchange's timeline at every boundary; ``depth`` sums the overlapping weights.

    ``opens`` and ``closes`` flag the events at a segment's start. The last segment is unbounded.
    """
    weighted = intervals.withColumn(
        "weight", F.when(F.expr("since < until"), weight).otherwise(0)
    )
    boundary_events = weighted.selectExpr(
        "exchange",
        "stack(2, since, weight, true, until, -weight, false) AS (since, step, opens)",
    )
    boundaries = boundary_events.groupBy("exchange", "since").agg(
        F.sum("step").alias("step"),
        F.bool_or("opens").alias("opens"),
        F.bool_or(~F.col("opens")).alias("closes"),
    )
    running_window = Window.partitionBy("exchange").orderBy("since")
    return boundaries.withColumns(
        {
            "until": F.lead("since").over(running_window),
            "depth": F.sum("step").over(running_window),
        }
    ).drop("step")


def _get_open_intervals(sessions: DataFrame) -> DataFrame:
    return (
        _split_overlapping_intervals(_sessions_to_intervals(sessions))
        .filter("depth > 0")
        .select("exchange", "since", "until")
    )


def _index_intervals_by_day(intervals: DataFrame) -> LookupTable:
    """Index each interval by exchange and by every calendar day it overlaps."""
    last_day = F.to_date(F.col("until") - times.microseconds(1))
    days = F.explode(F.sequence(F.to_date("since"), last_day))
    return LookupTable(
        intervals.filter("since < until").withColumn("day", days), _EXCHANGE_DAY_KEY
    )


def _index_open_intervals_by_day(sessions: DataFrame) -> LookupTable:
    return _index_intervals_by_day(_get_open_intervals(sessions))


def _get_calendar_bounds(sessions: DataFrame) -> LookupTable:
    """Return the start, end and first open time of each exchange's calendar."""
    calendar_bounds = sessions.groupBy("exchange").agg(
        F.min(F.least("open_time", "close_time")).alias("begins"),
        F.max(F.greatest("open_time", "close_time")).alias("ends"),
        F.min("open_time").alias("first_open"),
    )
    return LookupTable(calendar_bounds, ["exchange"])


def _join_containing_intervals(
    df: DataFrame, intervals_by_day: LookupTable
) -> DataFrame:
    """Join each row to the intervals that contain its ``datetime``."""
    return intervals_by_day.attach(df.withColumn("day", F.to_date("datetime"))).filter(
        _IN_INTERVAL_CONDITION
    )


def _join_overlapping_intervals(
    spans: DataFrame, intervals_by_day: LookupTable, calendar_bounds: LookupTable
) -> DataFrame:
    """Join each span (end exclusive) to the intervals it overlaps, with one row per shared day."""
    first_day = F.to_date(F.greatest("span_start", "begins"))
    last_day = F.to_date(F.least("span_end", "ends"))
    spans_in_calendar = calendar_bounds.attach(spans).filter(
        "span_start < ends AND begins < span_end"
    )
    spans_by_day = spans_in_calendar.withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    return intervals_by_day.attach(spans_by_day).filter(
        "since < span_end AND span_start < until"
    )


def _get_trading_minute_ranges(
    spans: DataFrame, open_intervals_by_day: LookupTable, calendar_bounds: LookupTable
) -> DataFrame:
    """Return each span's trading minutes as disjoint ``first_minute`` to ``last_minute`` ranges."""

    def get_minute_before(timestamp: Column) -> Column:
        return _truncate_to_minute(timestamp - times.microseconds(1))

    midnight = F.col("day").cast("timestamp_ntz")
    start = F.greatest("span_start", "since", midnight)
    end = F.least("span_end", "until", midnight + times.seconds(times.DAY))
    has_minute_boundary = get_minute_before(F.col("span_end")) >= F.col("span_start")
    range_columns = {
        "first_minute": get_minute_before(start) + times.seconds(times.MINUTE),
        "last_minute": get_minute_before(end),
    }
    overlaps = _join_overlapping_intervals(
        spans.filter(has_minute_boundary), open_intervals_by_day, calendar_bounds
    )
    return overlaps.withColumns(range_columns).filter("first_minute <= last_minute")
