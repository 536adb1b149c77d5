"""Serve load requests and order stored data for backtest replay.

A request has a ``request_id``, a ``kind``, a series key, and ``range_start`` and ``range_end`` in
the caller's local time at ``utc_offset_minutes``. A null offset means storage time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import times
from tapehouse.functions.measures import all_valid_prices
from tapehouse.operators.keyed import LookupTable, first_per_key
from tapehouse.operators.overviews import union_bars_and_ticks
from tapehouse.operators.time_joins import asof_join, lookback_join, range_join
from tapehouse.schema import (
    BAR,
    BAR_SECONDS,
    DEFAULT_ZONE,
    INSTRUMENT_KEY,
    OVERVIEW_VALUE_COLUMNS,
    TICK,
    TIME_ORDER,
    DatasetKind,
)

# Gateway name assigned to loaded rows in place of the gateway that originally delivered them.
STORE_GATEWAY = "DB"
REPLAY_ORDER = ("known_at", "kind", "row_id")
RANGE_COLUMNS = ("range_start", "range_end")

# Takes a DataFrame of series and the names of its start and end columns, and reads the rows in
# those ranges. It may return a superset, but should prune as much as possible.
RowSource = Callable[[DataFrame, tuple[str, str]], DataFrame]


def with_storage_bounds(requests: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Convert request bounds to storage time so they are comparable with stored timestamps."""
    storage_bounds = {
        bound: times.from_utc_offset(bound, "utc_offset_minutes", zone)
        for bound in ("range_start", "range_end")
    }
    return requests.withColumns(storage_bounds).drop("utc_offset_minutes")


def prepare_requests(
    requests: DataFrame, kind: DatasetKind, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Filter requests to ``kind`` and convert their bounds to storage time."""
    return with_storage_bounds(requests.filter(F.col("kind") == kind.name), zone)


def with_load_metadata(df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add the timestamp in epoch microseconds and the gateway name to loaded rows."""
    epoch_us = F.unix_micros(times.from_storage_time("datetime", zone))
    return df.withColumns({"epoch_us": epoch_us, "gateway_name": F.lit(STORE_GATEWAY)})


def load_ranges(
    source: RowSource, requests: DataFrame, kind: DatasetKind, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Load the rows within the bounds of each request of ``kind``, numbered oldest first."""
    kind_requests = prepare_requests(requests, kind, zone)
    matched = range_join(
        source(kind_requests, RANGE_COLUMNS), kind_requests, kind.series
    )
    return with_load_metadata(
        matched.selectExpr("request_id", "seq_no", *kind.columns), zone
    )


def load_warmup_rows(
    source: RowSource,
    requests: DataFrame,
    kind: DatasetKind,
    count: int = 20,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Load the last ``count`` rows before each requested range to warm up strategy indicators."""
    kind_requests = prepare_requests(requests, kind, zone)
    matched = lookback_join(
        _load_history(source, kind_requests, "range_start"),
        kind_requests,
        kind.series,
        count,
    )
    return matched.select(
        "request_id", "rows_back", "row_id", "datetime", *kind.measures
    )


def load_rows_as_of(
    source: RowSource, requests: DataFrame, kind: DatasetKind, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each request's latest valid price as of ``range_end``, and its age.

    Tick results also include the best bid and ask.
    """
    probes = prepare_requests(requests, kind, zone).selectExpr(
        "request_id", *kind.series, "range_end AS as_of"
    )
    quote_columns = [
        name for name in ("bid_price_1", "ask_price_1") if name in kind.columns
    ]
    valid_prices = (
        _load_history(source, probes, "as_of")
        .filter(all_valid_prices(kind.price))
        .select(*kind.series, "row_id", "datetime", kind.price, *quote_columns)
    )
    age = times.micros_between("latest.datetime", "as_of")
    return asof_join(
        probes, valid_prices, kind.series, F.col("as_of"), "request_id"
    ).select("request_id", "as_of", "latest.*", age.alias("age_us"))


def _load_history(source: RowSource, requests: DataFrame, end_column: str) -> DataFrame:
    """Load each requested series' full history up to ``end_column``, as lookback is unbounded."""
    epoch_start = times.period_start_from_number(0, times.MINUTE)
    return source(
        requests.withColumn("_beginning", epoch_start), ("_beginning", end_column)
    )


def join_closing_quotes(
    bars: DataFrame, ticks: DataFrame, max_age_seconds: int = 300
) -> DataFrame:
    """Join each minute bar to the last two-sided quote before its end, nulling stale quotes."""
    bar_columns = ("row_id", *INSTRUMENT_KEY, "datetime", "close_price")
    probes = bars.filter("bar_interval = '1m'").select(*bar_columns)
    quote_columns = ("bid_price_1", "ask_price_1")
    quotes = ticks.filter(all_valid_prices(*quote_columns)).select(
        *INSTRUMENT_KEY, *TIME_ORDER, *quote_columns
    )
    bar_end = F.col("datetime") + times.seconds(BAR_SECONDS["1m"])
    is_fresh = F.col("latest.datetime") >= bar_end - times.seconds(max_age_seconds)
    return (
        asof_join(
            probes, quotes, INSTRUMENT_KEY, bar_end - times.microseconds(1), "row_id"
        )
        .withColumn("latest", F.when(is_fresh, F.col("latest")))
        .selectExpr(
            *bar_columns,
            "latest.datetime AS quote_time",
            *(f"latest.{name}" for name in quote_columns),
        )
    )


def join_request_overviews(
    requests: DataFrame, bar_overview: DataFrame, tick_overview: DataFrame
) -> DataFrame:
    """Left join each request to its series' overview row, flagging matches with ``listed``."""
    overviews = union_bars_and_ticks(bar_overview, tick_overview)
    overviews = overviews.select(
        "kind", *BAR.series, F.lit(True).alias("listed"), *OVERVIEW_VALUE_COLUMNS
    )
    interval = F.when(F.col("kind") == TICK.name, "").otherwise(F.col("bar_interval"))
    return (
        LookupTable(overviews, ["kind", *BAR.series])
        .attach(requests.withColumn("bar_interval", interval), "left")
        .withColumn("listed", F.isnotnull("listed"))
    )


def find_missing_ranges(
    requests: DataFrame,
    bar_overview: DataFrame,
    tick_overview: DataFrame,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return the parts of each request outside the overview's time range, which need a backfill.

    ``side`` is ``before`` or ``after`` that range, or ``all`` if the series has no valid range.
    """
    requests = with_storage_bounds(requests, zone).filter(
        F.col("kind").isin(BAR.name, TICK.name) & F.expr("range_start <= range_end")
    )
    candidate_ranges_sql = """stack(3,
        'all', NOT has_span, range_start, range_end,
        'before', has_span AND range_start < start_time, range_start, least(range_end, start_time),
        'after', has_span AND range_end > end_time, greatest(range_start, end_time), range_end
    ) AS (side, needed, fetch_start, fetch_end)"""
    return (
        join_request_overviews(requests, bar_overview, tick_overview)
        .withColumn("has_span", F.expr("(start_time <= end_time) IS TRUE"))
        .selectExpr("request_id", candidate_ranges_sql)
        .filter("needed")
        .drop("needed")
    )


def build_replay_events(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Deduplicate bars and ticks by key and union them into replay events.

    Sorting by ``REPLAY_ORDER`` orders events by when they became available. A bar is available at
    its end time and precedes a tick with the same timestamp, which belongs to the next bar.
    """

    def to_events(df: DataFrame, kind: DatasetKind, known_at: Column) -> DataFrame:
        return first_per_key(df, kind.key).select(
            known_at.alias("known_at"),
            "row_id",
            *INSTRUMENT_KEY,
            F.col(kind.price).alias("price"),
        )

    bars = bars.filter(F.col("bar_interval").isin(*BAR_SECONDS))
    bar_end = F.col("datetime") + times.seconds(
        times.bar_length_seconds("bar_interval")
    )
    events = union_bars_and_ticks(
        to_events(bars, BAR, bar_end), to_events(ticks, TICK, F.col("datetime"))
    )
    return events.select(*REPLAY_ORDER, *INSTRUMENT_KEY, "price")
