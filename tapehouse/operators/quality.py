"""Data quality checks for stored values, which are not validated on save."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions import times
from tapehouse.functions.measures import (
    any_of,
    all_finite,
    all_positive,
    all_valid_prices,
    valid_price_or_null,
    as_double,
)
from tapehouse.operators.keyed import LookupTable, first_per_key
from tapehouse.operators.ordering import with_bounded_window
from tapehouse.operators.resampling import ohlc_aggregates
from tapehouse.schema import (
    AMOUNT_COLUMNS,
    ASK_PRICES,
    ASK_VOLUMES,
    BAR,
    BAR_PRICES,
    BID_PRICES,
    BID_VOLUMES,
    INSTRUMENT_KEY,
    TICK,
    TIME_ORDER,
)

# A KLL sketch of this size has a worst-case rank error of about 0.04 percent.
_SKETCH_SIZE = 8_192


def bar_value_checks() -> dict[str, Column]:
    """Return row-level violation predicates for bars. Zero and negative prices are allowed."""
    has_prices = all_finite(*BAR_PRICES)
    has_invalid_range = (F.col("high_price") < F.greatest(*BAR_PRICES)) | (
        F.col("low_price") > F.least(*BAR_PRICES)
    )
    aligned_time = times.period_start(
        "datetime", times.bar_length_seconds("bar_interval")
    )
    return {
        "missing_price": ~has_prices,
        "bad_range": has_prices & has_invalid_range,
        "negative_amount": F.least(*AMOUNT_COLUMNS) < 0,
        "off_grid": aligned_time != F.col("datetime"),
    }


def nullify_missing_prices(ticks: DataFrame) -> DataFrame:
    """Replace zero and non-finite placeholders in price and limit columns with null."""
    price_columns = (*BID_PRICES, *ASK_PRICES, "last_price", "limit_up", "limit_down")
    return ticks.withColumns(
        {name: valid_price_or_null(name) for name in price_columns}
    )


def order_book_checks() -> dict[str, Column]:
    """Return order book violation predicates. Missing prices must already be null."""
    bid = F.col(BID_PRICES[0])
    ask = F.col(ASK_PRICES[0])
    descending_pairs = (*pairwise(BID_PRICES), *pairwise(reversed(ASK_PRICES)))
    return {
        "no_book": bid.isNull() & ask.isNull(),
        "one_sided": bid.isNull() != ask.isNull(),
        "crossed": bid > ask,
        "locked": bid == ask,
        "unordered": any_of(
            F.expr(f"{upper} <= {lower}") for upper, lower in descending_pairs
        ),
        "negative_size": F.least(*BID_VOLUMES, *ASK_VOLUMES) < 0,
        "outside_limits": F.expr("last_price > limit_up OR last_price < limit_down"),
    }


def check_bars(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violation.

    For duplicate keys, all rows but the earliest are reported as ``repeated_key``.
    """
    duplicate_keys = (
        bars.groupBy(*BAR.key)
        .agg(F.min("row_id").alias("first_row"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    duplicates = (
        LookupTable(duplicate_keys, BAR.key).attach(bars).filter("row_id > first_row")
    )
    return _explode_violations(bars, bar_value_checks(), BAR.key).union(
        duplicates.selectExpr("row_id", "'repeated_key' AS fault", *BAR.key)
    )


def check_order_books(ticks: DataFrame) -> DataFrame:
    """Return one row per tick and order book violation."""
    return _explode_violations(
        nullify_missing_prices(ticks), order_book_checks(), TICK.key
    )


def with_rolling_median(ticks: DataFrame) -> DataFrame:
    """Add the median last price over a centred five-tick window, or null if it is incomplete."""

    def add_median(df: DataFrame, window: WindowSpec) -> DataFrame:
        window_prices = F.array(
            *(F.lag("last_price", offset).over(window) for offset in range(-2, 3))
        )
        # Nulls sort first, so a null first element indicates an incomplete window.
        with_sorted_prices = df.withColumn("_around", F.sort_array(window_prices))
        median = F.expr("if(_around[0] IS NULL, NULL, _around[2])")
        return with_sorted_prices.withColumn("local_median", median).drop("_around")

    return with_bounded_window(
        ticks, INSTRUMENT_KEY, TIME_ORDER, add_median, before=2, after=2
    )


def detect_price_spikes(ticks: DataFrame, threshold_divisor: int = 10) -> DataFrame:
    """Return isolated price outliers.

    An outlier differs from its rolling median by more than ``median / threshold_divisor``.
    """
    deviation = F.abs(as_double("last_price") - as_double("local_median"))
    return (
        with_rolling_median(ticks.filter(all_positive("last_price")))
        .filter(threshold_divisor * deviation > as_double("local_median"))
        .select("row_id", *TICK.key, "last_price", "local_median")
    )


def reconcile_hourly_bars(bars: DataFrame) -> DataFrame:
    """Compare each hourly bar with finite OHLCV values to that hour's aggregated minute bars."""
    hour = times.period_number("datetime", times.HOUR)

    def select_valid_bars(interval: str) -> DataFrame:
        deduplicated = first_per_key(
            bars.filter(F.col("bar_interval") == interval), BAR.key
        )
        return deduplicated.filter(all_finite("volume", *BAR_PRICES)).withColumn(
            "hour", hour
        )

    minute_rollup = (
        select_valid_bars("1m")
        .groupBy(*INSTRUMENT_KEY, "hour")
        .agg(
            F.count("*").alias("minute_bars"),
            F.sum(as_double("volume")).alias("minute_volume"),
            F.struct(*ohlc_aggregates()).alias("minutes"),
        )
    )
    match_exprs = (
        f"{name} = minutes.{name} AS {name.replace('price', 'ok')}"
        for name in BAR_PRICES
    )
    count_expr = "nvl(minute_bars, 0) AS minute_bars"
    return (
        select_valid_bars("1h")
        .join(minute_rollup, [*INSTRUMENT_KEY, "hour"], "left")
        .selectExpr(
            *INSTRUMENT_KEY,
            "datetime",
            count_expr,
            *match_exprs,
            "volume",
            "minute_volume",
        )
    )


def reconcile_ticks(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Count ticks inside, above or below their minute bar's price range, per instrument and day.

    Ticks are pre-aggregated by minute and price before the join, which reduces a burst of ticks to
    one row per traded price level.
    """
    minute = times.period_start("datetime", times.MINUTE).alias("datetime")
    price_counts = (
        ticks.filter(all_valid_prices("last_price"))
        .groupBy(*INSTRUMENT_KEY, minute, "last_price")
        .agg(F.count("*").alias("ticks"))
    )
    bar_ranges = first_per_key(bars.filter("bar_interval = '1m'"), TICK.key).select(
        *TICK.key, "row_id", "low_price", "high_price"
    )
    categories = {
        "no_bar": F.isnull("row_id"),
        "bad_bar": ~all_finite("low_price", "high_price")
        | F.expr("low_price > high_price"),
        "above_high": F.expr("last_price > high_price"),
        "below_low": F.expr("last_price < low_price"),
        "inside": F.lit(True),
    }
    category = F.coalesce(
        *(F.when(condition, name) for name, condition in categories.items())
    )
    return (
        price_counts.join(bar_ranges, list(TICK.key), "left")
        .withColumn("verdict", category)
        .groupBy(*INSTRUMENT_KEY, F.to_date("datetime").alias("tick_date"))
        .agg(
            F.sum("ticks").alias("tick_count"),
            *(
                F.expr(f"sum(if(verdict = '{name}', ticks, 0)) AS {name}")
                for name in categories
            ),
        )
    )


def latency_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute p50, p90, p99 and maximum tick recording latency per exchange and day.

    The quantiles are approximate, but each is an observed value. All other metrics are exact.
    """
    latencies = ticks.filter("local_time IS NOT NULL").select(
        "exchange",
        F.to_date("datetime").alias("tick_date"),
        times.micros_between("datetime", "local_time").alias("delay"),
    )
    percentiles = (50, 90, 99)
    sketch = F.kll_sketch_agg_bigint("delay", _SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([p / 100 for p in percentiles])
    )
    return latencies.groupBy("exchange", "tick_date").agg(
        F.count("*").alias("tick_count"),
        F.expr("count_if(delay < 0) AS negative_count"),
        *(
            quantiles[i].alias(f"p{percentile}_us")
            for i, percentile in enumerate(percentiles)
        ),
        F.max("delay").alias("max_us"),
    )


def _explode_violations(
    df: DataFrame, checks: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    flags = (condition.alias(name) for name, condition in checks.items())
    violation = F.explode(
        F.array(*(F.when(F.col(name), name) for name in checks))
    ).alias("fault")
    return (
        df.select("row_id", *keys, *flags)
        .select("row_id", violation, *keys)
        .dropna(subset="fault")
    )
