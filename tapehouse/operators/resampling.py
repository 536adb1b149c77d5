"""Aggregate ticks into bars and resample bars to longer intervals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import times
from tapehouse.functions.measures import all_finite, all_valid_prices, as_double
from tapehouse.operators.keyed import first_per_key
from tapehouse.operators.ordering import with_lag
from tapehouse.schema import BAR, BAR_PRICES, INSTRUMENT_KEY, TIME_ORDER

# Maps each source interval to its target interval.
RESAMPLE_INTERVALS = {"1m": "1h", "d": "w"}

_SUM_COLUMNS = ("volume", "turnover")


def ohlc_aggregates() -> list[Column]:
    """Return the OHLC aggregate expressions for a group of bars with distinct timestamps."""
    return [
        F.min_by("open_price", "datetime").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "datetime").alias("close_price"),
    ]


def build_minute_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks with a valid last price into one-minute bars, ready for saving.

    Tick volume and turnover are cumulative, so each bar sums their deltas. A total that decreases
    (a new trading day) or is unknown contributes zero.
    """
    measure_type = dict(ticks.dtypes)["last_price"]
    valid_ticks = ticks.filter(all_valid_prices("last_price"))
    lagged_ticks = with_lag(
        valid_ticks,
        INSTRUMENT_KEY,
        TIME_ORDER,
        **{f"{name}_before": name for name in _SUM_COLUMNS},
    )

    def sum_positive_deltas(name: str) -> Column:
        delta = as_double(name) - as_double(f"{name}_before")
        amount = F.when(
            all_finite(name, f"{name}_before") & (delta > 0), delta
        ).otherwise(0.0)
        return F.sum(amount).cast(measure_type).alias(name)

    sort_key = F.struct(*TIME_ORDER)
    minute = times.period_start("datetime", times.MINUTE).alias("minute")
    bars = lagged_ticks.groupBy(*INSTRUMENT_KEY, minute).agg(
        F.min("row_id").alias("row_id"),
        *map(sum_positive_deltas, _SUM_COLUMNS),
        F.max_by("open_interest", sort_key).alias("open_interest"),
        F.min_by("last_price", sort_key).alias("open_price"),
        F.max("last_price").alias("high_price"),
        F.min("last_price").alias("low_price"),
        F.max_by("last_price", sort_key).alias("close_price"),
    )
    minute_bars = bars.withColumns(
        {"datetime": F.col("minute"), "bar_interval": F.lit("1m")}
    )
    return minute_bars.select("row_id", *BAR.columns)


def resample(
    bars: DataFrame, interval_map: Mapping[str, str] = RESAMPLE_INTERVALS
) -> DataFrame:
    """Resample bars with finite OHLC prices to longer clock-aligned intervals, ready for saving."""
    measure_type = dict(bars.dtypes)[BAR.price]
    interval = F.col("bar_interval")
    target_interval = F.coalesce(
        *(F.when(interval == source, target) for source, target in interval_map.items())
    )
    source_bars = first_per_key(bars.filter(interval.isin(*interval_map)), BAR.key)
    source_bars = source_bars.filter(all_finite(*BAR_PRICES)).withColumn(
        "bar_interval", target_interval
    )
    period = times.period_start("datetime", times.bar_length_seconds(interval)).alias(
        "period"
    )
    aggregated = source_bars.groupBy(*BAR.series, period).agg(
        F.min("row_id").alias("row_id"),
        *(
            F.sum(F.when(all_finite(n), as_double(n))).cast(measure_type).alias(n)
            for n in _SUM_COLUMNS
        ),
        F.max_by("open_interest", "datetime").alias("open_interest"),
        *ohlc_aggregates(),
        F.count("*").alias("source_bars"),
    )
    resampled_bars = aggregated.withColumnRenamed("period", "datetime")
    return resampled_bars.select("row_id", *BAR.columns, "source_bars")
