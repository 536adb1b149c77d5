"""Tick anomaly detection and ranking against per-instrument baselines.

Fixed rules cannot capture that a one-sided book is normal for one instrument but anomalous for
another. Each instrument's *profile* stores the normal range of several metrics and the rate of each
discrete fault. Ranges are based on quantiles so that outliers do not widen them. A tick's score is
the sum of its surprisal values, each roughly the negative log frequency of the observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions.measures import total_book_volume, as_double
from tapehouse.functions.times import MICROS_PER_SECOND, micros_between
from tapehouse.operators.keyed import LookupTable
from tapehouse.operators.ordering import with_bounded_window, add_global_row_number
from tapehouse.operators.quality import order_book_checks, nullify_missing_prices
from tapehouse.runtime import materialize
from tapehouse.schema import ASK_VOLUMES, BID_VOLUMES, INSTRUMENT_KEY, TICK, TIME_ORDER

_NORMAL_RANGE_QUANTILES = (0.05, 0.95)
_QUANTILE_ACCURACY = 500
# Minimum width of each normal range, so that low-variance metrics are not oversensitive.
# Price metrics are fractions of the price, delay is in seconds, and book size is log-scaled.
_MIN_BAND_WIDTH = {
    "price_jump": 1e-3,
    "trade_off_book": 1e-3,
    "spread": 1e-3,
    "delay": 1.0,
    "book_size": 1.0,
}
# Rate assumed for faults that were not observed when the profile was fitted.
_UNSEEN_FAULT_RATE = 1e-6


def compute_tick_signals(ticks: DataFrame) -> DataFrame:
    """Compute each tick's model features: numeric metrics and a ``faults`` struct of flags."""
    last = as_double("last_price")
    bid = as_double("bid_price_1")
    ask = as_double("ask_price_1")
    reference_price = F.abs(F.coalesce(bid, ask))
    faults = order_book_checks() | {
        "no_price": last.isNull(),
        "no_local_time": F.isnull("local_time"),
    }
    flags = (
        condition.eqNullSafe(True).alias(name) for name, condition in faults.items()
    )
    signals = nullify_missing_prices(ticks).select(
        "row_id",
        *TICK.key,
        last.alias("price"),
        (F.greatest(bid - last, last - ask, F.lit(0.0)) / reference_price).alias(
            "trade_off_book"
        ),
        ((ask - bid) / reference_price).alias("spread"),
        (micros_between("datetime", "local_time") / MICROS_PER_SECOND).alias("delay"),
        F.log1p(total_book_volume((*BID_VOLUMES, *ASK_VOLUMES))).alias("book_size"),
        F.struct(*flags).alias("faults"),
    )

    def add_price_jump(df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the minimum relative distance to neighbouring prices; it stays small at a real gap."""
        neighbours = [F.lag("price", offset).over(window) for offset in (-2, -1, 1, 2)]
        distances = (F.abs(F.col("price") / neighbour - 1) for neighbour in neighbours)
        return df.withColumn("price_jump", F.least(*distances)).drop("price")

    return with_bounded_window(
        signals, INSTRUMENT_KEY, TIME_ORDER, add_price_jump, before=2, after=2
    )


def fit_instrument_profiles(signals: DataFrame) -> DataFrame:
    """Return one profile per instrument, as a table that can be saved to score future ticks."""
    normal_ranges = (
        F.percentile_approx(name, _NORMAL_RANGE_QUANTILES, _QUANTILE_ACCURACY).alias(
            f"usual_{name}"
        )
        for name in _MIN_BAND_WIDTH
    )
    fault_rates = (
        F.expr(f"avg(int(faults.{name})) AS rate_{name}")
        for name in _fault_names(signals)
    )
    return signals.groupBy(*INSTRUMENT_KEY).agg(*normal_ranges, *fault_rates)


def score(signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each tick's anomaly ``score`` (0 if normal) and its top contributor as ``reason``."""
    score_exprs = {}
    for name, min_width in _MIN_BAND_WIDTH.items():
        low, high = f"usual_{name}[0]", f"usual_{name}[1]"
        excess = f"greatest({low} - {name}, {name} - {high}, 0D)"
        score_exprs[name] = (
            f"2 * log1p({excess} / greatest({high} - {low}, {min_width}D))"
        )
    for name in _fault_names(signals):
        score_exprs[name] = (
            f"if(faults.{name}, -ln(greatest(rate_{name}, {_UNSEEN_FAULT_RATE}D)), 0D)"
        )

    aliased_exprs = (f"{expr} AS {name}" for name, expr in score_exprs.items())
    scored_df = LookupTable(profiles, INSTRUMENT_KEY).attach(signals, "left")
    scored_df = scored_df.selectExpr("row_id", *TICK.key, *aliased_exprs)
    reason_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in score_exprs)
    return scored_df.withColumn("largest", F.greatest(*score_exprs)).selectExpr(
        "row_id",
        *TICK.key,
        f"{' + '.join(score_exprs)} AS score",
        f"CASE largest WHEN 0 THEN NULL {reason_cases} END AS reason",
    )


def rank_tick_anomalies(ticks: DataFrame) -> DataFrame:
    """Rank ticks against profiles fitted on the same data; ``rank_no`` 1 is the most anomalous."""
    signals = materialize(compute_tick_signals(ticks))
    scored_df = materialize(score(signals, fit_instrument_profiles(signals)))
    ranked_df = add_global_row_number(
        scored_df.withColumn("_calm", -F.col("score")), ("_calm", "row_id"), "rank_no"
    )
    return ranked_df.select("rank_no", *scored_df.columns)


def _fault_names(signals: DataFrame) -> list[str]:
    return signals.schema["faults"].dataType.names
