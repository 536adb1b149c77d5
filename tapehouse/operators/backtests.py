"""Backtest a breakout strategy on every bar series, for multiple lookbacks at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions.measures import all_valid_prices, as_double
from tapehouse.operators.keyed import first_per_key
from tapehouse.operators.ordering import (
    SlicedOrder,
    MergeableAggregate,
    with_bounded_window,
)
from tapehouse.runtime import materialize
from tapehouse.schema import BAR

RUN_KEY = (*BAR.series, "lookback")


def compute_equity_curves(
    bars: DataFrame, lookbacks: Sequence[int], fee_rate: float
) -> DataFrame:
    """Compute units ``traded``, ``fee``, ``position`` and ``equity`` per series, lookback and bar.

    The target position becomes 1 on a close above all previous ``lookback`` closes, and -1 on a
    close below them. Position changes fill at the next bar's open, with a per-unit fee of
    ``fee_rate`` times the absolute price. ``drawdown`` is measured from the running equity peak,
    which is floored at 0. Bars are deduplicated by key, keeping the first, and those without a
    valid open and close are then skipped.
    """
    lookbacks = sorted(set(lookbacks))
    if not lookbacks or lookbacks[0] < 1:
        raise ValueError("at least one lookback is needed, and each must be positive")
    price_cols = ("open_price", "close_price")
    valid_bars = first_per_key(
        bars.select("row_id", *BAR.key, *price_cols), BAR.key
    ).filter(all_valid_prices(*price_cols))

    def add_orders(df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add each run's signal, lagged by one bar and by two bars."""
        signals = df.withColumn(
            "signals", F.array(*(_breakout_signal(n, window) for n in lookbacks))
        )
        order, earlier_order = (
            F.lag("signals", offset).over(window) for offset in (1, 2)
        )
        return signals.withColumns({"order": order, "earlier_order": earlier_order})

    orders = with_bounded_window(
        valid_bars,
        BAR.series,
        ["datetime"],
        add_orders,
        before=lookbacks[-1] + 2,
        sized_like=bars,
    )
    runs = materialize(orders).select(
        "*", F.posexplode(F.lit(lookbacks)).alias("run", "lookback")
    )
    runs = runs.select(
        *RUN_KEY,
        "datetime",
        *price_cols,
        *(F.get(name, "run").alias(name) for name in ("order", "earlier_order")),
    )

    def latest_signal(name: str) -> MergeableAggregate:
        return MergeableAggregate.max(
            F.when(F.isnotnull(name), F.struct("datetime", F.col(name).alias("side")))
        )

    time_order = SlicedOrder.of(runs, RUN_KEY, ["datetime"])
    trades = time_order.hold(
        time_order.running(
            runs, now=latest_signal("order"), before=latest_signal("earlier_order")
        )
        .withColumn("position", F.zeroifnull("now.side"))
        .withColumn("traded", F.col("position") - F.zeroifnull("before.side"))
        .withColumn("fee", F.abs(F.col("traded") * as_double("open_price")) * fee_rate)
        .select(*RUN_KEY, "datetime", *price_cols, "traded", "fee", "position")
    )
    cash = MergeableAggregate.sum(
        -F.col("traded") * as_double("open_price") - F.col("fee")
    )
    equity = F.col("cash") + F.col("position") * as_double("close_price")
    curves = time_order.hold(
        time_order.running(trades, cash=cash).withColumn("equity", equity)
    )
    return time_order.running(curves, peak=MergeableAggregate.max("equity")).selectExpr(
        *trades.columns, "equity", "greatest(peak, 0) - equity AS drawdown"
    )


def extract_fills(curves: DataFrame) -> DataFrame:
    """Return one fill, at the open price, for each bar in which a run traded."""
    return curves.filter("traded != 0").selectExpr(
        *RUN_KEY, "datetime", "open_price AS price", "traded", "fee", "position"
    )


def summarize_runs(curves: DataFrame) -> DataFrame:
    """Return each run's fill count, final position, fees, net profit and maximum drawdown."""
    return curves.groupBy(*RUN_KEY).agg(
        F.count_if(F.col("traded") != 0).alias("fill_count"),
        F.max_by("position", "datetime").alias("final_position"),
        F.sum("fee").alias("fees"),
        F.max_by("equity", "datetime").alias("net_profit"),
        F.max("drawdown").alias("max_drawdown"),
    )


def _breakout_signal(lookback: int, window: WindowSpec) -> Column:
    close = F.col("close_price")
    lookback_window = window.rowsBetween(-lookback, -1)
    highest = F.max(close).over(lookback_window)
    lowest = F.min(close).over(lookback_window)
    side = F.when(close > highest, 1).when(close < lowest, -1)
    return F.when(F.lag(close, lookback).over(window).isNotNull(), side)
