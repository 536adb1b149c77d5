"""Time series derived from the full history of stored bars.

Bars are deduplicated by key, keeping the first one written, before any filtering on their
values.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions import times
from tapehouse.functions.measures import all_positive, as_double
from tapehouse.operators.keyed import first_per_key, top_n_per_key
from tapehouse.operators.ordering import (
    SlicedOrder,
    MergeableAggregate,
    with_bounded_window,
    with_lag,
)
from tapehouse.runtime import materialize
from tapehouse.schema import BAR

_FUTURES_SYMBOL_PATTERN = r"\A([A-Za-z]+)[0-9]{4}\z"
# Upper bound on exponential weights within a block, low enough to avoid overflow for any price.
_MAX_EMA_WEIGHT = 1e200


def filter_daily_bars(bars: DataFrame) -> DataFrame:
    """Return only the daily bars."""
    return bars.filter("bar_interval = 'd'")


def select_positive_closes(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and return the key and close of those with a positive close."""
    deduplicated = first_per_key(bars, BAR.key)
    return deduplicated.filter(all_positive("close_price")).select(
        *BAR.key, "close_price"
    )


def compute_rolling_stats(bars: DataFrame, length: int = 20) -> DataFrame:
    """Compute log returns and the rolling mean, high, low and volatility over ``length`` bars."""
    close = as_double("close_price")

    def add_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        rolling_window = window.rowsBetween(1 - length, Window.currentRow)
        has_all_closes = F.lag(close, length - 1).over(window).isNotNull()
        has_all_returns = F.lag(close, length).over(window).isNotNull()
        return df.withColumn(
            "log_return", F.log(close / F.lag(close).over(window))
        ).withColumns(
            {
                f"mean_{length}": F.when(
                    has_all_closes, F.avg(close).over(rolling_window)
                ),
                f"high_{length}": F.when(
                    has_all_closes, F.max("close_price").over(rolling_window)
                ),
                f"low_{length}": F.when(
                    has_all_closes, F.min("close_price").over(rolling_window)
                ),
                f"volatility_{length}": F.when(
                    has_all_returns, F.stddev("log_return").over(rolling_window)
                ),
            }
        )

    return with_bounded_window(
        select_positive_closes(bars),
        BAR.series,
        ["datetime"],
        add_rolling_stats,
        before=length,
        sized_like=bars,
    ).drop("close_price")


def compute_emas(bars: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Compute exponential moving averages of the close as ``ema_<span>`` columns.

    Each EMA is seeded with the first close. The recurrence unrolls to a sum of closes with
    geometrically decaying weights. Each block of bars computes its contribution as a running sum
    and carries its final value forward to later blocks until its weight underflows in double
    precision. No single task has to scan a whole series.
    """
    if min(spans) < 2:
        raise ValueError("spans must be at least 2")
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    block_size = int(math.log(_MAX_EMA_WEIGHT) / -math.log(min(decays.values())))
    max_carry_blocks = math.ceil(
        math.log(sys.float_info.min) / math.log(max(decays.values())) / block_size
    )

    time_order = SlicedOrder.of(bars, BAR.series, ["datetime"])
    closes = time_order.hold(select_positive_closes(bars))
    indexed_closes = time_order.number(closes, "position").selectExpr(
        "*",
        f"(position - 1) DIV {block_size} AS block",
        f"(position - 1) % {block_size} + 1 AS step",
    )
    block_key = [*BAR.series, "block"]

    def weighted_close(decay: float) -> Column:
        """Return a close's contribution to the EMA, rescaled to just before its block starts."""
        weight = F.when(F.col("position") == 1, 1.0).otherwise(1 - decay)
        return weight * as_double("close_price") * F.pow(decay, -F.col("step"))

    def decayed_carry(name: str, decay: float) -> Column:
        return (
            F.col(name)
            * decay**block_size
            * F.pow(decay**block_size, F.col("distance") - 1)
        )

    def ema(name: str, decay: float) -> Column:
        running_window = Window.partitionBy(*block_key).orderBy("step")
        total = F.zeroifnull(name) + F.sum(weighted_close(decay)).over(running_window)
        return total * F.pow(decay, "step")

    block_sums = (
        F.sum(weighted_close(decay)).alias(name) for name, decay in decays.items()
    )
    carryover = (
        indexed_closes.groupBy(*block_key)
        .agg(F.max("step").alias("bars"), *block_sums)
        .filter(F.col("bars") == block_size)
        .withColumn(
            "distance", F.explode(F.sequence(F.lit(1), F.lit(max_carry_blocks)))
        )
        .groupBy(*BAR.series, (F.col("block") + F.col("distance")).alias("block"))
        .agg(
            *(
                F.sum(decayed_carry(name, decay)).alias(name)
                for name, decay in decays.items()
            )
        )
    )
    ema_cols = (ema(name, decay).alias(name) for name, decay in decays.items())
    return indexed_closes.join(carryover, block_key, "left").select(*BAR.key, *ema_cols)


def build_continuous_futures(bars: DataFrame) -> DataFrame:
    """Build a continuous daily series per futures product, following the highest open interest.

    Earlier closes are back-adjusted by the price ratio at each later roll to remove roll gaps.
    """
    product_key = ["exchange", "product"]
    contracts = (
        first_per_key(
            filter_daily_bars(bars).filter(
                F.col("symbol").rlike(_FUTURES_SYMBOL_PATTERN)
            ),
            BAR.key,
        )
        .filter(all_positive("close_price", "open_interest"))
        .withColumn("product", F.regexp_extract("symbol", _FUTURES_SYMBOL_PATTERN, 1))
    )
    active_contracts = first_per_key(
        contracts, [*product_key, "datetime"], (F.desc("open_interest"), "symbol")
    )
    active_contracts = materialize(
        active_contracts.select(*product_key, "datetime", "symbol", "close_price")
    )

    outgoing_closes = contracts.selectExpr(
        "exchange",
        "datetime",
        "symbol AS symbol_before",
        "close_price AS outgoing_close",
    )
    rolls = (
        with_lag(active_contracts, product_key, ["datetime"], symbol_before="symbol")
        .join(outgoing_closes, ["exchange", "datetime", "symbol_before"], "left")
        .withColumn("rolled", F.expr("(symbol != symbol_before) IS TRUE"))
    )
    roll_ratio = F.when(
        F.col("rolled"), as_double("close_price") / as_double("outgoing_close")
    )
    adjusted = SlicedOrder.of(active_contracts, product_key, ["datetime"]).running(
        rolls,
        inclusive=False,
        backwards=True,
        later=MergeableAggregate.product(roll_ratio),
    )
    return adjusted.selectExpr(
        *active_contracts.columns,
        "rolled",
        "close_price * nvl(later, 1D) AS adjusted_close",
    )


def rank_by_turnover(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` instruments by turnover per exchange and day, with their share."""
    midnight_bars = filter_daily_bars(bars).filter(
        F.col("datetime") == times.period_start("datetime", times.DAY)
    )
    turnover = first_per_key(midnight_bars, BAR.key).filter(all_positive("turnover"))
    turnover = turnover.selectExpr(
        "exchange", "to_date(datetime) AS trade_date", "symbol", "turnover"
    )
    day_key = ["exchange", "trade_date"]
    totals = turnover.groupBy(*day_key).agg(F.sum(as_double("turnover")).alias("total"))
    return (
        top_n_per_key(
            turnover, day_key, (F.desc("turnover"), "symbol"), count, "rank_no"
        )
        .join(totals, day_key)
        .selectExpr(
            *day_key,
            "rank_no",
            "symbol",
            "turnover",
            "turnover / total AS turnover_share",
        )
    )
