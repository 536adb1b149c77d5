"""Liquidity, price limit and trading cost analytics computed from stored ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import times
from tapehouse.functions.measures import (
    all_finite,
    all_positive,
    all_valid_prices,
    total_book_volume,
    as_double,
)
from tapehouse.operators.ordering import (
    SlicedOrder,
    MergeableAggregate,
    with_lead,
    with_lag,
)
from tapehouse.operators.time_joins import asof_join
from tapehouse.runtime import materialize
from tapehouse.schema import ASK_VOLUMES, BID_VOLUMES, INSTRUMENT_KEY, TIME_ORDER


def compute_book_liquidity(ticks: DataFrame, max_weight_seconds: int = 60) -> DataFrame:
    """Compute hourly average spread and depth, weighting each quote by its duration.

    The weight is capped so that the last quote before a trading break is not overweighted.
    """
    bid = as_double("bid_price_1")
    ask = as_double("ask_price_1")
    metrics = {
        "spread_bps": 20_000 * (ask - bid) / (ask + bid),
        "bid_depth": total_book_volume(BID_VOLUMES),
        "ask_depth": total_book_volume(ASK_VOLUMES),
    }
    quotes = ticks.filter(
        all_positive("bid_price_1", "ask_price_1") & (bid < ask)
    ).withColumns(metrics)
    duration_seconds = (
        times.micros_between("datetime", "next_time") / times.MICROS_PER_SECOND
    )
    weighted_quotes = (
        with_lead(quotes, INSTRUMENT_KEY, TIME_ORDER, next_time="datetime")
        .filter("next_time > datetime")
        .withColumn("weight", F.least(duration_seconds, F.lit(max_weight_seconds)))
    )
    hour = times.period_start("datetime", times.HOUR).alias("hour_start")
    return weighted_quotes.groupBy(*INSTRUMENT_KEY, hour).agg(
        F.sum("weight").alias("quoted_seconds"),
        *(F.expr(f"sum(weight * {name}) / sum(weight) AS {name}") for name in metrics),
    )


def find_limit_episodes(ticks: DataFrame, max_pause_seconds: int = 300) -> DataFrame:
    """Find runs of consecutive ticks that traded at the upper or lower price limit."""

    def is_at_limit(limit_column: str) -> Column:
        return F.col("last_price") == F.col(limit_column)

    side = (
        F.when(is_at_limit("limit_up"), "up")
        .when(is_at_limit("limit_down"), "down")
        .alias("side")
    )
    valid_ticks = ticks.filter(all_valid_prices("last_price")).select(
        *INSTRUMENT_KEY, *TIME_ORDER, "last_price", side
    )
    lagged_ticks = with_lag(
        valid_ticks,
        INSTRUMENT_KEY,
        TIME_ORDER,
        before=F.struct("side", "last_price", "datetime"),
    )
    limit_ticks = materialize(lagged_ticks.filter("side IS NOT NULL"))
    continues_episode = F.expr(
        "side = before.side AND last_price = before.last_price"
    ) & (
        F.col("datetime") <= F.col("before.datetime") + times.seconds(max_pause_seconds)
    )
    episode_start = F.when(continues_episode, None).otherwise(F.struct(*TIME_ORDER))
    episode_ticks = SlicedOrder.of(limit_ticks, INSTRUMENT_KEY, TIME_ORDER).running(
        limit_ticks, start=MergeableAggregate.max(episode_start)
    )
    return episode_ticks.groupBy(
        F.col("start.row_id").alias("first_row_id"),
        *INSTRUMENT_KEY,
        "side",
        F.col("start.datetime").alias("start_time"),
    ).agg(
        F.max("datetime").alias("end_time"),
        F.max("last_price").alias("limit_price"),
        F.count("*").alias("tick_count"),
    )


def compute_trading_costs(ticks: DataFrame, horizon_seconds: int = 60) -> DataFrame:
    """Compute buy and sell volume, spread cost and price impact per instrument and day.

    A tick is a trade if its volume exceeds that of the previous tick, at most ``horizon_seconds``
    earlier. It is a buy above the previous mid price and a sell below; at the mid price, the latest
    change in the last price decides (Lee and Ready, 1991). ``spread_cost`` is the amount paid beyond
    that mid price, and ``price_impact`` is signed volume times the mid price change a horizon later.
    """
    horizon = times.seconds(horizon_seconds)
    has_valid_quote = all_valid_prices("bid_price_1", "ask_price_1") & F.expr(
        "bid_price_1 < ask_price_1"
    )
    valid_ticks = ticks.filter(
        all_finite("volume") & all_valid_prices("last_price") & has_valid_quote
    ).select(
        *INSTRUMENT_KEY,
        *TIME_ORDER,
        as_double("volume").alias("volume"),
        as_double("last_price").alias("price"),
        ((as_double("bid_price_1") + as_double("ask_price_1")) / 2).alias("mid"),
    )
    order = SlicedOrder.of(valid_ticks, INSTRUMENT_KEY, TIME_ORDER)
    lag_fields = F.struct("datetime", "volume", "price", "mid")
    lagged_ticks = order.hold(
        with_lag(valid_ticks, INSTRUMENT_KEY, TIME_ORDER, before=lag_fields)
    )
    direction = F.expr("sign(price - before.price)")
    last_price_change = MergeableAggregate.max(
        F.when(direction != 0, F.struct(*TIME_ORDER, direction.alias("way")))
    )
    trades = materialize(
        order.running(lagged_ticks, moved=last_price_change)
        .filter(F.col("datetime") <= F.col("before.datetime") + horizon)
        .filter("volume > before.volume")
        .selectExpr(
            *INSTRUMENT_KEY,
            *TIME_ORDER,
            "price",
            "before.mid AS base",
            "volume - before.volume AS size",
            "coalesce(nullif(sign(price - before.mid), 0), moved.way, 0) AS side",
        )
    )

    # Invert the row ids so the as-of join picks the last tick when timestamps tie.
    mid_prices = valid_ticks.selectExpr(
        *INSTRUMENT_KEY, "datetime", "~row_id AS row_id", "mid"
    )
    sides = {"buy_volume": 1, "sell_volume": -1, "unsigned_volume": 0}
    return (
        asof_join(
            trades, mid_prices, INSTRUMENT_KEY, F.col("datetime") + horizon, "row_id"
        )
        .groupBy(*INSTRUMENT_KEY, F.to_date("datetime").alias("tick_date"))
        .agg(
            F.count("*").alias("trade_count"),
            *(
                F.expr(f"sum(if(side = {side}, size, 0)) AS {name}")
                for name, side in sides.items()
            ),
            F.expr("sum(side * size * (price - base)) AS spread_cost"),
            F.expr("sum(side * size * (latest.mid - base)) AS price_impact"),
        )
    )
