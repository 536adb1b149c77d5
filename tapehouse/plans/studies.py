"""Analytics jobs that derive new series and metrics from the stored bars and ticks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapehouse.models import next_move
from tapehouse.operators import (
    backtests,
    bar_studies,
    peers,
    resampling,
    tick_studies,
    trading_hours,
)
from tapehouse.plans.workspace import create_store_with_computed_overviews
from tapehouse.runtime import materialize, new_scratch_path
from tapehouse.schema import BAR
from tapehouse.sources.folder import Folder
from tapehouse.sources.inputs import InputTables
from tapehouse.store import transfer
from tapehouse.store.market import MarketStore


def ticks_to_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into minute bars and backfill those missing from the store."""
    inputs = InputTables(spark, data_dir)
    store = create_store_with_computed_overviews(inputs, BAR)
    return transfer.fill_in(store.bars, resampling.build_minute_bars(inputs.ticks()))


def resample_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Resample minute bars to hourly and daily bars to weekly, and save them to a store."""
    resampled_df = materialize(resampling.resample(InputTables(spark, data_dir).bars()))
    MarketStore(spark, root or new_scratch_path(spark, "store")).bars.insert(
        resampled_df
    )
    return resampled_df.drop("row_id")


def trading_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars from minute bars by trading day rather than calendar day."""
    inputs = InputTables(spark, data_dir)
    return trading_hours.build_trading_day_bars(
        inputs.bars(), inputs.table("trading_sessions")
    )


def continuous_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a back-adjusted continuous daily series from each futures product's contracts."""
    return bar_studies.build_continuous_futures(InputTables(spark, data_dir).bars())


def rolling_bar_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and 20-bar moving averages, channels and volatility for every bar series."""
    return bar_studies.compute_rolling_stats(InputTables(spark, data_dir).bars())


def smoothed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages of every bar series."""
    return bar_studies.compute_emas(InputTables(spark, data_dir).bars())


def daily_turnover_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten instruments by turnover for each exchange and day."""
    return bar_studies.rank_by_turnover(InputTables(spark, data_dir).bars())


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's top three same-exchange peers by daily return correlation."""
    return peers.correlated_peers(InputTables(spark, data_dir).bars())


def book_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order book snapshots into hourly time-weighted spread and depth."""
    return tick_studies.compute_book_liquidity(InputTables(spark, data_dir).ticks())


def limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an instrument traded at a price limit."""
    return tick_studies.find_limit_episodes(InputTables(spark, data_dir).ticks())


def predict_next_move(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    split_time: datetime = datetime(2024, 11, 4),
) -> DataFrame:
    """Train a next-bid direction model on ticks before ``split_time`` and score later ticks."""
    ticks = InputTables(spark, data_dir).ticks()
    return next_move.train_and_score(
        ticks, split_time, folder or new_scratch_path(spark, "next-move-model")
    )


def sweep_backtests(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int] = (10, 20, 40, 80),
    fee_rate: float = 0.0002,
    folder: str | None = None,
) -> DataFrame:
    """Backtest a breakout rule on every bar series, write equity and fills, and summarize runs."""
    output_dir = Folder(spark, folder or new_scratch_path(spark, "backtests"))
    equity_df = backtests.compute_equity_curves(
        InputTables(spark, data_dir).bars(), lookbacks, fee_rate
    )
    equity_df.write.parquet((output_dir / "equity").path)
    equity_df = (output_dir / "equity").read_parquet(equity_df.schema)
    backtests.extract_fills(equity_df).write.parquet((output_dir / "fills").path)
    return backtests.summarize_runs(equity_df)


def measure_trading_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify trades by side and compute daily spread cost and price impact per instrument."""
    return tick_studies.compute_trading_costs(InputTables(spark, data_dir).ticks())
