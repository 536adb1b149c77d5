"""Data quality jobs that detect gaps and errors in stored bars and ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.models import bad_ticks
from tapehouse.operators import quality, renames, trading_hours
from tapehouse.sources.inputs import InputTables


def find_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing trading minutes in each minute series."""
    inputs = InputTables(spark, data_dir)
    return trading_hours.detect_bar_gaps(
        inputs.bars(), inputs.table("trading_sessions")
    )


def tick_session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tick coverage per instrument and trading session."""
    inputs = InputTables(spark, data_dir)
    return trading_hours.compute_session_coverage(
        inputs.ticks(), inputs.table("trading_sessions")
    )


def off_session_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks with timestamps outside their exchange's trading hours."""
    inputs = InputTables(spark, data_dir)
    return trading_hours.find_off_session_ticks(
        inputs.ticks(), inputs.table("trading_sessions")
    )


def detect_zone_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the time zone shift that best aligns each minute series with trading hours."""
    inputs = InputTables(spark, data_dir)
    return trading_hours.infer_timezone_shifts(
        inputs.bars(), inputs.table("trading_sessions")
    )


def check_bar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bars with missing or invalid values, misaligned timestamps or duplicate keys."""
    return quality.check_bars(InputTables(spark, data_dir).bars())


def check_tick_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ticks whose order book or last price is inconsistent."""
    return quality.check_order_books(InputTables(spark, data_dir).ticks())


def find_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose price deviates from neighbouring ticks by more than 10%."""
    return quality.detect_price_spikes(InputTables(spark, data_dir).ticks())


def reconcile_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly bars against the minute bars of the same instrument."""
    return quality.reconcile_hourly_bars(InputTables(spark, data_dir).bars())


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks outside their minute bar's range or without a bar, per instrument and day."""
    inputs = InputTables(spark, data_dir)
    return quality.reconcile_ticks(inputs.ticks(), inputs.bars())


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail recording latency per exchange and day."""
    return quality.latency_quantiles(InputTables(spark, data_dir).ticks())


def find_renamed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily series that contain the same instrument's history under different symbols."""
    return renames.group_renamed_series(InputTables(spark, data_dir).bars())


def score_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ticks by anomaly score relative to their instrument's normal ticks."""
    return bad_ticks.rank_tick_anomalies(InputTables(spark, data_dir).ticks())
