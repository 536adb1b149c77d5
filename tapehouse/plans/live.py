"""Jobs that replay the saved tick feed as a stream and return the resulting live table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions.times import DAY
from tapehouse.runtime import new_scratch_path
from tapehouse.schema import TICK
from tapehouse.sources.inputs import InputTables
from tapehouse.streaming import feeds, live_tables

NUM_DELIVERIES = 3


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest quote for each instrument."""
    return _replay_into_table(live_tables.LatestQuotes, spark, data_dir)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one-minute bars, updating them as late ticks arrive."""
    return _replay_into_table(live_tables.MinuteBars, spark, data_dir)


def stream_recording_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each instrument's ticks into periods of continuous recording."""
    return _replay_into_table(live_tables.RecordingSessions, spark, data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain throughput, redelivery and latency metrics per gateway in five-minute windows."""
    return _replay_into_table(live_tables.FeedHealth, spark, data_dir)


def _replay_into_table(
    table_type: type[live_tables.LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    # Each delivery contains days of ticks for most instruments, so finer partitions would not help.
    table = table_type(
        spark, new_scratch_path(spark, "live-table"), partition_seconds=DAY, buckets=2
    )
    deliveries = feeds.split_deliveries(
        InputTables(spark, data_dir).feed(TICK), NUM_DELIVERIES
    )
    feeds.replay(deliveries, TICK, new_scratch_path(spark, "inbox"), table.start)
    return table.read()
