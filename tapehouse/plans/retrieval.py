"""Jobs that serve stored data to strategies and backtests. They read the tables in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import loading, trading_hours
from tapehouse.runtime import materialize, new_scratch_path
from tapehouse.schema import BAR, OVERVIEW_VALUE_COLUMNS, TICK
from tapehouse.sources.bar_files import export_bars
from tapehouse.sources.inputs import InputTables
from tapehouse.sources.sequences import write_sequence


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bars for each bar request's series and time range, oldest first."""
    inputs = InputTables(spark, data_dir)
    return loading.load_ranges(inputs.source(BAR), inputs.table("load_requests"), BAR)


def load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticks for each tick request's series and time range, oldest first."""
    inputs = InputTables(spark, data_dir)
    return loading.load_ranges(inputs.source(TICK), inputs.table("load_requests"), TICK)


def load_warmup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last 20 bars before every requested range."""
    inputs = InputTables(spark, data_dir)
    bars = loading.load_warmup_rows(
        inputs.source(BAR), inputs.table("load_requests"), BAR
    )
    return bars.withColumnRenamed("rows_back", "bars_back")


def load_quotes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest quote as of the end of each tick request's time range."""
    inputs = InputTables(spark, data_dir)
    return loading.load_rows_as_of(
        inputs.source(TICK), inputs.table("load_requests"), TICK
    )


def lookup_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested series in the overviews, without reading bars or ticks."""
    inputs = InputTables(spark, data_dir)
    request_overviews = loading.join_request_overviews(
        inputs.table("load_requests"), inputs.overview(BAR), inputs.overview(TICK)
    )
    return request_overviews.select("request_id", "listed", *OVERVIEW_VALUE_COLUMNS)


def plan_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges that must be backfilled before each request can be served."""
    inputs = InputTables(spark, data_dir)
    return loading.find_missing_ranges(
        inputs.table("load_requests"), inputs.overview(BAR), inputs.overview(TICK)
    )


def replay_order(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all bars and ticks as one numbered sequence for replay, and return it as written."""
    inputs = InputTables(spark, data_dir)
    events = materialize(loading.build_replay_events(inputs.bars(), inputs.ticks()))
    return write_sequence(
        events, loading.REPLAY_ORDER, folder or new_scratch_path(spark, "replay")
    )


def aligned_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each minute series to its exchange's trading minutes, forward-filling the close."""
    inputs = InputTables(spark, data_dir)
    return trading_hours.align_closes(inputs.bars(), inputs.table("trading_sessions"))


def bars_with_closing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each minute bar to the best bid and ask as of its close."""
    inputs = InputTables(spark, data_dir)
    return loading.join_closing_quotes(inputs.bars(), inputs.ticks())


def export_bar_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export every bar series as CSV and return the manifest."""
    return export_bars(
        InputTables(spark, data_dir).bars(), folder or new_scratch_path(spark, "export")
    )
