"""Jobs for the core store operations: open, save, list, delete and query."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators.ordering import SlicedOrder
from tapehouse.plans.workspace import (
    create_store_with_copied_overviews,
    create_store_with_computed_overviews,
    create_empty_store,
    reopen_store,
    create_store_with_empty_overviews,
)
from tapehouse.runtime import materialize, run_concurrently, new_scratch_path
from tapehouse.schema import BAR, TICK, TIME_ORDER, DatasetKind
from tapehouse.sources.folder import Folder
from tapehouse.sources.inputs import InputTables
from tapehouse.sources.layouts import PartitionLayout
from tapehouse.store import transfer
from tapehouse.store.market import MarketStore
from tapehouse.store.series import SeriesStore, get_data_table

_log = logging.getLogger(__name__)

SERIES_SINCE_STATEMENT = """
    SELECT symbol, exchange, count(*) AS row_count, count(close_price) AS priced_rows,
           min(datetime) AS first_time, max(datetime) AS last_time
    FROM bars
    WHERE bar_interval = :wanted_interval AND datetime >= :since AND symbol <> :other_than
    GROUP BY symbol, exchange
"""
SERIES_SINCE_PARAMETERS = (
    {"wanted_interval": "d", "since": datetime(2024, 1, 1), "other_than": "000001"},
    {"wanted_interval": "1m", "since": datetime(2024, 11, 4), "other_than": ""},
    {
        "wanted_interval": "1h",
        "since": datetime(2024, 10, 28, 9),
        "other_than": "x' OR '1'='1",
    },
    {"wanted_interval": None, "since": datetime(2024, 1, 1), "other_than": ""},
)


def open_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a bars-only store, append the ticks, reopen it, and describe both states."""
    inputs = InputTables(spark, data_dir)
    root = Folder(spark, new_scratch_path(spark, "store"))
    bar_table = get_data_table(
        root, BAR, PartitionLayout(BAR.partition_columns, segmented=True)
    )
    run_concurrently(
        spark,
        partial(bar_table.append, inputs.bars()),
        partial(inputs.overview(BAR).write.parquet, (root / BAR.overview_table).path),
    )
    store = MarketStore(spark, root.path)
    before_df = materialize(store.describe())
    run_concurrently(
        spark,
        partial(store.ticks.append, inputs.ticks()),
        partial(store.ticks.set_overview, inputs.overview(TICK)),
    )
    after_df = reopen_store(store).describe()
    return before_df.selectExpr("1 AS opening", "*").union(
        after_df.selectExpr("2 AS opening", "*")
    )


def save_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bar feed to the store and return the resulting bar table."""
    return _save_feed_to_store(InputTables(spark, data_dir), BAR).rows().drop("row_id")


def save_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tick feed to the store and return the resulting tick table."""
    return _save_feed_to_store(InputTables(spark, data_dir), TICK).rows().drop("row_id")


def list_bar_overview(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Save the bar feed and return the row count and time range of each bar series."""
    return _get_overview_after_save(InputTables(spark, data_dir), BAR, report)


def list_tick_overview(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Save the tick feed and return the row count and time range of each tick series."""
    return _get_overview_after_save(InputTables(spark, data_dir), TICK, report)


def delete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bar delete requests and report per-request deletions and remaining counts."""
    return _apply_delete_requests(InputTables(spark, data_dir), BAR)


def delete_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the tick delete requests and report per-request deletions and remaining counts."""
    return _apply_delete_requests(InputTables(spark, data_dir), TICK)


def parameterized_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query against the stored bars once per parameter set."""
    store = create_store_with_empty_overviews(InputTables(spark, data_dir), BAR)
    results = (
        store.sql(SERIES_SINCE_STATEMENT, params).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, params in enumerate(SERIES_SINCE_PARAMETERS, start=1)
    )
    return reduce(DataFrame.union, results)


def bulk_load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the tick feed into a new double-precision store and number each series by time."""
    inputs = InputTables(spark, data_dir)
    store = create_empty_store(spark, measure_type="double").ticks
    transfer.bulk_load(store, inputs.feed(TICK), inputs.exchange_codes())
    ticks = store.rows()
    numbered_df = SlicedOrder.of(ticks, TICK.series, TIME_ORDER).number(ticks, "seq_no")
    return numbered_df.selectExpr("row_id AS record_id", "seq_no", *TICK.columns)


def import_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import history file lines into the bar table and return the outcome of each line."""
    inputs = InputTables(spark, data_dir)
    return transfer.import_lines(
        create_store_with_computed_overviews(inputs, BAR).bars,
        inputs.table("bar_file_lines"),
        inputs.table("exchanges"),
        new_scratch_path(spark, "rejected-lines"),
    )


def _save_feed_to_store(inputs: InputTables, kind: DatasetKind) -> SeriesStore:
    store = create_store_with_copied_overviews(inputs, kind).of(kind)
    store.save_feed(inputs.feed(kind), inputs.exchange_codes())
    return store


def _get_overview_after_save(
    inputs: InputTables, kind: DatasetKind, report: str | None
) -> DataFrame:
    store = _save_feed_to_store(inputs, kind)
    unknown_series_df = store.unknown_series(inputs.exchange_codes())
    if not unknown_series_df.isEmpty():
        report = report or new_scratch_path(inputs.spark, "unknown-codes")
        unknown_series_df.write.parquet(report)
        _log.warning(
            "some listed %s series have unknown codes; see %s", kind.name, report
        )
    return store.overview()


def _apply_delete_requests(inputs: InputTables, kind: DatasetKind) -> DataFrame:
    store = create_store_with_copied_overviews(inputs, kind)
    report = store.of(kind).delete_requests(inputs.table("delete_requests"))
    reopened = reopen_store(store).of(kind)
    row_count, overview_count = run_concurrently(
        inputs.spark, reopened.rows().count, reopened.overview().count
    )
    return report.selectExpr(
        "*", f"{row_count}L AS rows_left", f"{overview_count}L AS overviews_left"
    )
