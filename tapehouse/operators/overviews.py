"""Overview tables: per-series row counts and time ranges for listing series without a data scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.times import HOUR, period_number
from tapehouse.operators.intake import Exchanges, invalid_series_field
from tapehouse.schema import BAR, OVERVIEW_VALUE_COLUMNS, TICK, DatasetKind


def union_bars_and_ticks(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union compatible bar and tick tables, adding ``kind``. Any ``bar_interval`` is empty for ticks."""
    labelled_bars = bars.select(F.lit(BAR.name).alias("kind"), "*")
    ticks = ticks.withColumns({"kind": F.lit(TICK.name), "bar_interval": F.lit("")})
    return labelled_bars.union(ticks.select(*labelled_bars.columns))


def compute_series_stats(df: DataFrame, kind: DatasetKind) -> DataFrame:
    """Compute ``stored_rows``, ``priced_rows``, ``first_time`` and ``last_time`` per series.

    ``priced_rows`` counts non-null prices, including NaN.
    """
    return df.groupBy(*kind.series).agg(
        F.count("*").alias("stored_rows"),
        F.count(kind.price).alias("priced_rows"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
    )


def compute_overview(
    df: DataFrame, kind: DatasetKind, count_column: str = "priced_rows"
) -> DataFrame:
    """Compute the overview of ``df``, using ``priced_rows`` or ``stored_rows`` as the count."""
    return compute_series_stats(df, kind).selectExpr(
        *kind.series,
        f"{count_column} AS overview_count",
        "first_time AS start_time",
        "last_time AS end_time",
    )


def summarize_incoming_by_hour(incoming: DataFrame, kind: DatasetKind) -> DataFrame:
    """Compute the distinct timestamp count, time range and batch ID range per series and hour."""
    return incoming.groupBy(
        *kind.series, period_number("datetime", HOUR).alias("hour")
    ).agg(
        F.countDistinct("datetime").alias("offered_times"),
        F.min("datetime").alias("first_offered"),
        F.max("datetime").alias("last_offered"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )


def summarize_incoming_by_series(
    hourly_stats: DataFrame, kind: DatasetKind, *extra_aggs: Column
) -> DataFrame:
    """Roll up ``summarize_incoming_by_hour`` output per series and flag single-batch series."""
    return hourly_stats.groupBy(*kind.series).agg(
        F.sum("offered_times").alias("offered_times"),
        F.min("first_offered").alias("first_offered"),
        F.max("last_offered").alias("last_offered"),
        (F.min("first_batch") == F.max("last_batch")).alias("single_batch"),
        *extra_aggs,
    )


def join_overview(
    series: DataFrame, overview: DataFrame, kind: DatasetKind
) -> DataFrame:
    """Left join each series to its overview row, flagging existing series with ``listed``."""
    joined = series.join(
        overview.withColumn("listed", F.lit(True)), list(kind.series), "left"
    )
    return joined.withColumn("listed", F.isnotnull("listed"))


def extend(incoming_stats: DataFrame) -> DataFrame:
    """Update each series' overview count and time range to reflect a save.

    ``incoming_stats`` is the incoming summary joined to the existing overview, with each series'
    post-save ``priced_rows``. The time range never shrinks. The first batch of a new series uses
    its distinct timestamp count; later batches use ``priced_rows``. Series with no incoming rows
    are unchanged.
    """
    is_first_batch = F.col("single_batch") & ~F.col("listed")
    updated_count = (
        F.when(F.isnull("offered_times"), F.col("overview_count"))
        .when(is_first_batch, F.col("offered_times"))
        .otherwise(F.col("priced_rows"))
    )
    return incoming_stats.withColumns(
        {
            "overview_count": updated_count,
            "start_time": F.least("start_time", "first_offered"),
            "end_time": F.greatest("end_time", "last_offered"),
        }
    )


def exclude_series(
    overview: DataFrame, series: DataFrame, kind: DatasetKind
) -> DataFrame:
    """Remove the given series from the overview."""
    return overview.join(series.select(*kind.series), list(kind.series), "left_anti")


def upsert(overview: DataFrame, changes: DataFrame, kind: DatasetKind) -> DataFrame:
    """Upsert ``changes`` into the overview by series key."""
    return exclude_series(overview, changes, kind).unionByName(
        changes.select(*overview.columns)
    )


def flag_unknown_codes(
    overview: DataFrame, kind: DatasetKind, exchanges: Exchanges
) -> DataFrame:
    """Add ``unknown_code``, identifying any series key field that would now fail save validation."""
    return overview.withColumn("unknown_code", invalid_series_field(kind, exchanges))


def audit_overview(df: DataFrame, overview: DataFrame, kind: DatasetKind) -> DataFrame:
    """Reconcile an overview against the data and assign each series a ``status``.

    The status is ``missing``, ``orphan``, ``span``, ``count`` or ``ok``. The overview count may
    match either ``stored_rows`` or ``priced_rows``, since a save can record either.
    """
    flagged_overview = overview.withColumn("listed", F.lit(True))
    status = F.expr("""CASE WHEN listed IS NULL THEN 'missing'
                WHEN stored_rows = 0 THEN 'orphan'
                WHEN NOT (start_time <=> first_time AND end_time <=> last_time) THEN 'span'
                WHEN overview_count IN (priced_rows, stored_rows) THEN 'ok'
                ELSE 'count' END""")
    stats_columns = ("stored_rows", "priced_rows", "first_time", "last_time")
    return (
        compute_series_stats(df, kind)
        .join(flagged_overview, list(kind.series), "full")
        .fillna(0, ["stored_rows", "priced_rows"])
        .select(
            *kind.series,
            status.alias("status"),
            *OVERVIEW_VALUE_COLUMNS,
            *stats_columns,
        )
    )


def build_inventory(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Roll up series statistics by kind, exchange and interval, marking subtotals with ``*``."""
    series_stats = union_bars_and_ticks(
        compute_series_stats(bars, BAR), compute_series_stats(ticks, TICK)
    )
    dimensions = ("kind", "exchange", "bar_interval")
    totals = series_stats.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail"),
        F.count("*").alias("series_count"),
        F.countDistinct("symbol", "exchange").alias("instrument_count"),
        F.sum("stored_rows").alias("row_count"),
        F.sum("priced_rows").alias("priced_rows"),
        F.max("stored_rows").alias("largest_series"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return totals.fillna("*", list(dimensions)).selectExpr(
        "detail", "* EXCEPT (detail)"
    )
