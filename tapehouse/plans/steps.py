"""Individual steps of the save, load and delete operations, exposed as standalone jobs.

Each job returns one step's output for the given data, which helps debug unexpected results.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators import intake, loading, overviews
from tapehouse.operators.keyed import LookupTable
from tapehouse.operators.ordering import SlicedOrder, MergeableAggregate
from tapehouse.plans.workspace import (
    create_store_with_copied_overviews,
    build_for_both_kinds,
    reopen_store,
    create_store_with_empty_overviews,
)
from tapehouse.runtime import materialize, run_concurrently
from tapehouse.schema import (
    BAR,
    KINDS,
    OVERVIEW_VALUE_COLUMNS,
    TICK,
    TIME_ORDER,
    DatasetKind,
)
from tapehouse.sources.inputs import InputTables


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, populate its bars, reopen it, and list each table's schema and row count."""
    store = reopen_store(
        create_store_with_empty_overviews(InputTables(spark, data_dir), BAR)
    )
    table_summaries = (
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(", ".join(map(" ".join, df.dtypes))).alias("column_list"),
            F.count("*").alias("row_count"),
        )
        for name, df in store.tables().items()
    )
    return reduce(DataFrame.union, table_summaries)


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both feeds to a populated store, compact it, and count each series' rows and files."""
    inputs = InputTables(spark, data_dir)
    store = create_store_with_copied_overviews(inputs, *KINDS)
    exchanges = inputs.exchange_codes()
    save_tasks = (
        partial(store.of(kind).save_feed, inputs.feed(kind), exchanges)
        for kind in KINDS
    )
    run_concurrently(spark, *save_tasks)
    store.compact()
    return overviews.union_bars_and_ticks(
        store.bars.file_counts(), store.ticks.file_counts()
    )


def bar_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the bar feed to the storage schema."""
    return intake.conform(InputTables(spark, data_dir).feed(BAR), BAR)


def tick_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the tick feed to the storage schema."""
    return intake.conform(InputTables(spark, data_dir).feed(TICK), TICK)


def to_storage_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick record's timestamp in epoch microseconds and in storage time."""
    feed = InputTables(spark, data_dir).feed(TICK)
    timestamps = feed.select(
        "record_id", F.unix_micros("datetime").alias("epoch_us"), "datetime"
    )
    return intake.with_storage_time(timestamps)


def from_storage_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored tick's storage time and the epoch microseconds reported on load."""
    loaded_ticks = loading.with_load_metadata(InputTables(spark, data_dir).ticks())
    return loaded_ticks.select("row_id", "datetime", "epoch_us")


def range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load requests with their bounds converted to storage time."""
    return loading.with_storage_bounds(
        InputTables(spark, data_dir).table("load_requests")
    )


def narrow_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar record's measures before and after downcasting to 32-bit floats."""
    original_measures = {f"offered_{name}": F.col(name) for name in BAR.measures}
    feed = InputTables(spark, data_dir).feed(BAR).withColumns(original_measures)
    conformed = intake.conform(feed, BAR, keep=list(original_measures))
    return conformed.selectExpr(
        "row_id AS record_id", *original_measures, *BAR.measures
    )


def validate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored series whose symbol, exchange or interval would now fail validation."""
    inputs = InputTables(spark, data_dir)
    exchanges = inputs.exchange_codes()

    def find_invalid_series(kind: DatasetKind) -> DataFrame:
        series_counts = (
            inputs.rows(kind)
            .groupBy(*kind.series)
            .agg(F.count("*").alias("stored_rows"))
        )
        return overviews.flag_unknown_codes(series_counts, kind, exchanges).filter(
            "unknown_code IS NOT NULL"
        )

    return build_for_both_kinds(spark, find_invalid_series)


def bar_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that saving the feed would insert, with their source batch and record."""
    return _get_rows_to_insert(InputTables(spark, data_dir), BAR)


def tick_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that saving the feed would insert, with their source batch and record."""
    return _get_rows_to_insert(InputTables(spark, data_dir), TICK)


def bar_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars partitioned by series, and read them back."""
    return create_store_with_empty_overviews(
        InputTables(spark, data_dir), BAR
    ).bars.rows()


def tick_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticks partitioned by series, and read them back."""
    return create_store_with_empty_overviews(
        InputTables(spark, data_dir), TICK
    ).ticks.rows()


def write_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticks, and number each series' rows by their physical position in its files."""
    store = create_store_with_empty_overviews(InputTables(spark, data_dir), TICK)
    ticks = store.ticks.rows(["file_name", "row_index"])
    file_key = [*TICK.series, "file_name"]
    file_stats = materialize(_summarize_files(ticks, file_key))
    file_order = SlicedOrder.of(file_stats, TICK.series, ["first"])
    offsets = file_order.running(file_stats, through=MergeableAggregate.sum("rows"))
    ticks_with_offsets = LookupTable(offsets, file_key).attach(ticks)
    return ticks_with_offsets.selectExpr(
        "row_id", *TICK.key, "through - rows + row_index + 1 AS position_no"
    )


def load_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested bars from a newly written store and report the order they are returned in."""
    inputs = InputTables(spark, data_dir)
    store = create_store_with_empty_overviews(inputs, BAR)
    loaded_bars = store.bars.load_requests(inputs.table("load_requests"))
    return loaded_bars.select("request_id", "seq_no", *BAR.key, BAR.price)


def bar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars with a close price in each series."""
    return _count_priced_rows(InputTables(spark, data_dir), BAR)


def tick_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks with a last price in each series."""
    return _count_priced_rows(InputTables(spark, data_dir), TICK)


def bar_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range per series across the accepted bar batches."""
    return _summarize_incoming(
        _get_incoming_rows(InputTables(spark, data_dir), BAR), BAR
    )


def tick_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range per series across the accepted tick batches."""
    return _summarize_incoming(
        _get_incoming_rows(InputTables(spark, data_dir), TICK), TICK
    )


def bar_overview_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing overview row, if any, for each series in the bar feed."""
    return _look_up_feed_series(InputTables(spark, data_dir), BAR)


def tick_overview_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing overview row, if any, for each series in the tick feed."""
    return _look_up_feed_series(InputTables(spark, data_dir), TICK)


def bar_overview_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that saving the bar feed would make to existing overview rows."""
    return _extend_overview(InputTables(spark, data_dir), BAR)


def tick_overview_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that saving the tick feed would make to existing overview rows."""
    return _extend_overview(InputTables(spark, data_dir), TICK)


def bar_overview_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar overview with recomputed stats upserted, retaining series without bars."""
    return _refresh_overview(InputTables(spark, data_dir), BAR)


def tick_overview_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick overview with recomputed stats upserted, retaining series without ticks."""
    return _refresh_overview(InputTables(spark, data_dir), TICK)


def bar_overview_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bar overview, flagging codes that are no longer valid."""
    inputs = InputTables(spark, data_dir)
    return overviews.flag_unknown_codes(
        inputs.overview(BAR), BAR, inputs.exchange_codes()
    )


def tick_overview_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tick overview, flagging codes that are no longer valid."""
    inputs = InputTables(spark, data_dir)
    return overviews.flag_unknown_codes(
        inputs.overview(TICK), TICK, inputs.exchange_codes()
    )


def bar_overview_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar overview that would result from applying the delete requests."""
    return _get_overview_after_deletes(InputTables(spark, data_dir), BAR)


def tick_overview_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick overview that would result from applying the delete requests."""
    return _get_overview_after_deletes(InputTables(spark, data_dir), TICK)


def _summarize_files(df: DataFrame, file_key: list[str]) -> DataFrame:
    """Return each file's row count (``rows``) and its first row's timestamp and ID (``first``)."""
    # Aggregate each field separately: min() on a struct would make every task sort its input.
    first_row = F.struct(
        *(F.min(F.when(F.col("row_index") == 0, F.col(name))) for name in TIME_ORDER)
    )
    return df.groupBy(*file_key).agg(
        first_row.alias("first"), F.count("*").alias("rows")
    )


def _get_incoming_rows(inputs: InputTables, kind: DatasetKind) -> DataFrame:
    validation_result = intake.validate_feed(
        inputs.feed(kind), kind, inputs.exchange_codes()
    )
    return intake.conform(validation_result.accepted, kind)


def _summarize_incoming(incoming_rows: DataFrame, kind: DatasetKind) -> DataFrame:
    return overviews.summarize_incoming_by_series(
        overviews.summarize_incoming_by_hour(incoming_rows, kind), kind
    )


def _get_rows_to_insert(inputs: InputTables, kind: DatasetKind) -> DataFrame:
    new_rows = intake.find_rows_to_insert(
        _get_incoming_rows(inputs, kind), inputs.rows(kind), kind
    )
    return new_rows.select("batch_id", "row_id", *kind.columns)


def _count_priced_rows(inputs: InputTables, kind: DatasetKind) -> DataFrame:
    return overviews.compute_series_stats(inputs.rows(kind), kind).select(
        *kind.series, "priced_rows"
    )


def _look_up_feed_series(inputs: InputTables, kind: DatasetKind) -> DataFrame:
    series = inputs.feed(kind).select(*kind.series).dropna().distinct()
    return overviews.join_overview(series, inputs.overview(kind), kind)


def _extend_overview(inputs: InputTables, kind: DatasetKind) -> DataFrame:
    incoming_rows = _get_incoming_rows(inputs, kind)
    stored_rows = inputs.rows(kind)
    merged_rows = stored_rows.unionByName(
        intake.find_rows_to_insert(incoming_rows, stored_rows, kind).drop("batch_id")
    )
    incoming_summary = overviews.join_overview(
        _summarize_incoming(incoming_rows, kind), inputs.overview(kind), kind
    )
    series_stats = incoming_summary.filter("listed").join(
        overviews.compute_series_stats(merged_rows, kind), list(kind.series)
    )
    return overviews.extend(series_stats).select(*kind.series, *OVERVIEW_VALUE_COLUMNS)


def _refresh_overview(inputs: InputTables, kind: DatasetKind) -> DataFrame:
    return overviews.upsert(
        inputs.overview(kind), overviews.compute_overview(inputs.rows(kind), kind), kind
    )


def _get_overview_after_deletes(inputs: InputTables, kind: DatasetKind) -> DataFrame:
    requests = inputs.table("delete_requests").filter(F.col("kind") == kind.name)
    return overviews.exclude_series(
        inputs.overview(kind), requests.select(*kind.series).distinct(), kind
    )
