"""Jobs that repair, purge, migrate and audit a store."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import loading, overviews, thinning
from tapehouse.plans.workspace import (
    create_store_with_copied_overviews,
    create_store_with_computed_overviews,
    create_empty_store,
    build_for_both_kinds,
    reopen_store,
    create_store_with_empty_overviews,
)
from tapehouse.runtime import run_concurrently, new_scratch_path
from tapehouse.schema import BAR, DEFAULT_ZONE, TICK, DatasetKind
from tapehouse.sources.folder import Folder
from tapehouse.sources.inputs import InputTables
from tapehouse.store import transfer, upkeep
from tapehouse.store.market import MarketStore


def nightly_tick_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tick feed, apply deletes, compact, and reconcile row counts per series."""
    inputs = InputTables(spark, data_dir)
    store = create_store_with_copied_overviews(inputs, TICK)
    reconciliation = upkeep.nightly_cycle(
        store.ticks,
        inputs.feed(TICK),
        inputs.table("delete_requests"),
        inputs.exchange_codes(),
    )
    return upkeep.with_holdings(reconciliation, reopen_store(store).ticks)


def rebuild_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both overviews from the stored rows, and return them."""
    store = create_store_with_empty_overviews(InputTables(spark, data_dir), BAR, TICK)
    store.rebuild_overviews()
    return overviews.union_bars_and_ticks(store.bars.overview(), store.ticks.overview())


def audit_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both overviews with the stored rows for each series."""
    inputs = InputTables(spark, data_dir)
    return build_for_both_kinds(
        spark,
        lambda kind: overviews.audit_overview(
            inputs.rows(kind), inputs.overview(kind), kind
        ),
    )


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored data by kind, exchange and interval, with subtotals."""
    inputs = InputTables(spark, data_dir)
    return overviews.build_inventory(inputs.bars(), inputs.ticks())


def dedupe_stored_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored ticks by key and report each duplicated key."""
    store = create_store_with_empty_overviews(InputTables(spark, data_dir), TICK)
    return upkeep.remove_repeated_keys(store.ticks)


def apply_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored bars with the feed's latest values and return the rewritten series."""
    inputs = InputTables(spark, data_dir)
    store = create_store_with_empty_overviews(inputs, BAR)
    return upkeep.apply_corrections(
        store.bars, inputs.feed(BAR), inputs.exchange_codes()
    )


def merge_symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bar series that were saved under different spellings of the same symbol."""
    store = create_store_with_empty_overviews(InputTables(spark, data_dir), BAR)
    return upkeep.merge_spellings(store.bars)


def purge_idle_series(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 10, 25)
) -> DataFrame:
    """Delete the series without data since ``cutoff``, and report on every series."""
    store = create_store_with_empty_overviews(InputTables(spark, data_dir), BAR, TICK)
    purge_tasks = (
        partial(upkeep.purge_idle, dataset, cutoff)
        for dataset in (store.bars, store.ticks)
    )
    bar_report, tick_report = run_concurrently(spark, *purge_tasks)
    reopened_store = reopen_store(store)
    return overviews.union_bars_and_ticks(
        upkeep.with_holdings(bar_report, reopened_store.bars),
        upkeep.with_holdings(tick_report, reopened_store.ticks),
    ).drop("listed")


def archive_old_ticks(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 11, 1)
) -> DataFrame:
    """Move the ticks before ``cutoff`` to an archive store, and list the series in both stores."""
    live_store = create_store_with_computed_overviews(
        InputTables(spark, data_dir), TICK
    )
    archive_store = create_empty_store(spark)
    transfer.archive_before(live_store.ticks, archive_store.ticks, cutoff)

    def summarize_store(name: str, store: MarketStore) -> DataFrame:
        counts = upkeep.row_counts(store.ticks.rows(), store.ticks, "row_count")
        summary = counts.join(store.ticks.overview(), list(TICK.series), "left")
        return summary.selectExpr(f"'{name}' AS store_name", "*")

    return summarize_store("live", live_store).union(
        summarize_store("archive", archive_store)
    )


def erase_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete each load request's time range from the store, and report on every series."""
    inputs = InputTables(spark, data_dir)
    store = create_store_with_copied_overviews(inputs, BAR, TICK)

    def delete_ranges(kind: DatasetKind) -> DataFrame:
        ranges = loading.prepare_requests(
            inputs.table("load_requests"), kind, store.zone
        )
        deleted_counts = store.of(kind).erase_ranges(ranges)
        dataset = reopen_store(store).of(kind)
        remaining_counts = upkeep.row_counts(dataset.rows(), dataset, "rows_after")
        join_keys = list(kind.series)
        return (
            deleted_counts.join(remaining_counts, join_keys, "full")
            .fillna(0)
            .join(dataset.overview(), join_keys, "left")
        )

    return build_for_both_kinds(spark, delete_ranges)


def migrate_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy bars within the overview's time ranges to a new store and report what was not copied."""
    inputs = InputTables(spark, data_dir)
    return transfer.migrate_listed(
        inputs.bars(), inputs.overview(BAR), create_empty_store(spark).bars
    )


def rezone_bars(
    spark: SparkSession,
    data_dir: str,
    zone: str = "America/New_York",
    root: str | None = None,
) -> DataFrame:
    """Copy the stored bars to a new store that uses ``zone`` as its storage time zone."""
    target_store = MarketStore(spark, root or new_scratch_path(spark, "store"), zone)
    return transfer.rezone_bars(
        InputTables(spark, data_dir).bars(), DEFAULT_ZONE, target_store.bars
    )


def thin_ticks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Downsample ticks into a new table for long-term retention and return the retained ticks."""
    retained_ticks = thinning.thin_ticks(InputTables(spark, data_dir).ticks())
    output_dir = Folder(spark, folder or new_scratch_path(spark, "thinned-ticks"))
    retained_ticks.write.parquet(output_dir.path)
    return output_dir.read_parquet(retained_ticks.schema).select(
        "row_id", *TICK.key, "last_price", "stands_for"
    )
