"""Jobs that validate and profile the feeds without saving them to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import feed_reports, intake
from tapehouse.plans.workspace import build_for_both_kinds
from tapehouse.runtime import new_scratch_path
from tapehouse.schema import BAR, TICK, DatasetKind
from tapehouse.sources.inputs import InputTables


def validate_feeds(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the invalid records in both feeds and write their batches to a quarantine directory."""
    inputs = InputTables(spark, data_dir)
    exchanges = inputs.exchange_codes()
    quarantine_dir = folder or new_scratch_path(spark, "quarantine")

    def validate(kind: DatasetKind) -> DataFrame:
        validation_result = intake.validate_feed(inputs.feed(kind), kind, exchanges)
        validation_result.refused.write.parquet(f"{quarantine_dir}/{kind.table}")
        return feed_reports.report_invalid_records(validation_result, kind)

    return build_for_both_kinds(spark, validate)


def preview_tick_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a save of the tick feed and report the effect on each series."""
    inputs = InputTables(spark, data_dir)
    exchanges = inputs.exchange_codes()
    return feed_reports.preview_save(inputs.feed(TICK), inputs.ticks(), TICK, exchanges)


def bar_save_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate saving the bar feed to an empty store; report the inserts and overview per batch."""
    inputs = InputTables(spark, data_dir)
    return feed_reports.simulate_save_history(
        inputs.feed(BAR), BAR, inputs.exchange_codes()
    )


def summarize_tick_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tick batch per series to identify mixed-series and unsorted batches."""
    return feed_reports.summarize_batches(InputTables(spark, data_dir).feed(TICK), TICK)


def narrowing_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the precision loss from storing both feeds' measures as 32-bit floats."""
    inputs = InputTables(spark, data_dir)
    return build_for_both_kinds(
        spark, lambda kind: feed_reports.report_precision_loss(inputs.feed(kind), kind)
    )


def ignored_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrected values in the bar feed that a save would ignore."""
    inputs = InputTables(spark, data_dir)
    return feed_reports.report_ignored_corrections(inputs.feed(BAR), inputs.bars(), BAR)


def same_time_tick_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct ticks per series that a save would drop due to timestamp collisions."""
    return feed_reports.report_timestamp_collisions(
        InputTables(spark, data_dir).feed(TICK), TICK
    )


def late_tick_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and delay of late-arriving ticks per series."""
    return feed_reports.report_late_arrivals(
        InputTables(spark, data_dir).feed(TICK), TICK
    )


def compare_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices and latency across gateways that deliver the same ticks."""
    return feed_reports.compare_gateways(InputTables(spark, data_dir).feed(TICK))


def estimate_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the store's distinct key count per exchange if the feeds were saved."""
    inputs = InputTables(spark, data_dir)
    return build_for_both_kinds(
        spark,
        lambda kind: feed_reports.estimate_growth(
            inputs.feed(kind), inputs.rows(kind), kind
        ),
    )
