"""Feed reports: save dry runs and gateway data quality metrics.

All reports are read-only. Redelivered records are counted once unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.measures import all_finite
from tapehouse.functions.times import micros_between
from tapehouse.operators import intake
from tapehouse.operators.intake import Exchanges, ValidationResult, filter_complete_keys
from tapehouse.operators.keyed import LookupTable, first_per_key
from tapehouse.operators.ordering import SlicedOrder, MergeableAggregate, with_lag
from tapehouse.runtime import materialize
from tapehouse.schema import ARRIVAL_ORDER, DEFAULT_ZONE, TICK, DatasetKind

# Larger values risk overflowing float32, leaving no finite value to compare against.
_MAX_FLOAT32_MAGNITUDE = 3e38
# 2**14 registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14


def report_invalid_records(
    validation: ValidationResult, kind: DatasetKind
) -> DataFrame:
    """List each invalid record with its offending value and the size of its rejected batch."""
    records = validation.refused.select(
        "record_id", "batch_id", "reason", *kind.series
    ).distinct()
    counts = records.groupBy("batch_id").agg(F.count("*").alias("batch_records"))
    batch_sizes = LookupTable(counts, ["batch_id"])
    reason_cols = zip(("symbol", "exchange", "interval"), kind.series)
    bad_value = F.coalesce(
        *(
            F.when(F.col("reason") == reason, F.col(name))
            for reason, name in reason_cols
        )
    )
    return batch_sizes.attach(records.filter("reason IS NOT NULL")).select(
        "record_id", "batch_id", "reason", bad_value.alias("bad_value"), "batch_records"
    )


def preview_save(
    feed: DataFrame,
    stored: DataFrame,
    kind: DatasetKind,
    exchanges: Exchanges,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count the records per series that a save would reject, skip, deduplicate or insert."""
    rejected_batches = intake.validate_feed(feed, kind, exchanges).refusals
    series_records = intake.with_storage_time(
        feed.dropna(subset=list(kind.series)), zone
    )
    records = rejected_batches.attach(
        series_records.select(*ARRIVAL_ORDER, *kind.key).distinct(), "left"
    )
    accepted_expr = "if(first_reason IS NULL, 1, 0) AS accepted"
    incoming = records.selectExpr(
        *kind.key, "1 AS received", accepted_expr, "false AS stored"
    )
    per_key = (
        incoming.union(stored.selectExpr(*kind.key, "0", "0", "true"))
        .groupBy(*kind.key)
        .agg(
            F.sum("received").alias("received"),
            F.sum("accepted").alias("accepted"),
            F.bool_or("stored").alias("stored"),
        )
        .withColumn("new", F.expr("accepted > 0 AND NOT stored"))
    )
    per_series = per_key.groupBy(*kind.series).agg(
        F.expr("sum(received) AS received"),
        F.expr("sum(received - accepted) AS refused"),
        F.expr("sum(if(stored, accepted, 0)) AS already_stored"),
        F.expr("count_if(new) AS to_insert"),
        F.expr("sum(if(new, accepted - 1, 0)) AS repeats"),
        F.expr("min(if(new, datetime, NULL)) AS first_new"),
        F.expr("max(if(new, datetime, NULL)) AS last_new"),
        F.expr("NOT bool_or(stored) AS new_series"),
    )
    return per_series.filter("received > 0")


def simulate_save_history(
    feed: DataFrame, kind: DatasetKind, exchanges: Exchanges, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Simulate each batch's inserts and the resulting overview, starting from an empty store.

    Saves are not replayed sequentially. Each key is attributed to the first batch that contains
    it, and the overview after a batch is a running aggregate over the series' batches.
    """
    accepted = intake.with_storage_time(
        intake.validate_feed(feed, kind, exchanges).accepted, zone
    )
    batch_key = [*kind.series, "batch_id"]
    incoming_counts = accepted.groupBy(*batch_key).agg(
        F.countDistinct("datetime").alias("offered")
    )
    insert_stats = (
        first_per_key(accepted, kind.key, ARRIVAL_ORDER)
        .groupBy(*batch_key)
        .agg(
            F.count("*").alias("inserted"),
            F.count(kind.price).alias("priced"),
            F.min("datetime").alias("earliest"),
            F.max("datetime").alias("latest"),
        )
    )
    batches = materialize(
        incoming_counts.join(insert_stats, batch_key, "left").fillna(0)
    )
    history = SlicedOrder.of(batches, kind.series, ["batch_id"]).running(
        batches,
        first_batch=MergeableAggregate.min("batch_id"),
        priced_so_far=MergeableAggregate.sum("priced"),
        start_time=MergeableAggregate.min("earliest"),
        end_time=MergeableAggregate.max("latest"),
    )
    count_expr = "if(batch_id = first_batch, offered, priced_so_far) AS overview_count"
    return history.selectExpr(
        "batch_id",
        *kind.series,
        "offered",
        "inserted",
        count_expr,
        "start_time",
        "end_time",
    )


def summarize_batches(
    feed: DataFrame, kind: DatasetKind, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Summarize the feed by batch and series to identify mixed-series or out-of-order batches."""
    batch_key = ("batch_id", *kind.series)
    records = filter_complete_keys(feed, kind, zone).select(
        "record_id", *batch_key, "datetime"
    )
    lagged = with_lag(
        records.distinct(),
        batch_key,
        ["record_id"],
        sized_like=feed,
        time_before="datetime",
    )
    summaries = materialize(
        lagged.groupBy(*batch_key).agg(
            F.count("*").alias("record_count"),
            F.countDistinct("datetime").alias("distinct_times"),
            F.min("datetime").alias("start_time"),
            F.max("datetime").alias("end_time"),
            F.expr("count_if(datetime < time_before) = 0 AS in_time_order"),
            F.min("record_id").alias("first_record"),
        )
    )
    batches = summaries.groupBy("batch_id").agg(
        F.count("*").alias("series_in_batch"),
        F.min("first_record").alias("leading_record"),
    )
    return (
        LookupTable(batches, ["batch_id"])
        .attach(summaries)
        .withColumn("leads_batch", F.expr("first_record = leading_record"))
        .drop("first_record", "leading_record")
    )


def report_precision_loss(feed: DataFrame, kind: DatasetKind) -> DataFrame:
    """Report the frequency and size of float32 rounding errors per exchange and measure."""
    records = feed.selectExpr(
        "record_id", "nvl(exchange, '') AS exchange", *kind.measures
    )
    errors = (
        records.distinct()
        .select(
            "exchange",
            F.posexplode(F.array(*kind.measures)).alias("measure_no", "value"),
        )
        .filter(F.abs("value") <= _MAX_FLOAT32_MAGNITUDE)
        .withColumn(
            "error", F.expr("abs(value - CAST(CAST(value AS float) AS double))")
        )
    )
    totals = errors.groupBy("exchange", "measure_no").agg(
        F.count("*").alias("value_count"),
        F.expr("count_if(error > 0) AS changed_count"),
        F.max("error").alias("max_error"),
        F.expr("max(if(value = 0, 0D, error / abs(value))) AS max_relative_error"),
    )
    report = totals.withColumn("measure_no", _measure_name(kind))
    return report.withColumnRenamed("measure_no", "measure_name")


def report_ignored_corrections(
    feed: DataFrame, stored: DataFrame, kind: DatasetKind, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """List incoming values that differ from stored ones and that a save would silently ignore."""
    values = F.array(*kind.measures)
    incoming = intake.conform(feed, kind, zone, dict(stored.dtypes)[kind.price]).select(
        *kind.key, F.col("row_id").alias("record_id"), values.alias("offered_value")
    )
    existing = first_per_key(stored, kind.key).select(
        *kind.key, "row_id", values.alias("stored_value")
    )
    matched = existing.join(
        incoming.select(*kind.key).distinct(), list(kind.key), "left_semi"
    )
    conflicts = (
        LookupTable(matched, kind.key)
        .attach(incoming)
        .filter("offered_value != stored_value")
    )
    pairs = F.posexplode(F.arrays_zip("stored_value", "offered_value")).alias(
        "measure_no", "pair"
    )
    return (
        first_per_key(conflicts, ["record_id"])
        .select("record_id", "row_id", *kind.key, pairs)
        .filter("NOT (pair.stored_value <=> pair.offered_value)")
        .withColumn("measure_name", _measure_name(kind))
        .select("record_id", "measure_name", "row_id", *kind.key, "pair.*")
    )


def report_timestamp_collisions(feed: DataFrame, kind: DatasetKind) -> DataFrame:
    """Count the distinct row versions per series that would be lost to timestamp collisions."""
    records = feed.dropna(subset=list(kind.key))
    version_counts = (
        records.select(*kind.key, *kind.measures)
        .distinct()
        .groupBy(*kind.key)
        .agg(F.count("*").alias("versions"))
    )
    collisions = version_counts.groupBy(*kind.series).agg(
        F.count("*").alias("distinct_times"),
        F.expr("count_if(versions > 1) AS colliding_times"),
        F.sum("versions").alias("versions"),
        F.max("versions").alias("most_versions"),
    )
    record_counts = records.groupBy(*kind.series).agg(
        F.countDistinct("record_id").alias("record_count")
    )
    return record_counts.join(collisions, list(kind.series)).selectExpr(
        *kind.series,
        "record_count",
        "distinct_times",
        "colliding_times",
        "versions - distinct_times AS lost_versions",
        "record_count - versions AS harmless_repeats",
        "most_versions",
    )


def report_late_arrivals(
    feed: DataFrame, kind: DatasetKind, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count late-arriving and backfill records per series.

    A record is late if it precedes the latest timestamp of earlier batches, and is also a backfill
    if it precedes their earliest.
    """
    batch_key = [*kind.series, "batch_id"]
    records = filter_complete_keys(feed, kind, zone).select(
        "record_id", *batch_key, "datetime"
    )
    batches = materialize(
        records.groupBy(*batch_key).agg(
            F.countDistinct("record_id").alias("records"),
            F.min("datetime").alias("earliest"),
            F.max("datetime").alias("latest"),
        )
    )
    prior_ranges = SlicedOrder.of(batches, kind.series, ["batch_id"]).running(
        batches,
        inclusive=False,
        saved_from=MergeableAggregate.min("earliest"),
        saved_to=MergeableAggregate.max("latest"),
    )
    late_batches = prior_ranges.filter("earliest < saved_to").select(
        *batch_key, "saved_from", "saved_to"
    )
    late_records = (
        LookupTable(late_batches, batch_key)
        .attach(records)
        .filter("datetime < saved_to")
        .distinct()
    )
    lateness = late_records.groupBy(*kind.series).agg(
        F.count("*").alias("late_records"),
        F.expr("count_if(datetime < saved_from) AS backfill_records"),
        F.max(micros_between("datetime", "saved_to")).alias("max_lateness_us"),
    )
    totals = batches.groupBy(*kind.series).agg(
        F.sum("records").alias("record_count"), F.count("*").alias("batch_count")
    )
    return totals.join(lateness, list(kind.series), "left").fillna(0)


def compare_gateways(feed: DataFrame) -> DataFrame:
    """Compare the prices and arrival order of shared ticks for each pair of gateways.

    Records are deduplicated by gateway and key before the self-join, so its fan-out is bounded by
    the number of gateways regardless of how often a key was sent.
    """
    gateway_key = ["gateway_name", *TICK.key]
    first_arrivals = first_per_key(
        feed.dropna(subset=gateway_key), gateway_key, ARRIVAL_ORDER
    )
    price = F.when(all_finite("last_price"), F.col("last_price")).alias("price")
    first_arrivals = first_arrivals.select(*gateway_key, price, "local_time")
    tick_pairs = first_arrivals.alias("a").join(
        first_arrivals.alias("b"), list(TICK.key)
    )
    return (
        tick_pairs.filter("a.gateway_name < b.gateway_name")
        .groupBy(
            "exchange",
            F.col("a.gateway_name").alias("gateway_a"),
            F.col("b.gateway_name").alias("gateway_b"),
        )
        .agg(
            F.count("*").alias("shared_ticks"),
            F.expr("count_if(a.price != b.price) AS price_conflicts"),
            F.expr("count_if(a.local_time < b.local_time) AS a_first"),
            F.expr("count_if(b.local_time < a.local_time) AS b_first"),
        )
    )


def estimate_growth(
    feed: DataFrame, stored: DataFrame, kind: DatasetKind, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate the distinct key count per exchange for the store, the feed and their union.

    Only HyperLogLog sketches are shuffled. Row counts are exact and include duplicates.
    """

    def build_sketch(df: DataFrame, source_name: str) -> DataFrame:
        return df.groupBy("exchange").agg(
            F.count("*").alias(f"{source_name}_rows"),
            F.hll_sketch_agg(F.xxhash64(*kind.key), _HLL_PRECISION_BITS).alias(
                source_name
            ),
        )

    incoming = filter_complete_keys(feed, kind, zone)
    sketches = build_sketch(stored, "stored").join(
        build_sketch(incoming, "feed"), "exchange", "full"
    )
    union_sketch = F.coalesce(F.hll_union("stored", "feed"), "stored", "feed")
    return sketches.select(
        "exchange",
        "stored_rows",
        "feed_rows",
        F.hll_sketch_estimate("stored").alias("stored_keys"),
        F.hll_sketch_estimate("feed").alias("feed_keys"),
        F.hll_sketch_estimate(union_sketch).alias("combined_keys"),
    ).fillna(0)


def _measure_name(kind: DatasetKind) -> Column:
    return F.lit(list(kind.measures))[F.col("measure_no")]
