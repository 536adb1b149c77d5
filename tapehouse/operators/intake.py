"""Ingestion steps: validate records, conform them to the storage schema and select new rows.

A *feed* is a table of records, each with a ``record_id`` and the ``batch_id`` of the save call that
submitted it. Rows with a duplicate ``record_id`` are redeliveries.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.times import to_storage_time
from tapehouse.operators.keyed import LookupTable, first_per_key
from tapehouse.schema import BAR_SECONDS, DEFAULT_ZONE, DatasetKind

# Allowed exchange codes: a collection, a DataFrame with an ``exchange`` column, or ``None`` (any).
Exchanges = Collection[str] | DataFrame | None


def invalid_series_field(kind: DatasetKind, exchanges: Exchanges) -> Column:
    """Return a row's first invalid series field (symbol, exchange or interval), or null if none.

    Codes must match exactly. With ``exchanges=None``, any non-null exchange is valid.
    """

    def is_invalid_code(name: str, codes: Exchanges) -> Column:
        if isinstance(codes, DataFrame):
            return F.when(F.col(name).isin(codes.select(name)), False).otherwise(True)
        return (
            F.isnull(name)
            if codes is None
            else F.isnull(name) | ~F.col(name).isin(*codes)
        )

    reason = F.when(F.isnull("symbol") | (F.col("symbol") == ""), "symbol")
    reason = reason.when(is_invalid_code("exchange", exchanges), "exchange")
    if "bar_interval" in kind.series:
        reason = reason.when(is_invalid_code("bar_interval", BAR_SECONDS), "interval")
    return reason


def invalid_reason(kind: DatasetKind, exchanges: Exchanges) -> Column:
    """Return a record's rejection reason, or null if it is valid. Measures are not validated."""
    return invalid_series_field(kind, exchanges).when(F.isnull("datetime"), "datetime")


def as_feed(records: DataFrame, kind: DatasetKind) -> DataFrame:
    """Convert plain records to a single-batch feed.

    If ``record_id`` is missing, it is set to a hash of the record's values, so that deduplication
    is deterministic regardless of how the input is partitioned.
    """
    if "record_id" not in records.columns:
        null_flags = (F.isnull(name) for name in kind.columns)
        records = records.withColumn(
            "record_id", F.xxhash64(*kind.columns, *null_flags)
        )
    return records.withColumn("batch_id", F.lit(0).cast("bigint"))


def with_storage_time(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Convert ``datetime`` from ``timestamp`` to storage time; leave ``timestamp_ntz`` as is."""
    time_type = dict(records.dtypes)["datetime"]
    if time_type == "timestamp":
        return records.withColumn("datetime", to_storage_time("datetime", zone))
    if time_type != "timestamp_ntz":
        raise TypeError(f"datetime must be timestamp or timestamp_ntz, not {time_type}")
    return records


def conform(
    feed: DataFrame,
    kind: DatasetKind,
    zone: str = DEFAULT_ZONE,
    measure_type: str = "float",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform feed records to the storage schema, retaining their ``batch_id``.

    ``record_id`` serves as a temporary ``row_id`` until a save assigns one. ``local_time`` comes
    from the recorder's clock and is not converted. Columns outside the storage schema are dropped
    unless listed in ``keep``.
    """
    column_exprs = (
        f"CAST({name} AS {measure_type}) AS {name}" if name in kind.measures else name
        for name in kind.columns
    )
    return with_storage_time(feed, zone).selectExpr(
        "batch_id", "CAST(record_id AS bigint) AS row_id", *column_exprs, *keep
    )


def filter_complete_keys(
    feed: DataFrame, kind: DatasetKind, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return records with no null key columns, in storage time. Codes are not validated."""
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in kind.key)
    return with_storage_time(feed.filter(has_key), zone)


@dataclass(frozen=True)
class ValidationResult:
    """A feed split into accepted and rejected batches. Any invalid record rejects its batch."""

    feed: DataFrame
    refusals: LookupTable

    @property
    def accepted(self) -> DataFrame:
        return self.refusals.others(self.feed).drop("reason")

    @property
    def refused(self) -> DataFrame:
        """All records in rejected batches. Only the invalid ones have a non-null ``reason``."""
        return self.refusals.matching(self.feed)


def validate_feed(
    feed: DataFrame, kind: DatasetKind, exchanges: Exchanges
) -> ValidationResult:
    """Find the batches to reject, each with the reason from its first invalid record."""
    validated = feed.withColumn("reason", invalid_reason(kind, exchanges))
    rejected_batches = (
        validated.filter("reason IS NOT NULL")
        .groupBy("batch_id")
        .agg(F.min_by("reason", "record_id").alias("first_reason"))
    )
    return ValidationResult(validated, LookupTable(rejected_batches, ["batch_id"]))


def find_rows_to_insert(
    incoming: DataFrame, stored: DataFrame, kind: DatasetKind
) -> DataFrame:
    """Deduplicate incoming rows by key, keeping the first arrival, and drop keys already stored."""
    deduplicated = first_per_key(incoming, kind.key, ("batch_id", "row_id"))
    return deduplicated.join(
        stored.select(*kind.key).distinct(), list(kind.key), "left_anti"
    )
