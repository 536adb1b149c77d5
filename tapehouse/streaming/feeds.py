"""Stream a feed from an inbox directory, write it to a store, and replay saved feeds."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.operators.intake import Exchanges
from tapehouse.schema import DatasetKind
from tapehouse.sources.folder import Folder
from tapehouse.store.series import SeriesStore


def read_feed(
    spark: SparkSession,
    kind: DatasetKind,
    inbox_path: str,
    max_files: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in ``inbox_path`` as a stream of feed records.

    Validation rejects whole batches, so a batch must not span micro-batches. Write each batch to
    a single file, as ``write_to_inbox`` does, so that ``max_files`` does not affect the result.
    """
    reader = spark.readStream.schema(kind.feed_schema())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(Folder(spark, inbox_path).pattern)


def start_sink(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    progress: str,
    **trigger: Any,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch`` at least once.

    ``progress`` is the checkpoint location. ``trigger`` takes the arguments of
    ``DataStreamWriter.trigger``, such as ``availableNow=True``.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", progress
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def record(
    stream: DataFrame,
    store: SeriesStore,
    progress: str,
    exchanges: Exchanges = None,
    compact_every: int = 32,
    **trigger: Any,
) -> StreamingQuery:
    """Write a feed stream to a store, updating its overview after every micro-batch.

    The stored keys are the only state and deduplicate redelivered or replayed records. There is no
    watermark, because arbitrarily late records must still be stored. Each micro-batch adds a file
    per series, so small files are compacted every ``compact_every`` micro-batches.
    """

    def save_micro_batch(batch_df: DataFrame, epoch_id: int) -> None:
        batch_df.persist()
        try:
            store.save_feed(batch_df, exchanges, stream=True)
        finally:
            batch_df.unpersist()
        if (epoch_id + 1) % compact_every == 0:
            store.compact()

    return start_sink(stream, save_micro_batch, progress, **trigger)


def split_deliveries(feed_df: DataFrame, num_deliveries: int) -> list[DataFrame]:
    """Split a saved feed into ``num_deliveries`` groups of whole batches, in ``batch_id`` order."""
    quantiles = F.percentile_approx(
        "batch_id", [i / num_deliveries for i in range(num_deliveries)], 1_000
    )
    boundaries = (feed_df.agg(quantiles).first()[0] or [])[1:]
    delivery_index = sum(
        ((F.col("batch_id") >= boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    return [feed_df.filter(delivery_index == i) for i in range(num_deliveries)]


def write_to_inbox(feed_df: DataFrame, inbox_path: str) -> None:
    """Append feed records to an inbox in batch order, without splitting a batch across files."""
    folder = Folder(feed_df.sparkSession, inbox_path)
    existing_files = set(folder.child_names())
    feed_df.repartitionByRange("batch_id").write.mode("append").parquet(inbox_path)
    # The file source orders by mtime, so stagger these concurrent writes in name (batch) order.
    for name in sorted(
        set(folder.child_names()) - existing_files, key=lambda name: (len(name), name)
    ):
        time.sleep(0.002)
        (folder / name).set_modified(time.time_ns() // 1_000_000)


def replay(
    deliveries: Iterable[DataFrame],
    kind: DatasetKind,
    inbox_path: str,
    start_query: Callable[..., StreamingQuery],
    max_files: int | None = None,
) -> None:
    """Write each delivery to ``inbox_path`` and wait for a streaming query to process it.

    ``start_query(stream, **trigger)`` is called once per delivery and resumes from its checkpoint.
    """
    for delivery_df in deliveries:
        write_to_inbox(delivery_df, inbox_path)
        stream = read_feed(delivery_df.sparkSession, kind, inbox_path, max_files)
        start_query(stream, availableNow=True).awaitTermination()
