"""Exact substring deduplication using suffix arrays.

Building a single suffix array over the corpus column by column is impractical: it would need a full
pass for each byte of the longest document. Instead, Spark first partitions the corpus into many
groups of short chunks, so that identical windows land in the same group (see ``anchors``).
Identical chunks are deduplicated, and a chunk with a unique anchor can be skipped entirely. In each
group's suffix array (see ``bwt``), identical windows are adjacent entries with a long common
prefix, and all but the first occurrence are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.anchors import (
    CHUNK_SCHEMA,
    cut_pieces,
    find_first_occurrences,
    merge_spans,
)
from tapehouse.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    flatten_struct_field,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    split_batches,
)
from tapehouse.llm.bwt import build_suffix_array, private_folder
from tapehouse.llm.frames import select_texts_with_id, materialise

_CHUNKS_PER_BATCH = 16_384
# Sampling only determines which anchors are split up; it does not affect the results.
_HOT_ANCHOR_SAMPLE_FRACTION = 0.02
_MAX_HOT_ANCHORS = 500_000
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, skew_threshold: int = 2_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An earlier occurrence has a lower ``doc_id``, or a lower offset in the same text. Substrings are
    matched against the original input, may overlap, and never cross documents. Returns each row's
    ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes, which may contain partial
    multi-byte characters.

    Nothing is removed from null, empty or short texts. Rows with a null id are dropped. Rows that
    share an id are treated as redeliveries of one document: they are not deduplicated against each
    other and have the same spans removed. Anchors with more than about ``skew_threshold`` distinct
    chunks are spread over all tasks. Identical chunks are detected by anchor and 64-bit digest.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(docs).select(
        "doc_id", F.col("text").cast("binary").alias("content")
    )
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(texts, min_bytes, skew_threshold)
    )
    chunks = texts.mapInArrow(
        lambda batches: cut_pieces(batches, min_bytes, hot_anchors.value), CHUNK_SCHEMA
    )
    classified = materialise(_classify_chunks(chunks))

    chunk_content = F.substr(
        "content", F.col("start") + 1, F.col("end") - F.col("start")
    )
    find_spans = partial(
        _find_duplicate_spans,
        width=min_bytes,
        parent=spark.sparkContext.getCheckpointDir(),
    )
    duplicate_spans = (
        texts.join(classified, "doc_id")
        .select("doc_id", "content", F.inline("contested"))
        .select("anchor", "doc_id", "start", chunk_content.alias("content"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_spans, "doc_id long, start int, end int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("found"))
    )
    spans = F.flatten(F.array_compact(F.array("copied", "found")))
    # The inner join above pushes no extra filter into ``texts``, so both joins reuse one shuffle.
    return (
        texts.join(classified, "doc_id", "left")
        .join(duplicate_spans, "doc_id", "left")
        .select("doc_id", "content", spans.alias("spans"))
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _find_hot_anchors(texts: DataFrame, width: int, skew_threshold: int) -> np.ndarray:
    """Return the anchors with the most distinct chunks, such as those in a short, common line."""
    split_into_chunks = partial(cut_pieces, width=width, crowded=np.zeros(0, np.int64))
    hot_anchors = (
        texts.sample(_HOT_ANCHOR_SAMPLE_FRACTION, seed=0)
        .mapInArrow(split_into_chunks, CHUNK_SCHEMA)
        .groupBy("anchor")
        .agg(F.count_distinct("digest").alias("pieces"))
        .filter(F.col("pieces") > skew_threshold * _HOT_ANCHOR_SAMPLE_FRACTION)
        .orderBy(F.desc("pieces"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy())


def _classify_chunks(chunks: DataFrame) -> DataFrame:
    """Collect each document's duplicate chunks and candidate chunks.

    ``copied`` holds exact duplicates of an earlier chunk. ``contested`` holds chunks that share an
    anchor with a different chunk and need a suffix array comparison.
    """
    anchor_window = Window.partitionBy("anchor").orderBy("digest", "doc_id", "start")
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    digest = F.col("digest")
    prev_digest = F.lag("digest").over(anchor_window)
    same_doc, same_start = (
        F.col(name) == F.lag(name).over(anchor_window) for name in ("doc_id", "start")
    )
    is_duplicate = digest.isNull() | (digest == prev_digest) & ~(same_doc & same_start)
    is_candidate = digest != F.coalesce(
        prev_digest, F.max("digest").over(unbounded_window)
    )
    return (
        chunks.withColumns({"copied": is_duplicate, "contested": is_candidate})
        .filter("copied OR contested")
        .select(
            "doc_id", "start", "end", F.expr("if(contested, anchor, NULL) AS anchor")
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "collect_list(struct(start, end)) FILTER (WHERE anchor IS NULL) AS copied"
            ),
            F.expr(
                "collect_list(struct(anchor, start, end)) FILTER (WHERE anchor IS NOT NULL)"
            ).alias("contested"),
        )
    )


def _find_duplicate_spans(
    batches: Iterable[pa.RecordBatch], width: int, parent: str
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that duplicate an earlier one. Chunks must be sorted by anchor."""
    for chunks in _rebatch_by_anchor(batches):
        with private_folder(parent) as temp_dir:
            suffixes = build_suffix_array(
                *to_bytes_and_offsets(chunks["content"]), width, temp_dir
            )
        matches_prev = suffixes.common >= width
        match_idx = np.flatnonzero(matches_prev | np.roll(matches_prev, -1))
        group_id = np.cumsum(~matches_prev[match_idx])
        chunk_idx = suffixes.string[match_idx]
        doc_id = chunks["doc_id"].to_numpy()[chunk_idx]
        start = chunks["start"].to_numpy()[chunk_idx] + suffixes.offset[match_idx]
        _, duplicates = find_first_occurrences([group_id], doc_id, start)
        doc_id, start, end = merge_spans(
            doc_id[duplicates], start[duplicates], start[duplicates] + width
        )
        yield pa.record_batch(
            {"doc_id": doc_id, "start": start, "end": end.astype(np.int32)}
        )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks sorted by anchor so that no anchor is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        chunks = pa.concat_batches([*buffered, batch])
        anchors = chunks["anchor"].to_numpy()
        split_idx = int(np.searchsorted(anchors, anchors[-1]))
        if split_idx >= _CHUNKS_PER_BATCH:
            yield chunks[:split_idx]
            chunks = chunks[split_idx:]
        buffered = [chunks]
    yield from buffered


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["content"], max_bytes=4 << 20):
        data, offsets = to_bytes_and_offsets(batch["content"])
        sizes, row_idx = np.diff(offsets), parent_indices(list_lengths(batch["spans"]))
        start, end = (
            flatten_struct_field(batch["spans"], name).clip(max=sizes[row_idx])
            for name in ("start", "end")
        )
        row_idx, start, end = merge_spans(
            row_idx[start < end], start[start < end], end[start < end]
        )

        boundaries = (offsets[row_idx] + [start, end]).T.ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(end - start)[span_offsets],
                ),
            }
        )
