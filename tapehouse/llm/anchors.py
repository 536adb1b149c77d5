"""Content-defined chunking that assigns identical windows to chunks with the same anchor.

A window's *anchor* is its minimizer: the lowest-hash substring of one third its length (Schleimer,
Wilkerson and Aiken, 2003). It depends only on the window's bytes. A *chunk* is a run of consecutive
windows that share an anchor, so it is shorter than two windows and contains no duplicate window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tapehouse.llm.arrays import (
    RollingHash,
    to_bytes_and_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
    split_batches,
)

CHUNK_SCHEMA = "anchor long, digest long, doc_id long, start int, end int"
_BLOCK_BITS = 16


def cut_pieces(
    batches: Iterable[pa.RecordBatch], width: int, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split each ``content`` value into chunks, using windows of ``width`` bytes.

    ``crowded`` is a sorted array of hot anchors. Their chunks are split into single windows, each
    with its own digest as the anchor. Duplicates of an earlier chunk in the same batch are merged
    into spans with a null ``digest``.
    """
    hasher = RollingHash()
    for batch in split_batches(
        batches, ["content"], max_bytes=16 << 20, max_rows=1 << 20
    ):
        data, offsets = to_bytes_and_offsets(batch["content"])
        step = max((1 << _BLOCK_BITS) - width, width)
        block_chunks = [
            _chunk_block(
                hasher,
                data[pos : pos + step + width - 1],
                offsets - pos,
                width,
                crowded,
            )
            for pos in range(0, len(data) - width + 1, step)
        ]
        if not block_chunks:
            continue
        anchor, digest, row, start, end = np.concatenate(block_chunks, axis=1)
        doc_id = batch["doc_id"].to_numpy()[row]

        first, is_duplicate = find_first_occurrences([anchor, digest], doc_id, start)
        yield _to_record_batch(
            anchor[first], digest[first], doc_id[first], start[first], end[first]
        )

        doc_id, start, end = merge_spans(
            doc_id[is_duplicate], start[is_duplicate], end[is_duplicate]
        )
        position_hash = mix64((doc_id << 20 ^ start).view(np.uint64)).view(np.int64)
        yield _to_record_batch(
            position_hash, pa.nulls(len(start), pa.int64()), doc_id, start, end
        )


def find_first_occurrences(
    keys: list[np.ndarray], doc_id: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each key's first occurrence, and a mask of duplicate rows.

    A row is a duplicate if its ``(doc_id, start)`` differs from that of its key's first occurrence.
    """
    order = np.lexsort((start, doc_id, *keys))
    is_run_start = run_start_mask(*(key[order] for key in keys))
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    return np.sort(order[is_run_start]), (doc_id != doc_id[first_idx]) | (
        start != start[first_idx]
    )


def merge_spans(
    key: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per key. The result is sorted by key and start."""
    order = np.lexsort((start, key))
    key = key[order]
    start = start[order]
    end = end[order]
    key_offset = np.cumsum(run_start_mask(key)) << 32
    max_end = np.maximum.accumulate(end + key_offset)
    is_span_start = np.ones(len(key), bool)
    is_span_start[1:] = (start + key_offset)[1:] > max_end[:-1]
    return (
        key[is_span_start],
        start[is_span_start],
        (max_end - key_offset)[np.roll(is_span_start, -1)],
    )


def _to_record_batch(anchor, digest, doc_id, start, end) -> pa.RecordBatch:
    span_columns = {
        "doc_id": doc_id,
        "start": start.astype(np.int32),
        "end": end.astype(np.int32),
    }
    return pa.record_batch({"anchor": anchor, "digest": digest, **span_columns})


def _chunk_block(
    hasher: RollingHash,
    block: np.ndarray,
    offsets: np.ndarray,
    width: int,
    crowded: np.ndarray,
) -> np.ndarray:
    """Chunk a block's windows, returning stacked anchors, digests, text indices, starts and ends."""
    anchor_len = -(-width // 3)
    position_mask = np.uint64((1 << (_BLOCK_BITS + width.bit_length())) - 1)
    hasher.load(block)
    hashes = hasher.between(
        slice(0, len(block) - anchor_len + 1), slice(anchor_len, None)
    )
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_hashes, width - anchor_len + 1)

    is_chunk_start = run_start_mask(minimizers)
    boundaries = offsets[slice(*np.searchsorted(offsets, [0, len(block) + 1]))]
    boundaries = np.concatenate([boundaries, boundaries - width + 1])
    is_chunk_start[
        boundaries[(boundaries >= 0) & (boundaries < len(is_chunk_start))]
    ] = True
    start = np.flatnonzero(is_chunk_start)
    window_counts = np.diff(start, append=len(is_chunk_start))
    in_bounds = start + width <= offsets[np.searchsorted(offsets, start, "right")]
    start = start[in_bounds]
    window_counts = window_counts[in_bounds]
    anchor = mix64(hashes[minimizers[start] & position_mask]).view(np.int64)

    is_cold = np.searchsorted(crowded, anchor) == np.searchsorted(
        crowded, anchor, "right"
    )
    hot_window_starts = concat_ranges(start[~is_cold], window_counts[~is_cold])
    end = (
        np.concatenate([(start + window_counts - 1)[is_cold], hot_window_starts])
        + width
    )
    start = np.concatenate([start[is_cold], hot_window_starts])
    digest = mix64(hasher.between(start, end) + (end - start).view(np.uint64)).view(
        np.int64
    )
    anchor = np.concatenate([anchor[is_cold], digest[np.count_nonzero(is_cold) :]])
    row = np.searchsorted(offsets, start, "right") - 1
    return np.stack([anchor, digest, row, start - offsets[row], end - offsets[row]])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
