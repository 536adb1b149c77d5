"""External-memory suffix array construction for a collection of strings.

Implements the BCR algorithm of Bauer, Cox and Rosone (2011), with longest common prefixes (LCP) as
in Cox, Garofalo, Rosone and Sciortino (2016). Pass ``j`` inserts every string's suffix of length
``j`` into the collection's Burrows-Wheeler transform (BWT). It reads the previous pass's file and
writes its own sequentially, so only one block and a few numbers per string are held in memory.

Each file has one record per suffix, in sorted order. The low byte is the symbol preceding the
suffix, and the remaining bits are the length of its LCP with the previous suffix.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from tapehouse.llm.arrays import lengths_to_offsets

# Sentinel preceding the first byte of every string. This byte never occurs in valid UTF-8.
_START_MARKER = 0xFF
_NO_STRING = -1


class SuffixArray(NamedTuple):
    """Sorted suffixes, each with its ``string`` index, ``offset`` and LCP length (``common``)."""

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray


class ScratchDirectory(NamedTuple):
    files: fs.FileSystem
    path: str


class _PassUpdates(NamedTuple):
    """Updates applied by one pass, sorted by output position (``place``).

    The suffix at each position gets the LCP length ``common``. It is a new suffix of ``string``
    or, if ``string`` is ``_NO_STRING``, an existing suffix that now follows a new one.
    """

    place: np.ndarray
    string: np.ndarray
    common: np.ndarray


@contextmanager
def private_folder(parent: str) -> Iterator[ScratchDirectory]:
    """Create a temporary directory under the path or URI ``parent``, and delete it on exit."""
    filesystem, path = fs.FileSystem.from_uri(
        f"{parent.rstrip('/')}/columns-{uuid.uuid4().hex}"
    )
    filesystem.create_dir(path)
    try:
        yield ScratchDirectory(filesystem, path)
    finally:
        filesystem.delete_dir(path)


def build_suffix_array(
    data: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    scratch_dir: ScratchDirectory,
    block_size: int = 1 << 17,
) -> SuffixArray:
    """Build the suffix array of the UTF-8 strings in ``data``, delimited by ``offsets``.

    Equal suffixes are ordered by string index. LCP lengths are capped at ``max_lcp``.
    """
    lengths = np.diff(offsets)
    record_dtype = np.min_scalar_type(max_lcp << 8 | _START_MARKER)
    string_ids = np.arange(len(lengths))
    updates = _PassUpdates(string_ids, string_ids, np.zeros_like(string_ids))
    size, prev_path = 0, f"{scratch_dir.path}/empty"
    scratch_dir.files.open_output_stream(prev_path).close()

    for suffix_len in range(lengths.max(initial=0) + 1):
        symbols = np.full(len(string_ids), _START_MARKER, record_dtype)
        is_longer = lengths > suffix_len
        symbols[is_longer] = data[offsets[1:][is_longer] - suffix_len - 1]
        size += np.count_nonzero(lengths >= suffix_len)
        rank_tracker = _RankTracker(max_lcp)
        next_path = f"{scratch_dir.path}/{suffix_len}"
        with scratch_dir.files.open_input_stream(prev_path) as source:
            with scratch_dir.files.open_output_stream(next_path) as sink:
                for block, new_mask in _merged(
                    source, updates, symbols, size, block_size
                ):
                    sink.write(block)
                    rank_tracker.add(block, new_mask)
        scratch_dir.files.delete_file(prev_path)
        inserted_ids = updates.string[updates.string != _NO_STRING]
        updates = rank_tracker.next_changes(inserted_ids, len(string_ids))
        prev_path = next_path

    with scratch_dir.files.open_input_stream(prev_path) as source:
        return _invert_bwt(
            np.frombuffer(
                source.read_buffer(size * record_dtype.itemsize), record_dtype
            ),
            lengths,
        )


def _merged(
    source, updates: _PassUpdates, symbols: np.ndarray, size: int, block_size: int
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Merge updates into the previous pass's records, yielding each block and its new-record mask."""
    for start in range(0, size, block_size):
        in_block = slice(*np.searchsorted(updates.place, [start, start + block_size]))
        positions = updates.place[in_block] - start
        string_ids = updates.string[in_block]
        block = np.empty(min(block_size, size - start), symbols.dtype)
        new_mask = np.zeros(len(block), bool)
        is_insert = string_ids != _NO_STRING
        new_mask[positions], block[positions] = is_insert, symbols[string_ids]
        bytes_to_read = (len(block) - np.count_nonzero(is_insert)) * block.itemsize
        block[~new_mask] = np.frombuffer(source.read_buffer(bytes_to_read), block.dtype)
        block[positions] = updates.common[in_block] << 8 | block[positions] & 0xFF
        yield block, new_mask


class _RankTracker:
    """Computes the next pass's insert positions and LCP lengths in a single scan of the records.

    Prepending symbol ``c`` to a suffix gives a suffix whose rank among those starting with ``c``
    equals the rank of this occurrence of ``c`` in the BWT. Its LCP with the preceding suffix is
    one more than the minimum LCP since the previous occurrence of ``c``.
    """

    def __init__(self, max_lcp: int) -> None:
        self._longest = max_lcp
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, _NO_STRING)
        self._last_was_fresh = np.zeros(256, bool)
        self._fresh_so_far = 0
        self._found: list[tuple[np.ndarray, ...]] = []

    def add(self, block: np.ndarray, new_mask: np.ndarray) -> None:
        symbols = block.astype(np.uint8)
        order = np.argsort(symbols, kind="stable")
        bucket_starts = np.searchsorted(
            symbols, np.arange(256, dtype=np.uint8), sorter=order
        )
        counts = np.diff(bucket_starts, append=len(block))
        present = np.flatnonzero(counts)
        bucket_last_idx = bucket_starts[present] + counts[present] - 1

        is_new = new_mask.take(order, mode="clip")
        follows_new = np.roll(is_new, 1)
        follows_new[bucket_starts[present]] = self._last_was_fresh[present]
        update_idx = np.flatnonzero(is_new | follows_new)
        positions = order[update_idx]
        symbol = symbols[positions]
        rank = update_idx - bucket_starts[symbol]
        first_idx = np.flatnonzero(rank == 0)
        range_starts = order[update_idx - 1] + 1
        range_starts[first_idx] = 0

        lcp = np.append(block >> 8, block.dtype.type(self._longest))
        min_lcp = _range_minima(lcp, range_starts, positions + 1).astype(np.int64)
        min_lcp[first_idx] = np.minimum(
            min_lcp[first_idx], self._least_since[symbol[first_idx]]
        )
        # Number new records in file order, matching the string ids passed to next_changes.
        new_positions = np.flatnonzero(new_mask)
        insert_idx = np.empty(len(block), np.int32)
        insert_idx[positions] = _NO_STRING
        insert_idx[new_positions] = self._fresh_so_far + np.arange(len(new_positions))
        self._found.append(
            (symbol, self._seen[symbol] + rank, insert_idx[positions], min_lcp)
        )

        self._fresh_so_far += len(new_positions)
        self._seen += counts
        self._last_was_fresh[present] = is_new[bucket_last_idx]
        self._least_since = np.minimum(self._least_since, lcp.min())
        self._least_since[present] = _range_minima(
            lcp, order[bucket_last_idx] + 1, len(block)
        )

    def next_changes(self, inserted_ids: np.ndarray, string_count: int) -> _PassUpdates:
        """Return the next pass's updates, given the string ids this pass inserted, in file order."""
        if not self._found:
            return _PassUpdates(inserted_ids, inserted_ids, inserted_ids)
        symbol, rank, insert_idx, min_lcp = map(np.concatenate, zip(*self._found))
        order = np.argsort(symbol, kind="stable")[
            : np.count_nonzero(symbol != _START_MARKER)
        ]
        positions = string_count + lengths_to_offsets(self._seen)[symbol] + rank
        string_ids = np.append(inserted_ids, _NO_STRING)[insert_idx]
        return _PassUpdates(
            positions[order],
            string_ids[order],
            np.minimum(min_lcp + 1, self._longest)[order],
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray | int
) -> np.ndarray:
    """Return the minimum of each range, or the value at its start if the range is empty."""
    # Pass the ranges in reverse order, because reduceat also reduces any gap between them.
    bounds = np.empty((len(starts), 2), np.int64)
    bounds[::-1, 0], bounds[::-1, 1] = starts, ends
    return np.minimum.reduceat(values, bounds.ravel())[-2::-2]


def _invert_bwt(records: np.ndarray, lengths: np.ndarray) -> SuffixArray:
    """Recover the suffix array by following the last-to-first (LF) mapping from each string's end."""
    lf_mapping = np.empty(len(records), np.int32)
    lf_mapping[np.argsort(records.astype(np.uint8), kind="stable")] = np.arange(
        len(lengths), len(lengths) + len(records), dtype=np.int32
    )
    suffix_array = SuffixArray(*np.empty((2, len(records)), np.int32), records >> 8)
    string_ids = positions = np.arange(len(lengths))
    for suffix_len in range(lengths.max(initial=0) + 1):
        suffix_array.string[positions], suffix_array.offset[positions] = (
            string_ids,
            lengths[string_ids] - suffix_len,
        )
        is_longer = lengths[string_ids] > suffix_len
        string_ids = string_ids[is_longer]
        positions = lf_mapping[positions[is_longer]]
    return suffix_array
