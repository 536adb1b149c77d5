"""Encode texts as token ids, using a cache to tokenize each distinct word only once."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tapehouse.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

_WORDS_PER_CALL = 2048


class CachingEncoder:
    """Produces the same ids as the tokenizer defined by the JSON, without adding special tokens.

    The byte-level pre-tokenizer never merges text with the whitespace that follows it, so texts
    are split there and each segment is cached. With any other tokenizer, each text is one segment.
    """

    def __init__(self, tokenizer_json: str, max_cached_bytes: int = 1 << 25) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_before_spaces(json.loads(tokenizer_json))
        self._max_cached_bytes = max_cached_bytes
        self._known = pa.array([], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._borders = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[1:-1] = _word_end_mask(data)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(to_binary_array(data, segment_offsets))

        slots = self._slots(segments.dictionary)
        dict_idx = segments.indices.to_numpy()
        starts = self._borders[slots]
        lengths = (self._borders[slots + 1] - starts)[dict_idx]
        ids = self._ids[concat_ranges(starts[dict_idx], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(segment_offsets, text_offsets)],
        )

    def _slots(self, segments: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct segment, adding any that are not yet cached."""
        while self._known.nbytes > self._max_cached_bytes:
            # Evict the newer half, since frequent words tend to be cached first.
            self._known = self._known[: len(self._known) // 2]
            self._borders = self._borders[: len(self._known) + 1]
            self._ids = self._ids[: self._borders[-1]]
        slot_to_segment = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        hit_slots = np.flatnonzero(slot_to_segment >= 0)
        slots = np.full(len(segments), -1)
        slots[slot_to_segment[hit_slots]] = hit_slots
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._known) + np.arange(len(misses))
        self._learn(segments.take(misses))
        return slots

    def _learn(self, segments: pa.Array) -> None:
        ids, offsets = [self._ids], [self._borders]
        strings = segments.cast(pa.string()).to_numpy(zero_copy_only=False)
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL].tolist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            ids.append(np.array(encoded.ids, "<u4"))
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._known = pa.concat_arrays([self._known, segments])
        self._ids, self._borders = np.concatenate(ids), np.concatenate(offsets)


def _splits_before_spaces(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or " " in token["content"] or "\n" in token["content"]
            for token in spec["added_tokens"]
        )
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag bytes that are definitely not whitespace and are followed by a space or line feed.

    The mask has no entry for the last byte.
    """
    non_whitespace = data > 0x20
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    non_whitespace[1:] &= data[:-1] != 0xC2
    non_whitespace[2:] &= data[:-2] - 0xE1 > 2
    return non_whitespace[:-1] & ((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
