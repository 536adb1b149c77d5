"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A contiguous token sequence shared by the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Return non-overlapping matches of at least ``min_length`` tokens, selected longest first.

    Ties are broken by the earliest position in the pattern, then in the text. ``None`` never
    matches. Searching for long matches first avoids examining their substrings.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_length:
        queue = list(_find_maximal_matches(pattern, text, search_length))
        heapq.heapify(queue)
        while queue:
            neg_length, pattern_pos, text_pos = heapq.heappop(queue)
            length = -neg_length
            pattern_span = slice(pattern_pos, pattern_pos + length)
            text_span = slice(text_pos, text_pos + length)
            if None not in pattern[pattern_span] and None not in text[text_span]:
                pattern[pattern_span] = text[text_span] = [None] * length
                tiles.append(Tile(pattern_pos, text_pos, length))
                continue
            # This match overlaps an existing tile, so requeue its unmarked segments.
            offset = 0
            while offset < length:
                segment_length = _common_prefix_length(
                    pattern, pattern_pos + offset, text, text_pos + offset
                )
                if segment_length >= search_length:
                    heapq.heappush(
                        queue,
                        (-segment_length, pattern_pos + offset, text_pos + offset),
                    )
                offset += segment_length + 1
        search_length = (
            max(search_length // 2, min_length) if search_length > min_length else 0
        )
    return tiles


def _find_maximal_matches(
    pattern: list, text: list, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_pos, text_pos)`` for maximal matches of at least ``min_length``."""
    text_positions_by_hash = defaultdict(list)
    for pos, window_hash in _window_hashes(text, min_length):
        text_positions_by_hash[window_hash].append(pos)
    for pattern_pos, window_hash in _window_hashes(pattern, min_length):
        prev_token = pattern[pattern_pos - 1] if pattern_pos else None
        for text_pos in text_positions_by_hash.get(window_hash, ()):
            if prev_token is None or not text_pos or text[text_pos - 1] != prev_token:
                length = _common_prefix_length(pattern, pattern_pos, text, text_pos)
                if length >= min_length:
                    yield -length, pattern_pos, text_pos


def _window_hashes(tokens: list, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of each window of unmarked tokens."""
    base_power = pow(_HASH_BASE, width, _HASH_MODULUS)
    window_hash = run_length = 0
    for pos, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = tokens[pos - width] * base_power if run_length > width else 0
        window_hash = (window_hash * _HASH_BASE + token - outgoing_term) % _HASH_MODULUS
        if run_length >= width:
            yield pos - width + 1, window_hash


def _common_prefix_length(
    pattern: list, pattern_pos: int, text: list, text_pos: int
) -> int:
    length = 0
    max_length = min(len(pattern) - pattern_pos, len(text) - text_pos)
    while (
        length < max_length
        and text[text_pos + length] == pattern[pattern_pos + length] is not None
    ):
        length += 1
    return length
