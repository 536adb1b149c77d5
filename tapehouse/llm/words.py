"""Batch tokenization of texts into hashed, lowercase words.

A word is a sequence of letters, marks and digits. Chinese and Japanese are written without spaces,
so each of their characters is treated as a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tapehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    RollingHash,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Inclusive code point ranges for Chinese and Japanese characters.
_IDEOGRAPH_RANGES = ((0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF))
_WORD_CHAR_BITMAP = np.packbits(
    [unicodedata.category(chr(code))[0] in "LMN" for code in range(0x32400)]
)
_SINGLE_CHAR_WORD = 2

_IDEOGRAPH_REGEX_RANGES = "".join(
    rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in _IDEOGRAPH_RANGES
)
# Equivalent word pattern for Spark's regular expression functions.
WORD_PATTERN = rf"[\pL\pM\pN&&[^{_IDEOGRAPH_REGEX_RANGES}]]+|[\pL\pM\pN]"


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts; text ``i`` spans word indices ``borders[i]:borders[i + 1]``.

    ``text`` concatenates the lowercased texts, each followed by a newline, and ``codes`` holds its
    code points. ``text_borders``, ``starts`` and ``ends`` are character offsets into ``text``.
    """

    text: str
    codes: np.ndarray
    text_borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    borders: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.borders)

    def of_text(self, index: int) -> list[str]:
        word_slice = slice(self.borders[index], self.borders[index + 1])
        spans = zip(self.starts[word_slice].tolist(), self.ends[word_slice].tolist())
        return [self.text[start:end] for start, end in spans]

    def shingles(self, size: int, pad: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``size``-word shingle and the number of shingles per text.

        With ``pad``, a text with 1 to ``size - 1`` words yields one shingle of all its words.
        """
        word_counts = self.counts
        padded_starts = self.borders[:-1] + size * np.arange(len(word_counts))
        padded_hashes = np.zeros(
            len(self.hashes) + size * (len(word_counts) + 1), np.uint64
        )
        padded_hashes[concat_ranges(padded_starts, word_counts)] = self.hashes
        hashes = padded_hashes[:-size].copy()
        for offset in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes += padded_hashes[offset : offset - size]
        shingle_counts = np.maximum(word_counts - size + 1, (word_counts > 0) & pad)
        return (
            mix64(hashes[concat_ranges(padded_starts, shingle_counts)]),
            shingle_counts,
        )


class WordTokenizer:
    """Splits texts into words. With ``fold_digits``, the digits 1 to 9 are normalized to 0."""

    def __init__(self, fold_digits: bool = False) -> None:
        self._fold_digits = fold_digits
        self._rolling = RollingHash()
        self._kinds = np.unpackbits(_WORD_CHAR_BITMAP)
        for first, last in _IDEOGRAPH_RANGES:
            self._kinds[first : last + 1] *= _SINGLE_CHAR_WORD

    def read(self, texts: Iterable[str]) -> TokenizedTexts:
        lowercased = [text.lower() + "\n" for text in texts]
        text = "".join(lowercased)
        codes = code_points(text)
        if self._fold_digits:
            codes = np.where(codes - ord("1") < 9, ord("0"), codes)
            text = codes.tobytes().decode("utf-32-le")

        char_classes = self._kinds.take(codes, mode="clip")
        is_boundary = char_classes == _SINGLE_CHAR_WORD
        is_boundary[1:] |= char_classes[1:] != char_classes[:-1]
        is_boundary[:1] = True
        boundaries = np.flatnonzero(is_boundary)
        word_segments = np.flatnonzero(char_classes[boundaries])
        starts = boundaries[word_segments]
        ends = boundaries[word_segments + 1]

        self._rolling.load(codes)
        hashes = mix64(self._rolling.between(starts, ends))
        text_offsets = lengths_to_offsets(np.fromiter(map(len, lowercased), np.int64))
        return TokenizedTexts(
            text,
            codes,
            text_offsets,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_offsets),
        )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
