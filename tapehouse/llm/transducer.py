"""Compile a word-level BPE tokenizer into a deterministic transducer that counts tokens.

Each transition consumes one character and emits the number of tokens finalised by that character.
The transducer covers lowercasing, pre-tokenization and BPE merges. A state tracks only the candidate
start positions of the word's last token. These are at most one token's length back, so the state
space is finite. It is too large to enumerate, so states are compiled lazily on first use.
"""

from __future__ import annotations

import json
from itertools import batched, chain

import numpy as np
from tokenizers import Tokenizer, normalizers

from tapehouse.llm.arrays import GOLDEN_RATIO_64

# The supported normalizers and pre-tokenizers. Contraction suffixes are split into separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"])
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_GAP = "gap"
_LETTER = "letter"
_DIGIT = "digit"
_SIGN = "sign"
_NO_TOKEN = -1
# A state holds the current word's character class (or a contraction prefix), the pending token count
# if the word ends here, and the flattened candidate starts of its last token. Each candidate is
# (bytes since that start, previous token, pending token count before that start).
_BETWEEN_WORDS = (_GAP, 0)
_WORD_START = ((b"", _NO_TOKEN, 0),)

# State IDs reserve their low bits for a code point in transition keys and a token count in values.
_LOW_BITS = 21
_LOW_MASK = (1 << _LOW_BITS) - 1
_TABLE_BITS = 21
_MIN_VECTOR_LANES = 24
START_STATE = 0


def validate_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if the tokenizer configuration cannot be compiled into a transducer."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    unsupported_options = ("single_word", "normalized")
    if (
        (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (spec["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or model["type"] != "BPE"
        or not model["end_of_word_suffix"]
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "only lower-casing, byte-level BPE with word ends can be compiled"
        )


class _BpeMergeRules:
    """Applies BPE merge rules to a word one byte at a time. Token IDs follow merge order."""

    def __init__(self, model: dict) -> None:
        # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
        printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        fallback_codes = iter(range(0x100, 0x200))
        alphabet = [
            chr(byte if byte in printable_bytes else next(fallback_codes))
            for byte in range(256)
        ]
        base_vocab = alphabet + [
            char + model["end_of_word_suffix"] for char in alphabet
        ]
        token_ids = {token: token_id for token_id, token in enumerate(base_vocab)}
        token_bytes = [bytes([byte]) for byte in range(256)] * 2
        self._right = [_NO_TOKEN] * len(base_vocab)
        self._merged: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            if "".join(parts) in token_ids or not all(
                part in token_ids for part in parts
            ):
                raise ValueError(
                    f"merge {parts} does not make a new token of earlier ones"
                )
            left, right = (token_ids[part] for part in parts)
            self._merged[left, right] = token_ids["".join(parts)] = len(token_bytes)
            self._right.append(right)
            token_bytes.append(token_bytes[left] + token_bytes[right])
        self._sizes = list(map(len, token_bytes))
        prefixes = {
            encoded[:size] for encoded in token_bytes for size in range(len(encoded))
        }
        self._stems = {prefix: prefix for prefix in prefixes}

    def extend(self, candidates: tuple, text: str) -> tuple[tuple, int]:
        """Append ``text``; return the new candidates and the token count if the word ends here."""
        for byte in text.encode():
            _, final_count = self._last_token(candidates, 256 + byte)
            suffix = bytes([byte])
            viable_candidates = [
                (extended_prefix, prev_token, count)
                for prefix, prev_token, count in candidates
                if (extended_prefix := self._stems.get(prefix + suffix))
            ]
            candidates = (
                (b"", *self._last_token(candidates, byte)),
                *viable_candidates,
            )
        return candidates, final_count

    def _last_token(self, candidates: tuple, token: int) -> tuple[int, int]:
        """Repeatedly merge a one-byte token leftwards; return the result and the token count."""
        for prefix, prev_token, count in candidates:
            if len(prefix) + 1 == self._sizes[token]:
                merged = self._merge_into(prev_token, token)
                if merged == _NO_TOKEN:
                    break
                token = merged
        return token, count + 1

    def _merge_into(self, prev_token: int, token: int) -> int:
        """Return the earliest merge of a suffix of ``prev_token`` with ``token``, or ``_NO_TOKEN``.

        A merge applies only if it precedes the one that absorbs that suffix into a longer token.
        """
        earliest_merge = _NO_TOKEN
        parent_rank = len(self._right)
        while prev_token != _NO_TOKEN:
            merged = self._merged.get((prev_token, token), parent_rank)
            if merged < parent_rank:
                earliest_merge = merged
            parent_rank = prev_token
            prev_token = self._right[prev_token]
        return earliest_merge


class CountingTransducer:
    """A token-counting transducer built from tokenizer JSON.

    Input must be NFC-normalized and contain no special tokens.
    """

    def __init__(self, tokenizer_json: str, max_transitions: int = 750_000) -> None:
        self._merges = _BpeMergeRules(json.loads(tokenizer_json)["model"])
        self._split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self._max_transitions = max_transitions
        self._readings: dict[int, list[tuple[str, str]]] = {}
        self._reset()

    def run(
        self,
        states: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process spans of ``codes`` in lockstep; return their exit states and token counts."""
        order = np.argsort(starts - ends, kind="stable")
        states = states[order]
        positions = starts[order]
        ends = ends[order]
        counts = np.zeros(len(order), np.int64)
        neg_lengths, step = positions - ends, 0
        while (num_lanes := np.searchsorted(neg_lengths, -step)) > _MIN_VECTOR_LANES:
            transition = self._follow_all(
                states[:num_lanes] | codes[step:].take(positions[:num_lanes])
            )
            counts[:num_lanes] += transition & _LOW_MASK
            np.bitwise_and(transition, ~_LOW_MASK, out=states[:num_lanes])
            step += 1
        for lane in range(num_lanes):
            transition, count = int(states[lane]), 0
            for code in codes[positions[lane] + step : ends[lane]].tolist():
                transition = self._follow(transition & ~_LOW_MASK | code)
                count += transition & _LOW_MASK
            states[lane] = transition & ~_LOW_MASK
            counts[lane] += count
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return states[inverse_order], counts[inverse_order]

    def trim(self, state_id: int) -> int:
        """Clear the transition cache if it exceeds its limit; return the state's current ID."""
        state = self._states[state_id >> _LOW_BITS]
        if len(self._transitions) > self._max_transitions:
            self._reset()
        return self._number(state)

    def _reset(self) -> None:
        self._states: list[tuple] = [_BETWEEN_WORDS]
        self._numbers = {_BETWEEN_WORDS: START_STATE}
        self._transitions: dict[int, int] = {}
        self._table = np.full((1 << _TABLE_BITS, 2), -1, np.int64)

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states) << _LOW_BITS)
        if len(self._numbers) > len(self._states):
            self._states.append(state)
        return state_id

    def _follow_all(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions in a direct-mapped cache that keeps the latest entry per slot."""
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _TABLE_BITS)).view(
            np.int64
        )
        cached_keys, transitions = self._table.take(slots, axis=0).T
        cache_misses = np.flatnonzero(cached_keys != keys)
        if len(cache_misses):
            transitions[cache_misses] = list(
                map(self._follow, keys[cache_misses].tolist())
            )
            self._table[slots[cache_misses]] = np.column_stack(
                [keys[cache_misses], transitions[cache_misses]]
            )
        return transitions

    def _follow(self, key: int) -> int:
        transition = self._transitions.get(key)
        if transition is None:
            state, emitted = self._read(
                self._states[key >> _LOW_BITS], self._reading(key & _LOW_MASK)
            )
            transition = self._transitions[key] = self._number(state) | emitted
        return transition

    def _reading(self, code: int) -> list[tuple[str, str]]:
        """Lowercase and classify a code point using the tokenizer's own Unicode tables."""
        if code not in self._readings:
            lowercased = normalizers.Lowercase().normalize_str(chr(code))
            self._readings[code] = [(char, self._kind(char)) for char in lowercased]
        return self._readings[code]

    def _kind(self, char: str) -> str:
        if not self._split(char):
            return _GAP
        if len(self._split("a" + char)) == 1:
            return _LETTER
        return _SIGN if len(self._split("!" + char)) == 1 else _DIGIT

    def _read(
        self, state: tuple, classified_chars: list[tuple[str, str]]
    ) -> tuple[tuple, int]:
        total = 0
        for char, char_class in classified_chars:
            state, emitted = self._step(state, char, char_class)
            total += emitted
        return state, total

    def _step(self, state: tuple, char: str, char_class: str) -> tuple[tuple, int]:
        """Consume one lowercase character; return the next state and the emitted token count."""
        word_class, pending_count = state[:2]
        if word_class.startswith("'"):
            return self._step_in_contraction(word_class, char, char_class)
        if char_class == _GAP:
            return _BETWEEN_WORDS, pending_count
        if char_class == word_class:
            pending_count, candidates = 0, tuple(batched(state[2:], 3))
        elif char == "'":
            return (char, 0), pending_count
        else:
            candidates = _WORD_START
        candidates, final_count = self._merges.extend(candidates, char)
        if char_class == _DIGIT:
            return _BETWEEN_WORDS, pending_count + final_count
        emitted = min(final_count, *[count for _, _, count in candidates])
        adjusted = [
            (prefix, prev_token, count - emitted)
            for prefix, prev_token, count in candidates
        ]
        return (
            char_class,
            final_count - emitted,
            *chain.from_iterable(adjusted),
        ), pending_count + emitted

    def _step_in_contraction(
        self, prefix: str, char: str, char_class: str
    ) -> tuple[tuple, int]:
        if prefix + char in _CONTRACTIONS:
            return _BETWEEN_WORDS, self._merges.extend(_WORD_START, prefix + char)[1]
        if any(contraction.startswith(prefix + char) for contraction in _CONTRACTIONS):
            return (prefix + char, 0), 0
        classified_chars = [
            ("'", _SIGN),
            *((letter, _LETTER) for letter in prefix[1:]),
            (char, char_class),
        ]
        return self._read((_SIGN, 0, *_WORD_START[0]), classified_chars)
