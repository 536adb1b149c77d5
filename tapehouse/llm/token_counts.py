"""Token counting with a compiled transducer and a parallel prefix scan.

Text is split into fixed-length chunks regardless of word boundaries, and all chunks in a block are
processed together. Each chunk yields a *state map* from its entry state to its exit state and token
count. Map composition is associative, so a prefix scan (Blelloch, 1990) computes the state and
cumulative count at every chunk boundary.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import normalizers

from tapehouse.llm.arrays import lengths_to_offsets, split_batches
from tapehouse.llm.frames import cache_per_worker, select_texts
from tapehouse.llm.transducer import START_STATE, CountingTransducer, validate_tokenizer
from tapehouse.llm.words import code_points

_CHUNK_SIZE = 64
_BLOCK_SIZE = 8192 * _CHUNK_SIZE
_UNRESOLVED_STATE = -1


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the tokenizer's token count ``n_tokens`` for each row.

    The tokenizer must be a lowercasing byte-level BPE with an end-of-word suffix. Each special token
    in the text counts as one token, and none are added. Null and empty texts have zero tokens. Rows
    are processed independently without a shuffle, so null IDs and duplicate rows are preserved.
    Long texts are processed in blocks, carrying the state from one block to the next.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_tokenizer(tokenizer_json)
    get_transducer = cache_per_worker(
        docs.sparkSession, CountingTransducer, tokenizer_json
    )
    special_tokens = [
        token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
    ]
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len)[::-1])) or "(?!)"
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=_BLOCK_SIZE * 15 // 16):
            split_texts = [
                special_pattern.split(text) for text in batch["text"].to_pylist()
            ]
            normalized = [" ".join(map(_normalize_nfc, parts)) for parts in split_texts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": count_tokens_per_text(get_transducer(), normalized)
                    + [len(parts) - 1 for parts in split_texts],
                }
            )

    return select_texts(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def count_tokens_per_text(
    transducer: CountingTransducer, texts: list[str]
) -> np.ndarray:
    """Return each text's token count by differencing the cumulative count over all texts."""
    chunk_counts = np.array([len(text) // _CHUNK_SIZE + 1 for text in texts])
    stream = "".join(
        text.ljust(size) for text, size in zip(texts, chunk_counts * _CHUNK_SIZE)
    )
    state = START_STATE
    cumulative_counts = [np.zeros(1, np.int64)]
    for start in range(0, len(stream), _BLOCK_SIZE):
        block = _BlockStateMaps(
            transducer, code_points(stream[start : start + _BLOCK_SIZE])
        )
        states, counts = block.scan(block.chunk_maps(), state)
        cumulative_counts.append(cumulative_counts[-1][-1] + counts[1:])
        state = transducer.trim(int(states[-1]))
    return np.diff(np.concatenate(cumulative_counts)[lengths_to_offsets(chunk_counts)])


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


@dataclass(frozen=True)
class _BlockStateMaps:
    """State maps for one block of text.

    Whitespace resets the transducer to its start state, so only a span's *head* (the prefix through
    its first whitespace) depends on the entry state. Each map is therefore a column of four values:
    the head's start and end offsets, and the token count and exit state of the remainder. The exit
    state is ``_UNRESOLVED_STATE`` if the span contains no space or newline.
    """

    transducer: CountingTransducer
    codes: np.ndarray

    def chunk_maps(self) -> np.ndarray:
        is_whitespace = ((self.codes == ord(" ")) | (self.codes == ord("\n"))).reshape(
            -1, _CHUNK_SIZE
        )
        has_whitespace = is_whitespace.any(axis=1)
        starts = np.arange(0, len(self.codes), _CHUNK_SIZE)
        head_ends = starts + np.where(
            has_whitespace, is_whitespace.argmax(axis=1) + 1, _CHUNK_SIZE
        )
        exit_states, counts = self.transducer.run(
            np.full(len(starts), START_STATE),
            self.codes,
            head_ends,
            starts + _CHUNK_SIZE,
        )
        return np.stack(
            [
                starts,
                head_ends,
                counts,
                np.where(has_whitespace, exit_states, _UNRESOLVED_STATE),
            ]
        )

    def apply(
        self, maps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each map's exit state and token count for the given entry state."""
        starts, head_ends, counts, exit_states = maps
        states, head_counts = self.transducer.run(states, self.codes, starts, head_ends)
        return (
            np.where(exit_states == _UNRESOLVED_STATE, states, exit_states),
            head_counts + counts,
        )

    def compose(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compose the state maps of adjacent spans."""
        starts, head_ends, counts, exit_states = left
        composed = np.stack([starts, *right[1:]])
        is_resolved = exit_states != _UNRESOLVED_STATE
        right_states, right_counts = self.apply(
            right[:, is_resolved], exit_states[is_resolved]
        )
        composed[1:, is_resolved] = (
            head_ends[is_resolved],
            counts[is_resolved] + right_counts,
            right_states,
        )
        return composed

    def scan(self, maps: np.ndarray, state: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and cumulative count at each span boundary, including both ends."""
        num_boundaries = maps.shape[1] + 1
        states = np.full(num_boundaries, state)
        counts = np.zeros(num_boundaries, np.int64)
        if num_boundaries > 1:
            pair_maps = self.compose(maps[:, :-1:2], maps[:, 1::2])
            states[::2], counts[::2] = self.scan(pair_maps, state)
            states[1::2], span_counts = self.apply(maps[:, ::2], states[:-1:2])
            counts[1::2] = counts[:-1:2] + span_counts
        return states, counts
