from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapehouse.llm.encoding import CachingEncoder
from tapehouse.llm.jobs import run_sequence_packing
from tapehouse.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_slots,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    table,
    tokenizer_edge_case_texts,
)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    sequence_lengths: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_sequence_lengths(packed_chunks: list) -> list[int]:
    """Return the sorted sequence lengths, asserting that chunks are contiguous from offset 0."""
    sequence_lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return sorted(sequence_lengths.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_reference_best_fit(lengths):
    sequence_lengths = Counter()
    for slots in plan_slots(Counter(lengths), 20):
        for rank in range(slots.end_rank - slots.first_rank):
            sequence_lengths[
                slots.first_sequence + rank // slots.per_sequence
            ] += slots.length
    assert sorted(sequence_lengths.values()) == reference_best_fit(lengths, 20)


def test_plan_size_is_bounded_for_large_chunk_counts():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


@pytest.mark.parametrize("kind", ["byte_tokenizer", "word_tokenizer"])
def test_cached_encoding_matches_reference_tokenizer(request, kind):
    tokenizer = Tokenizer.from_file(request.getfixturevalue(kind))
    texts = tokenizer_edge_case_texts(900)
    encoder = CachingEncoder(tokenizer.to_str(), max_cached_bytes=30_000)
    for batch in (texts[:500], [""], texts[300:]):
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_documents_round_trip_through_packed_sequences(any_session, byte_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 20_000),
        *(" the" * num_words for num_words in (62, 63, 64, 127)),
    ]
    texts += [random_text(seed, seed) for seed in range(40)]
    chunks_df = tokenize_and_chunk(
        make_documents_df(any_session, enumerate(texts)), byte_tokenizer, 64
    )
    packed_df = pack_chunks(chunks_df, 64, lanes=3)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("piece").collect()
    reconstructed = defaultdict(list)
    for chunk in rows:
        assert chunk.start == len(reconstructed[chunk.doc_id])
        assert chunk.length == 64 or chunk.piece == 0
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    encode = Tokenizer.from_file(byte_tokenizer).encode
    assert reconstructed == {
        doc_id: [*encode(text or "").ids, 0] for doc_id, text in enumerate(texts)
    }
    assert get_sequence_lengths(rows) == reference_best_fit(
        [chunk.length for chunk in rows], 64
    )


def test_packs_duplicate_rows_and_null_ids(spark, byte_tokenizer):
    docs_df = make_documents_df(spark, [(1, "the cat")] * 5 + [(None, "cat")])
    assert get_sequence_lengths(
        pack_chunks(tokenize_and_chunk(docs_df, byte_tokenizer, 8), 8).collect()
    ) == [3, 6, 8]
    assert (
        pack_chunks(
            tokenize_and_chunk(make_documents_df(spark, []), byte_tokenizer)
        ).collect()
        == []
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    packed_chunks = pack_chunks(
        table(spark, [(3,), (None,), (5,)], length=pa.int32()), 8
    ).collect()
    assert (
        get_sequence_lengths(packed_chunks) == [8]
        and packed_chunks[0].rank == packed_chunks[0].row == "unrelated"
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(table(spark, [(9,)], length=pa.int32()), 8)


def test_job_achieves_high_packing_efficiency_on_sample(
    spark, sample_dir, byte_tokenizer
):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    encoded = Tokenizer.from_file(byte_tokenizer).encode_batch(texts)
    rows = run_sequence_packing(spark, sample_dir).collect()
    for chunk in rows:
        ids = [*encoded[chunk.doc_id].ids, 0][chunk.start :][: chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
    sequence_lengths = get_sequence_lengths(rows)
    assert (
        sum(sequence_lengths)
        == sum(map(len, encoded)) + len(texts)
        > 0.99 * 2048 * len(sequence_lengths)
    )
    assert max(sequence_lengths) == 2048
