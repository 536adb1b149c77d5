from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tapehouse.llm.jobs import run_token_count
from tapehouse.llm.token_counts import count_tokens_per_text, count_tokens
from tapehouse.llm.transducer import CountingTransducer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    tokenizer_edge_case_texts,
)


def reference_token_counts(tokenizer_path: str, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_counts_match_reference_tokenizer(spark, word_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_case_texts(1500),
        "a" * 5001,
        random_text(1, 900).replace(" ", ""),
        "x" * 64,
    ]
    actual = count_tokens(
        make_documents_df(spark, enumerate(texts)), word_tokenizer
    ).collect()
    assert [row.n_tokens for row in actual] == reference_token_counts(
        word_tokenizer, texts
    )
    assert [row.n_bytes for row in actual] == [
        len((text or "").encode()) for text in texts
    ]


def test_state_persists_across_blocks_and_transition_cache_evictions(word_tokenizer):
    transducer = CountingTransducer(
        Path(word_tokenizer).read_text("utf-8"), max_transitions=10
    )
    texts = ["short", random_text(2, 300).replace(" ", "", 40) * 550, "after"]
    assert count_tokens_per_text(transducer, texts).tolist() == reference_token_counts(
        word_tokenizer, texts
    )


def test_duplicate_ids_null_ids_and_empty_table(spark, word_tokenizer):
    rows = [(1, "the cat"), (1, "the cat"), (None, "cat")]
    actual = count_tokens(make_documents_df(spark, rows), word_tokenizer).collect()
    assert list(map(tuple, actual)) == [(1, 7, 2), (1, 7, 2), (None, 3, 1)]
    assert count_tokens(make_documents_df(spark, []), word_tokenizer).collect() == []


def test_rejects_unsupported_tokenizer(spark, byte_tokenizer):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(make_documents_df(spark, []), byte_tokenizer)


def test_job_matches_reference_tokenizer_on_sample(spark, sample_dir, word_tokenizer):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    counts = reference_token_counts(word_tokenizer, docs["text"])
    actual = (
        run_token_count(spark, sample_dir)
        .select("doc_id", "n_tokens", "over_limit")
        .collect()
    )
    expected = [
        (doc_id, count, count > 2048) for doc_id, count in zip(docs["doc_id"], counts)
    ]
    assert sorted(map(tuple, actual)) == expected
