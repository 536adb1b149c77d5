from __future__ import annotations

import hashlib
import os
import random
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm.arrays import to_bytes_and_offsets
from tapehouse.llm.bwt import build_suffix_array, private_folder
from tapehouse.llm.jobs import run_substring_dedup
from tapehouse.llm.repeats import remove_duplicate_substrings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)


def brute_force_remove_repeats(
    texts_by_id: dict[int, str | None], width: int
) -> dict[int, tuple]:
    """Return each document's original byte length, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts_by_id):
        data = (texts_by_id[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = len(data), [(run[0], run[-1] + 1) for run in runs], remaining
    return results


def to_result_tuple(row) -> tuple:
    return row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("ab\0é", max_size=12), max_size=7),
    st.sampled_from([3, 300]),
    st.sampled_from([5, 1000]),
)
def test_suffix_array_matches_sorted_suffixes(
    tmp_path_factory, texts, max_lcp, block_size
):
    parent_dir = tmp_path_factory.mktemp("columns")
    with private_folder(str(parent_dir)) as temp_dir:
        data, offsets = to_bytes_and_offsets(pa.array(texts, pa.string()))
        suffix_array = build_suffix_array(data, offsets, max_lcp, temp_dir, block_size)
    suffixes = sorted(
        (text[offset:], text_index, offset)
        for text_index, text in enumerate(map(str.encode, texts))
        for offset in range(len(text) + 1)
    )
    suffix_bytes = [suffix for suffix, _, _ in suffixes]
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *suffix_bytes], suffix_bytes)
    ]
    assert list(zip(suffix_array.string, suffix_array.offset)) == [
        suffix[1:] for suffix in suffixes
    ]
    assert suffix_array.common.tolist() == [
        min(length, max_lcp) for length in lcp_lengths
    ]
    assert not list(parent_dir.iterdir())


@pytest.mark.parametrize(("width", "crowd"), [(100, 2000), (100, 0), (7, 0)])
def test_matches_brute_force(spark, width, crowd):
    base_text = random_text(1, 120)
    shared_line = random_text(2, 12)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        *(replace_random_words(base_text, seed, 4) for seed in range(10)),
        "#" + base_text[:99] + "#",
        "$" + base_text[200:300] + "$",
        "a" * 400,
        "é漢" * 90,
        "ab" * 70 + "c" + "ab" * 70,
        random_text(3, 25_000) + replace_random_words(random_text(3, 25_000), 1, 50),
        *(
            "".join(rng.choices("xy", k=30)) + shared_line + random_text(n % 5, 3)
            for n in range(200)
        ),
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = remove_duplicate_substrings(
        make_documents_df(spark, texts_by_id.items()), width, crowd
    ).collect()
    assert {
        row.doc_id: to_result_tuple(row) for row in actual
    } == brute_force_remove_repeats(texts_by_id, width)


def test_duplicate_rows_are_not_deduplicated_against_each_other(spark):
    text = random_text(4, 12_000)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, text[:500]),
        (1, text),
        (2, text[:150]),
    ]
    actual = remove_duplicate_substrings(make_documents_df(spark, rows)).collect()
    remaining_lengths = sorted((row.doc_id, len(row.kept)) for row in actual)
    assert remaining_lengths == [(1, len(text))] * 3 + [(2, 0)] * 2


def test_texts_are_shuffled_once(crowded, tmp_path):
    base_text = random_text(1, 120)
    make_documents_df(
        crowded, [(1, base_text), (2, replace_random_words(base_text, 1, 4))]
    ).write.parquet(str(tmp_path / "docs"))
    result_df = remove_duplicate_substrings(
        crowded.read.parquet(str(tmp_path / "docs"))
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_remove_repeats(dict(zip(docs["doc_id"], docs["text"])), 100)
    assert sorted(map(tuple, run_substring_dedup(spark, sample_dir).collect())) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in expected.items()
    ]
