from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm.decontamination import find_overlaps, flag_contaminated
from tapehouse.llm.tiling import greedy_string_tiling
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    table,
    words_of,
)


def reference_greedy_tiling(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern = [*pattern, "end"]
    text = [*text, "END"]
    tiles = []
    while True:
        best_match = (0, 0, 0)
        for pattern_pos in range(len(pattern)):
            for text_pos in range(len(text)):
                length = 0
                while pattern[pattern_pos + length] == text[text_pos + length]:
                    length += 1
                best_match = min(best_match, (-length, pattern_pos, text_pos))
        length, pattern_pos, text_pos = -best_match[0], *best_match[1:]
        if length < min_length:
            return tiles
        tiles.append((pattern_pos, text_pos, length))
        (
            pattern[pattern_pos : pattern_pos + length],
            text[text_pos : text_pos + length],
        ) = ("-" * length, "+" * length)


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(-1, 1), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiling_matches_reference(pattern, text, min_length):
    assert greedy_string_tiling(pattern, text, min_length) == reference_greedy_tiling(
        pattern, text, min_length
    )


def test_overlaps_match_brute_force(any_session):
    question = random_text(1, 30).split()
    prefix = random_text(2, 9)
    rng = random.Random(0)
    benchmark_texts = [
        " ".join(question),
        "ha " * 12,
        *(
            f"{prefix} {random_text(10 + num_words, num_words)}"
            for num_words in (3, 9, 10, 20)
        ),
        *(" ".join(rng.choices("xy", k=20)) for _ in range(3)),
        *EDGE_CASE_TEXTS,
    ]
    doc_texts = [
        f"{random_text(3, 20)} {', '.join(question).upper()}. {random_text(4, 20)}",
        " ".join([*question[20:], "aside", *question[:10], *question[10:20][::-1]]),
        " ".join(question[:14] * 3),
        replace_random_words(" ".join(question), 1, 2),
        "ha " * 7,
        prefix,
        benchmark_texts[5],
        *(" ".join(rng.choices("xy", k=25)) for _ in range(10)),
        *EDGE_CASE_TEXTS,
    ]
    expected = {}
    for doc_id, text in enumerate(doc_texts):
        for item_id, words in enumerate(map(words_of, benchmark_texts)):
            tiles = sorted(reference_greedy_tiling(words, words_of(text), 5))
            if tiles and 2 * (num_covered := sum(tile[2] for tile in tiles)) >= len(
                words
            ):
                expected[doc_id, item_id] = num_covered / len(words), tiles

    docs_df = make_documents_df(any_session, enumerate(doc_texts))
    overlaps = find_overlaps(
        docs_df, make_benchmark_df(any_session, enumerate(benchmark_texts))
    ).collect()
    assert {
        row[:2]: (row.coverage, list(map(tuple, row.tiles))) for row in overlaps
    } == expected
    assert [doc_id for doc_id, item_id in expected if item_id == 0] == [0, 1, 3]


def test_flags_contamination_with_long_texts_and_duplicate_or_null_ids(spark):
    question = random_text(1, 30)
    long_text = random_text(2, 100_000)
    rows = [
        (1, f"{long_text} {question}"),
        (2, long_text),
        (3, question),
        (3, question),
        (None, question),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(
        spark, [(8, question), (8, question), (None, question), (4, question)]
    )
    flags = (
        flag_contaminated(docs_df, find_overlaps(docs_df, benchmark_df))
        .orderBy("doc_id")
        .collect()
    )
    contaminated = (True, 1.0, [4, 8])
    clean = (False, 0.0, [])
    assert [row[1:] for row in flags] == [
        clean,
        contaminated,
        clean,
        contaminated,
        contaminated,
    ]


def test_empty_tables(spark):
    rows = [(1, random_text(1, 30))]
    assert (
        find_overlaps(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        find_overlaps(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
