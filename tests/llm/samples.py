"""Synthetic texts and DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row count size digest rank length piece start end score kept rule host path label words"
    " n_words n_lines n_removed removed_lines seed item content spans component first offset"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "?!",
    "naïve İstanbul ΟΔΟΣ 日本語 😀\x00",
    "line\r\n\r\nline\n",
]


def random_text(seed: int, num_words: int) -> str:
    """Generate random words; texts with different seeds almost never share a word."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices(string.ascii_lowercase, k=rng.randint(4, 8))
        for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = random_text(seed * 1000 + index, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return regex.findall(
        r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+", (text or "").lower()
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns that clash with internal names."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_cols = {
        name: F.lit("unrelated")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_cols)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def brute_force_components(items: Sequence, has_edge) -> list[int]:
    """Label each item with the lowest index in its connected component, by checking every pair."""
    labels = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if labels[j] != labels[i] and has_edge(items[j], items[i]):
                low, high = sorted((labels[j], labels[i]))
                labels = [low if label == high else label for label in labels]
    return labels


def tokenizer_edge_case_texts(count: int) -> list[str]:
    """Generate random mixes of tokenizer edge cases, such as contractions, whitespace and diacritics."""
    fragments = [
        *"''''strevmld aeI\n\t\r!?.-01²½İßΣé中😀<|>",
        *"\x00\x1c\x85\xa0\u0301\u0338\u1100\u1161\u2003\u200b\u2028\u212b\u3000\ufb01",
        *(
            "  ",
            " the",
            "ing",
            "tion",
            "'RE",
            "'ll",
            "aaa",
            "<|endoftext|>",
            "<|startoftext|>",
        ),
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(0)
    random_chars = [chr(rng.randrange(0xD800)) for _ in range(300)]
    return [
        "".join(
            rng.choices(fragments + random_chars[: i % 4 * 100], k=rng.randrange(120))
        )
        for i in range(count)
    ]
