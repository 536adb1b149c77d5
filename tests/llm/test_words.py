from __future__ import annotations

from pyspark.sql import functions as F

from tapehouse.llm.frames import select_texts
from tapehouse.llm.words import WORD_PATTERN, WordTokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, words_of


def test_tokenizer_and_regex_extract_same_words(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["It's “quoted”\xa0हिन्दी a1中b"]
    words = WordTokenizer().read(texts)
    regex_words_df = make_documents_df(spark, enumerate(texts)).select(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    )
    expected = list(map(words_of, texts))
    assert list(map(words.of_text, range(len(texts)))) == expected
    assert [row[0] for row in regex_words_df.collect()] == expected


def test_shingles_do_not_cross_document_boundaries():
    words = WordTokenizer().read(["a b c d", "", "B, c; D", "c d"])
    hashes, counts = words.shingles(3, pad=True)
    assert counts.tolist() == [2, 0, 1, 1] and words.shingles(3)[1].tolist() == [
        2,
        0,
        1,
        0,
    ]
    assert hashes[1] == hashes[2] and len(set(hashes)) == 3


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_texts(malformed_df).toArrow()["text"].to_pylist() == ["a\ufffdb"]
