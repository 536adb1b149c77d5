from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, replace_random_words, random_text, table

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
QUESTION = random_text(1, 25)
FOOTER = "Printed on page 12"
ORIGINAL = random_text(2, 200)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory, tokenizer_dir) -> str:
    words = ORIGINAL.split()
    texts = {
        1: f"{ORIGINAL}\n{FOOTER}",
        2: f"{random_text(3, 80)}\nPRINTED on page 34!",
        3: f"{ORIGINAL}\n{FOOTER}",
        4: "\n".join(
            " ".join(words[start : start + 20]) for start in range(0, 200, 20)
        ),
        5: f"{random_text(4, 60)} {QUESTION}",
        6: random_text(5, 10),
        7: random_text(6, 3000),
        **{
            doc_id: random_text(doc_id, 70).replace(" ", "## ")
            for doc_id in range(10, 20)
        },
    }
    labels = [(1, 1), (2, 1), (7, 1), *((doc_id, 0) for doc_id in range(10, 16))]
    tables = {
        "documents": table(
            spark, [(*row, "en", "web", 0) for row in texts.items()], **DOCUMENT_TYPES
        ),
        "labels": table(spark, labels, doc_id=pa.int64(), quality=pa.int64()),
        "benchmark": table(
            spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string()
        ),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    *stage_dfs, _ = (
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    )
    assert all(df.columns == list(DOCUMENT_TYPES) for df in stage_dfs)
    rows_by_stage = [sorted(df.collect()) for df in stage_dfs]
    ids_by_stage = [[row.doc_id for row in rows] for rows in rows_by_stage]
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 7],
        [1, 2, 4, 5, 7],
        [1, 2, 5, 7],
        [1, 2, 7],
    ]
    assert tuple(rows_by_stage[-1][1]) == (
        2,
        random_text(3, 80),
        "en",
        "web",
        len(random_text(3, 80)),
    )
    assert {row.doc_id for row in packed_df.collect()} == {1, 2, 7}


def test_line_dedup_removes_lines_differing_by_one_word(spark, tmp_path):
    lines = [random_text(100 + num_words, num_words) for num_words in range(10, 51)]
    edited_lines = [
        replace_random_words(line, seed, 1) for seed, line in enumerate(lines, 1)
    ]
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (lines, edited_lines, [QUESTION, *edited_lines])
    ]
    docs_df = table(spark, enumerate(texts), **DOCUMENT_TYPES)
    deduplicated_df = dict(corpus_pipeline.STAGES)["line_dedup"](
        spark, docs_df, str(tmp_path)
    )
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == {
        0: texts[0],
        2: QUESTION,
    }


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("quality_rules", [None, 20, 20]),
        ("line_dedup", [None, *range(7), 20, 20]),
        ("near_dedup", [0, *range(2, 7), 20]),
        ("decontamination", [*range(7), 20, 20]),
        ("packing", [None, *range(7), 20, 20]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_table(
    spark, corpus_dir, stage, expected
):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    long_text = random_text(7, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (None, ORIGINAL),
    ]
    result_df = run_stage(spark, table(spark, rows, **DOCUMENT_TYPES), corpus_dir)
    if stage == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.columns == list(DOCUMENT_TYPES)
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == expected
    assert (
        run_stage(spark, table(spark, [], **DOCUMENT_TYPES), corpus_dir).collect() == []
    )
