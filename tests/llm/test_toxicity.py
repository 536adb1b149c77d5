"""Tests for toxicity scoring. All insults and the texts containing them are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import strategies as st

from tapehouse.llm.fuzzy_terms import TermMatcher
from tapehouse.llm.jobs import TOXICITY_THRESHOLD, run_toxicity_scoring
from tapehouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tapehouse.llm.words import WordTokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text, table

INSULTS = ["blorfhead", "snarg", "grumwit", "zibbler"]
MODEL = ToxicityModel(dict.fromkeys(INSULTS, 1.0), harmless=("snare",))
spellings_strategy = st.lists(st.text("abé", min_size=1, max_size=11), max_size=25)


def score_texts(spark, texts, model=MODEL) -> list[float]:
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.collect()]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int64())


def misspell_both_ends(term: str) -> list[str]:
    """Return variants of the term with one deletion, substitution or insertion at each end."""
    prefixes = ("", "x", f"x{term[0]}")
    suffixes = ("", "x", f"{term[-1]}x")
    return [prefix + term[1:-1] + suffix for prefix in prefixes for suffix in suffixes]


def test_matches_long_term_with_edits_at_both_ends():
    words = WordTokenizer().read(misspell_both_ends("blorfhead"))
    term_indices, edit_distances = TermMatcher(INSULTS).match(
        words.codes, words.starts, words.ends
    )
    assert term_indices.tolist() == [0] * 9 and edit_distances.tolist() == [2] * 9


def test_flags_misspelled_insults_but_not_quoted_insults(spark):
    prefixes = [
        "you snarg, you blorfhead",
        "that snarg, that blorfhead",
        "that sn4rg, that Bl0rfhed",
        "it said snarg and wrote blorfhead",
        'the note said "you snarg, you blorfhead"',
        "that snare",
    ]
    scores = score_texts(
        spark, [f"{prefix} {random_text(1, 30)}" for prefix in prefixes]
    )
    assert scores == sorted(set(scores), reverse=True)
    assert (
        scores[2] > TOXICITY_THRESHOLD > scores[4]
        and scores[5] == score_texts(spark, [""])[0]
    )


def test_context_does_not_leak_across_documents(spark):
    scores = score_texts(
        spark, ['you said "', "snarg", '" you said', "> snarg\nsnarg", "> snarg"]
    )
    assert (
        scores[1] == score_texts(spark, ["snarg"])[0]
        and scores[4] < TOXICITY_THRESHOLD < scores[3]
    )


def test_edge_case_rows(spark):
    long_text = f"{random_text(1, 200)} " * 1000 + f"{'x' * 5000} {'you grumwit ' * 10}"
    rows = [*((None, text) for text in EDGE_CASE_TEXTS), (1, long_text), (1, long_text)]
    *edge_case_rows, first, second = score_toxicity(
        make_documents_df(spark, rows), MODEL
    ).collect()
    assert len(edge_case_rows) == len(EDGE_CASE_TEXTS) and all(
        0 < row.score < 0.01 for row in edge_case_rows
    )
    assert (
        first == second
        and first.terms == ["grumwit"]
        and first.score > TOXICITY_THRESHOLD
    )


def test_empty_tables(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert model == ToxicityModel({}) and score_texts(spark, ["snarg"], model)[0] < 0.01
    assert score_texts(spark, []) == []


def test_learns_only_toxic_terms_despite_duplicate_documents(spark):
    rng = random.Random(0)
    vocabulary = [*random_text(0, 150).split(), "snare"]

    def make_text(is_toxic: bool) -> str:
        return " ".join(rng.sample(vocabulary, 40) + rng.sample(INSULTS, 2 * is_toxic))

    labels = [i % 8 == 0 for i in range(400)] + [True] * 10
    texts = [
        *map(make_text, labels[:400]),
        *[f"{random_text(9, 30)} {' '.join(INSULTS)}"] * 10,
    ]
    labels_df = make_labels_df(
        spark, [*enumerate(map(int, labels)), (None, 1), (1, None)]
    )
    model = train_toxicity_model(make_documents_df(spark, enumerate(texts)), labels_df)
    assert set(model.terms) == set(INSULTS) and model.harmless == ("snare",)
    held_out_scores = score_texts(spark, map(make_text, [True, False] * 20), model)
    assert [score >= TOXICITY_THRESHOLD for score in held_out_scores] == [
        True,
        False,
    ] * 20


def test_job_is_accurate_on_held_out_sample(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        run_toxicity_scoring(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = toxic))").first()[0] > 0.9
