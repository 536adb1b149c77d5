from __future__ import annotations

import random

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tapehouse.llm.corpus import read_corpus
from tapehouse.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tapehouse.llm.jobs import run_quality_filter
from tapehouse.llm.quality import (
    BASE_COUNTS_SQL,
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text

SYMBOL_RULE = Rule((Condition("symbols_per_word", True, 0.5),))


def assert_counts_match_sql(evaluated_df, docs) -> None:
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        expected = connection.sql(BASE_COUNTS_SQL).to_arrow_table()
    assert_same_rows(evaluated_df.drop("kept", "rule").toArrow(), expected)


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    rules = learn_decision_list(features, true_labels ^ (rng.random(3000) < 0.02)).rules
    predicted = np.any([rule.covers(features) for rule in rules], axis=0)
    assert (predicted == true_labels).mean() > 0.99 and len(rules) <= 4


def test_learns_no_rules_from_single_class_or_constant_features():
    targets = np.arange(30) % 2 == 0
    assert learn_decision_list({"a": np.ones(30)}, targets).rules == ()
    assert learn_decision_list({"a": np.arange(30.0)}, np.zeros(30, bool)).rules == ()


def test_counts_match_hand_computed_values(spark):
    text = "a b c #\n \n \nx a b c\n😀|\x0bz\nx a b c"
    (row,) = evaluate_quality(
        make_documents_df(spark, [(1, text)]), DecisionList()
    ).collect()
    assert tuple(row) == (1, 14, 15, 2, 1, 11, True, False, None)


def test_counts_match_sql_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    fuzz_texts = (
        "".join(rng.choices("ab \n\t\xa0<", k=size)) for size in range(0, 400, 5)
    )
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*EDGE_CASE_TEXTS, *fuzz_texts, random_text(1, 90_000), "ha " * 90_000]
        ),
    )
    assert_counts_match_sql(
        evaluate_quality(docs_df, DecisionList()), docs_df.toArrow().select([0, 1])
    )


def test_applies_base_rules_then_decision_list_in_order(spark):
    repeated_text = random_text(1, 15)
    texts = [
        random_text(2, 49),
        random_text(2, 50),
        f"{repeated_text} {random_text(3, 30)} {repeated_text}",
        f"{repeated_text} {random_text(3, 29)} {repeated_text}",
        random_text(4, 80).replace(" ", "# "),
        random_text(4, 80),
    ]
    rules = DecisionList((SYMBOL_RULE, Rule((Condition("n_words", True, 70),))))
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (1, texts[1]), (None, texts[1])]
    )
    assert [row[-3:] for row in evaluate_quality(docs_df, rules).collect()[:6]] == [
        (True, False, None),
        (False, True, None),
        (False, True, None),
        (True, False, None),
        (False, False, "symbols_per_word > 0.5"),
        (False, False, "n_words > 70"),
    ]
    filtered_df = filter_by_quality(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 2, 1, None]


def test_filter_runs_in_one_pass_without_udfs_or_shuffles(spark, sample_dir):
    filtered_df = filter_by_quality(
        read_corpus(spark, sample_dir), DecisionList((SYMBOL_RULE,))
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
    assert plan.count("sort_array") == 1


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [])
    rules = learn_quality_rules(docs_df, docs_df.selectExpr("doc_id", "1 AS quality"))
    assert rules == DecisionList() and evaluate_quality(docs_df, rules).collect() == []


def test_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs_df = read_corpus(spark, sample_dir)
    labels_df = read_corpus(spark, sample_dir, "labels")
    evaluated_df = evaluate_quality(
        docs_df, learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_df = evaluated_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").where(
        "NOT base_failed"
    )
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98


def test_job_matches_sql_on_sample(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    assert_counts_match_sql(run_quality_filter(spark, sample_dir), docs)
