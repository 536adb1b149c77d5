"""Quality filtering with two base rules and a learned decision list, all in Spark expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.decision_lists import DecisionList, learn_decision_list
from tapehouse.llm.frames import bind, clean_text, sample_labelled_docs

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NGRAM_SIZE = 3
_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places FROM repeated GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject the documents whose ``quality`` in ``labels`` is 0.

    Features of at most ``max_examples`` labelled documents are collected to the driver. Documents
    that fail the base rules are excluded, since the decision list is never applied to them. Returns
    an empty decision list if there are no labels.
    """
    examples = _with_text_counts(
        sample_labelled_docs(docs, labels, "quality", max_examples)
    )
    features = examples.filter(~_fails_base_rules()).select(
        "row.doc_id", _quality_features().alias("features"), "row.label"
    )
    rows = features.orderBy(*features.columns).take(max_examples)
    feature_names = features.schema["features"].dataType.names
    return learn_decision_list(
        {
            name: np.array([row.features[name] for row in rows], float)
            for name in feature_names
        },
        np.array([not row.label for row in rows], bool),
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the base ``text_counts``, ``base_failed``, ``kept`` and ``rule`` per row.

    A text fails the base rules if it has fewer than 50 words (as null and empty texts do) or if
    over half its words are repeated. Any other text is kept unless a learned ``rule`` rejects it.
    Rows are evaluated independently, so null ids and duplicate rows are preserved.
    """
    return _apply_quality_rules(docs.select("doc_id", "text"), rules).select(
        "row.doc_id", *_BASE_COUNT_COLUMNS, "base_failed", "kept", "rule"
    )


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all their columns."""
    return _apply_quality_rules(docs, rules).filter("kept").select("row.*")


def text_counts(text: Column) -> Column:
    """Return a struct of counts for the full text, splitting words on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a trigram that occurs more than once.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return bind(
        all_words,
        lambda words: bind(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""
    num_ngrams = F.size(words) - (_NGRAM_SIZE - 1)
    positions = F.sequence(F.lit(0), num_ngrams - 1)

    def build_ngram(position: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[position + offset] for offset in range(_NGRAM_SIZE))
        )
        return F.struct(ngram.alias("words"), position.alias("place"))

    def count_covered_words(ngrams: Column) -> Column:
        duplicate_idx = F.filter(
            F.sequence(F.lit(1), num_ngrams - 1),
            lambda i: ngrams[i].words == ngrams[i - 1].words,
        )
        covered_positions = F.transform(
            duplicate_idx,
            lambda i: F.array(
                *(
                    ngrams[i - lag].place + offset
                    for lag in (0, 1)
                    for offset in range(_NGRAM_SIZE)
                )
            ),
        )
        return F.size(F.array_distinct(F.flatten(covered_positions)))

    return F.when(
        num_ngrams > 1,
        bind(F.sort_array(F.transform(positions, build_ngram)), count_covered_words),
    ).otherwise(0)


def _with_text_counts(docs: DataFrame) -> DataFrame:
    """Return each ``row`` with its counts, using a generator so filters don't recompute them."""
    return docs.select(F.struct("*").alias("row")).select(
        "row", F.inline(F.array(bind(clean_text("row.text"), text_counts)))
    )


def _apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    matched_rule = F.when(~_fails_base_rules(), rules.first_match(_quality_features()))
    return _with_text_counts(docs).withColumns(
        {
            "base_failed": _fails_base_rules(),
            "rule": matched_rule,
            "kept": ~_fails_base_rules() & matched_rule.isNull(),
        }
    )


def _fails_base_rules() -> Column:
    num_words = F.col("n_words")
    num_repeated = F.col("n_repeat_words")
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEATED_PERCENT * num_words
    )


def _quality_features() -> Column:
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "mean_word_length": ("word_chars", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "words_per_line": ("n_words", "n_lines"),
    }
    ratio_cols = [
        (F.col(numerator) / F.greatest(denominator, F.lit(1))).alias(name)
        for name, (numerator, denominator) in ratios.items()
    ]
    return F.struct(*ratio_cols, "n_words")
