"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

A hit is a word that matches a lexicon term exactly or approximately. Its weight decreases with edit
distance, drops sharply inside a quotation or near a reported-speech word, and increases near a
second-person word. Logistic regression converts hit density and the highest-weight cluster of hits
into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.arrays import lengths_to_offsets, split_batches
from tapehouse.llm.frames import (
    sample_labelled_docs,
    materialise,
    cache_per_worker,
    select_texts,
)
from tapehouse.llm.fuzzy_terms import MAX_TERM_LENGTH, NO_TERM, TermMatcher
from tapehouse.llm.words import WORD_PATTERN, WordTokenizer, TokenizedTexts, code_points

# Reported-speech and second-person words in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = (
    "said says wrote called quote quoted word term slur sagte schrieb nannte wort"
    " dit écrit mot dijo escribió llamó palabra"
)
_SECOND_PERSON_WORDS = "you your yourself du dich dir dein tu toi vous tú usted eres"
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|„[^“\n]{1,400}“|«[^»\n]{1,400}»|^>.*',
    re.MULTILINE,
)
_CONTEXT_WORDS = 4
_CLUSTER_WINDOW_WORDS = 50
_PER_EDIT = 0.7
_QUOTED = 0.15
_REPORTED = 0.5
_ADDRESSED = 1.5

# Intercept, density and cluster coefficients, used without labels and as the prior mean for fitting.
_DEFAULT_COEFFICIENTS = (-5.0, 4.0, 2.0)
_PRIOR_PRECISION = 0.1
# Priors: the odds that a word is a toxic term, and the toxic fraction of texts containing a term.
_TERM_ODDS, _TERM_PRECISION = 0.003, 0.97
_MAX_HARMLESS_WORDS = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase ``terms`` with weights up to 1, and ``harmless`` words exempt from fuzzy matching."""

    terms: Mapping[str, float]
    harmless: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = _DEFAULT_COEFFICIENTS


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` between 0 and 1, matched ``terms`` and both features per row.

    ``density`` is the hit weight per hundred words, and ``cluster`` is the maximum hit weight in any
    50-word window; both are transformed with ``log(1 + x)``. Texts without hits, including null and
    empty texts, get the lowest score. Rows are scored independently, so null IDs and duplicate rows
    are preserved.
    """
    intercept, density_coef, cluster_coef = model.coefficients
    log_odds = (
        intercept + density_coef * F.col("density") + cluster_coef * F.col("cluster")
    )
    score = 1 / (1 + F.exp(-log_odds))
    return _extract_features(select_texts(docs), model).select(
        "doc_id", score.alias("score"), "terms", "density", "cluster"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Learn the lexicon and the coefficients from at most ``max_examples`` ``toxic`` labels.

    A lexicon overfits its training texts. To avoid leakage, the coefficients are fitted on a 25%
    holdout using a lexicon learned from the rest. The final lexicon is learned from all examples.
    """
    examples = materialise(sample_labelled_docs(docs, labels, "toxic", max_examples))
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    )
    # Append an empty-string sentinel to every text so that its counts give the document totals.
    doc_words = examples.select(
        "doc_id",
        "label",
        is_holdout.alias("set_aside"),
        F.posexplode(F.array_append(words, "")).alias("place", "word"),
    ).filter(F.length("word") <= MAX_TERM_LENGTH)
    counts = materialise(
        doc_words.groupBy("word", "set_aside").agg(
            F.count_if("label").alias("toxic"),
            F.count_if(~F.col("label")).alias("clean"),
        )
    )

    initial_model = _learn_lexicon(
        *(df.filter("NOT set_aside") for df in (counts, doc_words)), max_terms
    )
    holdout_df = _extract_features(examples.filter(is_holdout), initial_model).select(
        "label", "density", "cluster"
    )
    sample_df = holdout_df.orderBy(F.xxhash64(*holdout_df.columns)).limit(max_examples)
    targets, *features = (column.to_numpy() for column in sample_df.toArrow().columns)
    coefficients = _fit_logistic_regression(
        np.column_stack([np.ones(len(targets)), *features]), targets
    )
    return replace(
        _learn_lexicon(counts, doc_words, max_terms), coefficients=coefficients
    )


def _extract_features(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the ``text`` column with ``terms``, ``density`` and ``cluster``."""
    get_finder = cache_per_worker(
        df.sparkSession, _HitFinder, dict(model.terms), model.harmless
    )

    def extract_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=1 << 20):
            passthrough_cols = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(
                passthrough_cols | get_finder().measure(batch["text"].to_pylist())
            )

    feature_schema = "terms array<string>, density double, cluster double"
    return df.mapInArrow(
        extract_batch_features, f"{df.drop('text').schema.toDDL()}, {feature_schema}"
    )


def _learn_lexicon(
    counts: DataFrame, doc_words: DataFrame, max_terms: int
) -> ToxicityModel:
    """Weight each word by the posterior that it is a toxic term rather than label-independent.

    This alone would admit every rare word in a heavily duplicated toxic text. A word must therefore
    also rank among the top candidates (three, plus one per fifty distinct words) of some toxic text
    in which no other candidate has more than five times its toxic document frequency.
    """
    counts = counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    _, num_toxic, num_clean = counts.filter("word = ''").first() or ("", 0, 0)
    base_rate = (num_toxic + 1) / (num_toxic + num_clean + 2)
    toxic, clean = F.col("toxic"), F.col("clean")
    log_odds = (
        math.log(_TERM_ODDS)
        + toxic * math.log(_TERM_PRECISION / base_rate)
        + clean * math.log((1 - _TERM_PRECISION) / (1 - base_rate))
    )
    weight = toxic / (toxic + clean) / (1 + F.exp(-log_odds))
    rank_order = F.desc("log_odds"), "word"
    candidates = counts.withColumns({"log_odds": log_odds, "weight": weight})

    doc_window = Window.partitionBy("doc_id")
    selected_df = (
        doc_words.filter("label")
        .join(candidates.filter("weight > 0.1 OR word = ''"), "word")
        .withColumn("quota", 3 + F.max("place").over(doc_window) / 50)
        .filter("word != ''")
        .withColumn("rank", F.rank().over(doc_window.orderBy(*rank_order)))
        .withColumn("best_known", F.max("toxic").over(doc_window))
        .filter("rank <= quota AND 5 * toxic >= best_known")
        .select(*candidates.columns)
        .distinct()
    )
    terms = {
        row.word: row.weight for row in selected_df.orderBy(*rank_order).take(max_terms)
    }
    return ToxicityModel(terms, _find_harmless_lookalikes(counts, list(terms)))


def _find_harmless_lookalikes(counts: DataFrame, terms: list[str]) -> tuple[str, ...]:
    """Return words that fuzzy-match a term but occur mostly in clean texts."""

    def filter_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms)
        for batch in batches:
            words = batch["word"].to_numpy(zero_copy_only=False)
            offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
            term_ids, edits = matcher.match(
                code_points("".join(words)), offsets[:-1], offsets[1:]
            )
            yield batch.filter((term_ids != NO_TERM) & (edits > 0))

    mostly_clean_df = counts.filter("clean >= toxic AND word != ''").select(
        "word", "clean"
    )
    matches_df = mostly_clean_df.mapInArrow(
        filter_fuzzy_matches, mostly_clean_df.schema
    )
    return tuple(
        row.word
        for row in matches_df.orderBy(F.desc("clean"), "word").take(_MAX_HARMLESS_WORDS)
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, ...]:
    """Fit using damped Newton steps and a Gaussian prior centred on the default coefficients."""
    prior = np.array(_DEFAULT_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        predicted = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (targets - predicted) - _PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        coefficients += step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())


class _HitFinder:
    """Finds and weights lexicon hits, caching non-matching words in a fixed-size hash table."""

    def __init__(self, terms: dict[str, float], harmless: tuple[str, ...]) -> None:
        self._reader = WordTokenizer()
        self._terms = pa.array(list(terms), pa.string())
        self._weights = np.array(list(terms.values()), float)
        self._matcher = TermMatcher(list(terms))
        self._harmless = self._reader.read(harmless).hashes
        self._reporting = self._reader.read([_REPORTED_SPEECH_WORDS]).hashes
        self._addressing = self._reader.read([_SECOND_PERSON_WORDS]).hashes
        self._cleared = np.zeros(1 << 22, np.uint64)

    def measure(self, texts: list[str]) -> dict:
        words = self._reader.read(texts)
        hits, term_ids, edits = self._hits(words)
        text_ids = np.searchsorted(words.borders, hits, "right") - 1
        # A fuzzy match repeated within a text is likely a different word, so count it only once.
        spelling_ids = np.unique(
            words.hashes[hits] + text_ids.view(np.uint64), return_inverse=True
        )[1]
        match_weights = _PER_EDIT**edits / np.where(
            edits > 0, np.bincount(spelling_ids)[spelling_ids], 1
        )
        weights = (
            self._weights[term_ids]
            * match_weights
            * self._context(words, hits, text_ids)
        )

        prefix_sums = np.append(0, np.cumsum(weights))
        window_ends = np.minimum(
            hits + _CLUSTER_WINDOW_WORDS, words.borders[text_ids + 1]
        )
        cluster = np.zeros(len(texts))
        np.maximum.at(
            cluster,
            text_ids,
            prefix_sums[np.searchsorted(hits, window_ends)] - prefix_sums[:-1],
        )
        density = (
            100
            * np.bincount(text_ids, weights, len(texts))
            / (words.counts + _CLUSTER_WINDOW_WORDS)
        )

        text_ids, term_ids = np.unique([text_ids, term_ids], axis=1)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return {
            "terms": pa.ListArray.from_arrays(offsets, self._terms.take(term_ids)),
            "density": np.log1p(density),
            "cluster": np.log1p(cluster.round(6)),
        }

    def _hits(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted indices of matching words, with their term IDs and edit distances."""
        slots = words.hashes.view(np.int64) & (len(self._cleared) - 1)
        cache_misses = np.flatnonzero(self._cleared[slots] != words.hashes)
        hashes, first_indices, inverse = np.unique(
            words.hashes[cache_misses], return_index=True, return_inverse=True
        )
        first_indices = cache_misses[first_indices]
        term_ids, edits = self._matcher.match(
            words.codes, words.starts[first_indices], words.ends[first_indices]
        )
        term_ids[np.isin(hashes, self._harmless) & (edits > 0)] = NO_TERM
        unmatched = first_indices[term_ids == NO_TERM]
        self._cleared[slots[unmatched]] = words.hashes[unmatched]
        is_hit = term_ids[inverse] != NO_TERM
        return cache_misses[is_hit], term_ids[inverse[is_hit]], edits[inverse[is_hit]]

    def _context(
        self, words: TokenizedTexts, hits: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Return each hit's weight multiplier for quotation, reported speech and direct address."""
        window = hits + np.arange(-_CONTEXT_WORDS, _CONTEXT_WORDS + 1)[:, None]
        context_hashes = words.hashes[
            window.clip(words.borders[text_ids], words.borders[text_ids + 1] - 1)
        ]
        reported_factor = np.where(
            np.isin(context_hashes, self._reporting).any(axis=0), _REPORTED, 1
        )
        addressed_factor = np.where(
            np.isin(context_hashes, self._addressing).any(axis=0), _ADDRESSED, 1
        )
        quote_offsets = [
            offset
            for text_id in np.unique(text_ids)
            for quotation in _QUOTATION_PATTERN.finditer(
                words.text, *words.text_borders[text_id : text_id + 2]
            )
            for offset in quotation.span()
        ]
        is_quoted = np.searchsorted(quote_offsets, words.starts[hits], "right") % 2
        return reported_factor * np.where(is_quoted, _QUOTED, addressed_factor)
