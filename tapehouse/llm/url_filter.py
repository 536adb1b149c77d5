"""URL filtering with explicit allow/block rules, falling back to boosted trees on lexical features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.boosting import BoostedTrees, fit_trees
from tapehouse.llm.frames import bind, clean_text
from tapehouse.operators.keyed import LookupTable

# Pseudocount of allowed URLs that shrinks each suffix's block rate towards zero.
_SUFFIX_SMOOTHING = 20


class UrlRule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the statistics per host suffix (such as ``com``) used as features."""

    trees: BoostedTrees
    suffixes: LookupTable


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path; both are empty if the URL has no ``://``."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def train_url_model(labelled_df: DataFrame, max_examples: int = 100_000) -> UrlModel:
    """Train a classifier on the ``url`` and ``blocked`` columns, skipping rows with a null label.

    Suffix statistics are computed over all rows. The trees are fitted on a hash-based sample of at
    most ``max_examples`` rows.
    """
    examples = _with_url_parts(labelled_df, F.col("blocked").cast("boolean")).dropna(
        subset="blocked"
    )
    suffix_stats = examples.groupBy("suffix").agg(
        F.count("*").alias("suffix_count"),
        (F.count_if("blocked") / (F.count("*") + _SUFFIX_SMOOTHING)).alias(
            "suffix_block_rate"
        ),
    )
    suffix_lookup = LookupTable(suffix_stats, ["suffix"])
    sample_df = examples.orderBy(F.xxhash64("url"), "blocked").limit(max_examples)
    table = (
        suffix_lookup.attach(sample_df, "left")
        .select("blocked", *_url_features())
        .toArrow()
    )
    columns = {
        name: table[name].to_numpy().astype(np.float64) for name in table.column_names
    }
    targets = columns.pop("blocked") > 0
    return UrlModel(fit_trees(columns, targets), suffix_lookup)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by input order. If none matches,
    ``rule`` is null and the URL is blocked when its score exceeds ``threshold``. Null URLs are
    treated as empty. Rows are classified independently, so null IDs and duplicate rows are preserved.
    """
    host, path = F.col("host"), F.col("path")
    matched_rule = F.when(F.lit(False), F.array(F.lit("")))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match, F.lit([rule.host + rule.path, rule.verdict])
        )
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return (
        model.suffixes.attach(_with_url_parts(pages, F.col("page_id")), "left")
        # Use a generator so each feature is computed once, however many tree nodes reference it.
        .select(
            "page_id", "host", "path", F.inline(F.array(F.struct(*_url_features())))
        )
        .withColumn("score", model.trees.probability())
        .select(
            "page_id",
            "host",
            "path",
            matched_rule[0].alias("rule"),
            F.coalesce(matched_rule[1], model_verdict).alias("verdict"),
            "score",
        )
    )


def _with_url_parts(df: DataFrame, passthrough_col: Column) -> DataFrame:
    host, path = split_url(F.col("url"))
    return df.select(passthrough_col, clean_text("url").alias("url")).withColumns(
        {"host": host, "path": path, "suffix": F.substring_index(host, ".", -1)}
    )


def _url_features() -> list[Column]:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "host_hyphens": count_matches(host, "-"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameter_count": count_matches(query, "[^&]+"),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*)$", 1)),
        "suffix_length": F.length("suffix"),
        "suffix_count": F.coalesce("suffix_count", F.lit(0)),
        "suffix_block_rate": F.coalesce("suffix_block_rate", F.lit(0)),
    }
    return [value.cast("double").alias(name) for name, value in features.items()]


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of ``text``, in bits."""

    def compute_entropy(text: Column) -> Column:
        probabilities = F.transform(
            F.array_distinct(F.split(text, "")),
            lambda char: 1 - F.length(F.replace(text, char)) / F.length(text),
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    return F.when(text != "", bind(text, compute_entropy)).otherwise(0.0)
