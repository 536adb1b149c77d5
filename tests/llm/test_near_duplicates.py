from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tapehouse.llm.arrays import mix64
from tapehouse.llm.darts import dart_signatures
from tapehouse.llm.near_duplicates import cluster_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    replace_random_words,
    random_text,
    words_of,
)


def weighted_shingles(text: str | None) -> Counter:
    words = words_of(text)
    if not words:
        return Counter([text or ""])
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def are_near(one: Counter, other: Counter) -> bool:
    return (
        not one.keys().isdisjoint(other)
        and (one & other).total() >= 0.8 * (one | other).total()
    )


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 0.05), (40, 9), (20_000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).uniform(0.1, 3, (2, elements)) * scale
    hashes = mix64(np.arange(1, elements + 1, dtype=np.uint64))
    set_ids = np.repeat([0, 2], elements)
    batch_signatures = dart_signatures(
        set_ids, np.tile(hashes, 2), weights.ravel(), 3, 4000
    )
    single_signature = dart_signatures(
        np.zeros(elements, int), hashes, weights[1], 1, 4000
    )
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (batch_signatures[0] == batch_signatures[2]).mean() == pytest.approx(
        jaccard, abs=0.03
    )
    assert (single_signature[0] == batch_signatures[2]).all()


@pytest.mark.parametrize("tile_size", [256, 4])
def test_clusters_match_brute_force(spark, tile_size):
    base_text = random_text(1, 150)
    long_text = random_text(2, 60_000)
    words = random_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(replace_random_words(base_text, seed, seed % 6) for seed in range(90)),
        base_text.upper().replace(" ", ", "),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
        long_text,
        replace_random_words(long_text, 1, 300),
        "one two three",
        "One, two, three!",
        "three two one",
        "ha " * 50,
        "ha " * 60,
        *(random_text(seed, 60) for seed in range(10, 20)),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), tile_size=tile_size
    )
    expected = brute_force_components(
        [weighted_shingles(text) for text in texts], are_near
    )
    assert sorted(map(tuple, clusters_df.collect())) == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_duplicate_and_null_ids(spark):
    text = random_text(1, 40)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, text),
        (8, random_text(2, 9)),
        (8, random_text(3, 9)),
    ]
    actual = cluster_near_duplicates(make_documents_df(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [(5, 5, True), (7, 5, False), (8, 8, True)]


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
