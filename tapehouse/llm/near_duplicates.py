"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    matrix_to_binary_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
)
from tapehouse.llm.darts import dart_signatures
from tapehouse.llm.frames import select_texts_with_id, materialise_lookup, materialise
from tapehouse.llm.linking import (
    PairVerifier,
    SimilarityCriteria,
    cluster_by_similarity,
)
from tapehouse.llm.words import WordTokenizer
from tapehouse.operators.keyed import first_per_key

# A shingle's sort key holds the text index in its high bits and the shingle hash in the rest.
_TEXT_BITS = 8
_SKETCH_TOLERANCE_STDDEVS = 4.5


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
    tile_size: int = 256,
) -> DataFrame:
    """Return each ``doc_id``, its ``class_id`` (the lowest id in its cluster) and a ``kept`` flag.

    Each text becomes a set of shingles of ``shingle_words`` words, weighted ``1 + ln(n)`` for ``n``
    occurrences; a shorter text is a single shingle. Texts are linked if their signatures match in
    a full band and their exact weighted Jaccard similarity is at least ``threshold``. Clusters are
    the connected components. With the defaults, the false negative rate for a pair exactly at the
    threshold is 1 in 10,000.

    Exact duplicates always share a cluster and are deduplicated before matching. Texts without
    words, such as null or empty ones, are grouped only with exact duplicates. Rows with a null id
    are dropped. If several rows share an id, the text with the lowest MD5 digest is used.
    """
    texts = select_texts_with_id(docs).withColumn("digest", F.unhex(F.md5("text")))
    shingler = _Shingler(shingle_words)
    compute_signatures = partial(
        _compute_signatures, shingler=shingler, bands=bands, band_size=band_size
    )
    schema = "id long, digest binary, size double, sketch binary, bands array<long>"
    signatures = materialise(
        first_per_key(texts.mapInArrow(compute_signatures, schema), ["id"], ["digest"])
    )
    deduplicated = materialise(first_per_key(signatures, ["digest"], ["id"]))

    def fetch_texts(items: DataFrame) -> DataFrame:
        join_keys = items.select(F.col("id").alias("doc_id"), "digest")
        matched = texts.join(join_keys, ["doc_id", "digest"], "left_semi")
        return matched.select(F.col("doc_id").alias("id"), "text").distinct()

    similarity = SimilarityCriteria(
        _max_sketch_distance(bands * band_size, threshold),
        threshold,
        partial(shingler.check, threshold=threshold),
    )
    components = cluster_by_similarity(
        deduplicated.filter("size > 0"),
        F.col("bands"),
        similarity,
        fetch_texts,
        tile_size,
    )
    min_ids = materialise_lookup(
        components.groupBy("component").agg(F.min("id").alias("lowest")), "component"
    )
    clusters = (
        signatures.groupBy("digest")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .join(min_ids.attach(components), "id", "left")
        .filter("copies > 1 OR lowest < id")
        .select("digest", F.coalesce("lowest", "id").alias("lowest"))
    )
    return (
        materialise_lookup(clusters, "digest")
        .attach(signatures, "left")
        .selectExpr(
            "id AS doc_id",
            "nvl(lowest, id) AS class_id",
            "id = nvl(lowest, id) AS kept",
        )
    )


class _Shingler:
    """Converts texts into weighted sets of shingles."""

    def __init__(self, words: int) -> None:
        self._words = words
        self._reader = WordTokenizer()

    def weighted(self, texts: list[str], text_bits: int) -> tuple[np.ndarray, ...]:
        """Return the sorted shingle keys, with the text index and weight of each."""
        hashes, counts = self._reader.read(texts).shingles(self._words, pad=True)
        keys = (
            parent_indices(counts).view(np.uint64) << (64 - text_bits)
            | hashes >> text_bits
        )
        keys, occurrences = np.unique(keys, return_counts=True)
        return keys, (keys >> (64 - text_bits)).view(np.int64), 1 + np.log(occurrences)

    def check(self, texts: list[str], threshold: float) -> PairVerifier:
        """Build a verifier that accepts pairs with weighted Jaccard similarity >= ``threshold``."""
        text_bits = len(texts).bit_length()
        keys, text_idx, weights = self.weighted(texts, text_bits)
        counts = np.bincount(text_idx)
        total_weights = np.bincount(text_idx, weights)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_idx = parent_indices(counts[left])
            left_pos = concat_ranges(lengths_to_offsets(counts)[left], counts[left])
            probe_keys = (
                keys[left_pos]
                ^ ((left ^ right).view(np.uint64) << (64 - text_bits))[pair_idx]
            )
            right_pos = np.searchsorted(keys, probe_keys).clip(max=len(keys) - 1)
            shared_weights = np.minimum(weights[left_pos], weights[right_pos]) * (
                keys[right_pos] == probe_keys
            )
            intersection = np.bincount(pair_idx, shared_weights)
            return (
                intersection
                >= threshold
                * (total_weights[left] + total_weights[right] - intersection)
                - 1e-9
            )

        return is_similar


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], shingler: _Shingler, bands: int, band_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's total weight, band keys and a sketch of four bits per signature value."""
    num_hashes = bands * band_size
    for batch in split_batches(batches, max_bytes=1 << 19, max_rows=128):
        keys, text_idx, weights = shingler.weighted(
            batch["text"].to_pylist(), _TEXT_BITS
        )
        signatures = mix64(
            dart_signatures(
                text_idx, keys << _TEXT_BITS, weights, len(batch), num_hashes
            )
        )
        nibbles = np.pad(
            signatures.astype(np.uint8) & 15, ((0, 0), (0, -num_hashes % 16))
        )
        band_keys = signatures.reshape(-1, band_size).sum(axis=1).view(np.int64)
        yield pa.record_batch(
            {
                "id": batch["doc_id"],
                "digest": batch["digest"],
                "size": np.bincount(text_idx, weights, len(batch)).astype(np.float64),
                "sketch": matrix_to_binary_array(
                    nibbles[:, ::2] << 4 | nibbles[:, 1::2]
                ),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * bands, band_keys
                ),
            }
        )


def _max_sketch_distance(num_hashes: int, threshold: float) -> int:
    """Return a sketch Hamming distance that a pair at the threshold is very unlikely to exceed."""
    # Where signatures differ, the distance between two random nibbles has mean 2 and mean square 5.
    mean = 2 * (1 - threshold)
    variance = 5 * (1 - threshold) - mean**2
    return math.ceil(
        num_hashes * mean + _SKETCH_TOLERANCE_STDDEVS * math.sqrt(num_hashes * variance)
    )
