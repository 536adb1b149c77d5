"""Detect documents that contain benchmark items, even reordered, using greedy string tiling.

A *seed* is a word n-gram of the minimum tile length. Documents are scanned once against a
bounded-size Bloom filter, and only seed positions are shuffled, never document text. Seeds are
joined to the benchmark items, and each document-item pair with enough shared seeds is tiled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.arrays import lengths_to_offsets, split_batches
from tapehouse.llm.frames import (
    clean_text,
    select_texts_with_id,
    materialise_lookup,
    materialise,
)
from tapehouse.llm.tiling import greedy_string_tiling
from tapehouse.llm.words import WordTokenizer

# One 64-bit word per seed, clamped to 1-32 MiB. Saturation only raises the false positive rate.
_BLOOM_INDEX_BITS_RANGE = (17, 22)
_ITEMS_PER_PARTITION = 5_000
_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
_OVERLAP_SCHEMA = (
    "doc_id long, item_id long, coverage double,"
    " tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_tile: int = 5
) -> DataFrame:
    """Find ``(doc_id, item_id)`` pairs whose tiles cover at least ``min_coverage`` of the item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation.
    A tile spans at least ``min_tile`` words, so null, empty and shorter texts never match. Each
    output row includes its ``coverage`` and its ``tiles``, given as word positions.

    Duplicate items count once, and different texts with the same item id (including null) are
    separate items. Documents with a null id are dropped; rows sharing an id form one document.
    """
    # Shuffle partitions are sized for the corpus and would split the benchmark into tiny files.
    num_partitions = benchmark.count() // _ITEMS_PER_PARTITION + 1
    item_texts = benchmark.select(
        F.col("item_id").cast("long"), clean_text().alias("text")
    )
    item_texts = item_texts.distinct().coalesce(num_partitions)
    items = materialise(
        item_texts.withColumn("item", F.xxhash64("item_id", "text")).mapInArrow(
            partial(_shingle_items, size=min_tile),
            "item long, item_id long, words array<long>, seeds array<long>",
        )
    )
    required_words = F.greatest(
        F.ceil(F.size("words") * min_coverage - 1e-9), F.lit(1)
    ).alias("needed")
    seeds = items.select(
        "item", required_words, F.posexplode("seeds").alias("item_place", "seed")
    )

    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(seeds))
    doc_seeds = materialise(
        select_texts_with_id(docs).mapInArrow(
            lambda batches: _find_candidate_seeds(batches, bloom.value, min_tile),
            "doc_id long, doc_place long, seed long",
        )
    )

    # Use lookup tables to handle join skew: one item may appear in a large share of the documents.
    seeds_with_counts = materialise_lookup(
        seeds.groupBy("seed").count().coalesce(num_partitions), "seed"
    ).attach(seeds)
    prefix_lookup = materialise_lookup(
        _prefix_filter_seeds(seeds_with_counts, min_tile).coalesce(num_partitions),
        "seed",
    )
    candidate_pairs = prefix_lookup.attach(doc_seeds).select("doc_id", "item")
    distinct_seeds = seeds.groupBy("item", "needed", "seed").agg(
        F.min("item_place").alias("item_place")
    )
    matched_pairs = (
        materialise_lookup(distinct_seeds.coalesce(num_partitions), "item")
        .attach(candidate_pairs.distinct())
        .join(doc_seeds, ["doc_id", "seed"])
        .groupBy("doc_id", "item", "needed")
        .agg(
            F.sort_array(F.collect_set(F.array("doc_place", "item_place"))).alias(
                "matches"
            )
        )
        .filter(F.size("matches") * min_tile >= F.col("needed"))
    )
    return (
        matched_pairs.join(items, "item")
        .select("doc_id", "item_id", "words", "matches")
        .repartition("doc_id")
        .mapInArrow(partial(_compute_tilings, min_tile=min_tile), _OVERLAP_SCHEMA)
        .filter(F.col("coverage") >= min_coverage)
    )


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, maximum ``coverage`` and sorted ``item_ids`` per row."""
    overlaps_by_doc = overlaps.groupBy("doc_id").agg(
        F.max("coverage").alias("coverage"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        docs.select("doc_id")
        .join(overlaps_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coverage IS NOT NULL AS contaminated",
            "nvl(coverage, 0) AS coverage",
            "nvl(item_ids, array()) AS item_ids",
        )
    )


def _prefix_filter_seeds(seeds_with_counts: DataFrame, size: int) -> DataFrame:
    """Select seeds per item such that any document with enough coverage contains at least one.

    An item's most frequent seeds (by ``count``) are dropped as long as they cannot reach the
    coverage threshold on their own. This prevents an instruction shared by every item from pairing
    each document that contains it with all items.
    """
    word_pos = F.explode(F.sequence("item_place", F.col("item_place") + size - 1))
    frequency_window = Window.partitionBy("item").orderBy(F.desc("most"))
    cutoffs = (
        seeds_with_counts.withColumn("word", word_pos)
        .groupBy("item", "needed", "word")
        .agg(F.max("count").alias("most"))
        .withColumn("covered", F.row_number().over(frequency_window))
        .filter("covered = needed")
    )
    return (
        seeds_with_counts.join(cutoffs, "item")
        .filter("count <= most")
        .select("item", "seed")
        .distinct()
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter over the seeds.

    Each seed's low bits select a 64-bit block, and its high bits select two bits to set in it.
    """
    blocks = np.zeros(
        1 << int(np.clip(seeds.count().bit_length(), *_BLOOM_INDEX_BITS_RANGE)),
        np.int64,
    )

    def bit_mask(shift: int) -> Column:
        return F.expr(f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))")

    by_block = seeds.groupBy(F.col("seed").bitwiseAND(len(blocks) - 1))
    block_idx, bits = (
        by_block.agg(F.bit_or(bit_mask(58).bitwiseOR(bit_mask(52)))).toArrow().columns
    )
    blocks[block_idx.to_numpy()] = bits.to_numpy()
    return blocks.view(np.uint64)


def _shingle_items(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer()
    for batch in split_batches(batches):
        words = tokenizer.read(batch["text"].to_pylist())
        seeds, counts = words.shingles(size)
        yield pa.record_batch(
            {
                "item": batch["item"],
                "item_id": batch["item_id"],
                "words": pa.ListArray.from_arrays(
                    words.borders, words.hashes.view(np.int64)
                ),
                "seeds": pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), seeds.view(np.int64)
                ),
            }
        )


def _find_candidate_seeds(
    batches: Iterable[pa.RecordBatch], bloom: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer()
    for batch in split_batches(batches):
        seeds, counts = tokenizer.read(batch["text"].to_pylist()).shingles(size)
        blocks = bloom[seeds.view(np.int64) & (len(bloom) - 1)]
        hit_idx = np.flatnonzero(
            blocks >> (seeds >> 58) & blocks >> (seeds >> 52 & 63) & 1
        )
        offsets = lengths_to_offsets(counts)
        row_idx = np.searchsorted(offsets, hit_idx, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "doc_place": hit_idx - offsets[row_idx],
                "seed": seeds[hit_idx].view(np.int64),
            }
        )


def _compute_tilings(
    batches: Iterable[pa.RecordBatch], min_tile: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tilings = [], []
        for words, matches in zip(batch["words"], batch["matches"]):
            pattern = words.values.to_numpy().tolist()
            positions = matches.values.flatten().to_numpy().reshape(-1, 2).tolist()
            tilings.append(_tile_pair(pattern, positions, min_tile))
            coverages.append(sum(length for *_, length in tilings[-1]) / len(pattern))
        yield (
            batch.select(["doc_id", "item_id"])
            .append_column("coverage", pa.array(coverages, pa.float64()))
            .append_column("tiles", pa.array(tilings, pa.list_(_TILE_TYPE)))
        )


def _tile_pair(pattern: list[int], matches: list[list[int]], size: int) -> list[tuple]:
    """Tile an item against the document words in shared seeds, as only those can be in a tile."""
    doc_words: dict[int, int | None] = {}
    for doc_pos, item_pos in matches:
        doc_words.update(
            enumerate([*pattern[item_pos : item_pos + size], None], doc_pos)
        )
    positions = sorted(doc_words)
    tiles = greedy_string_tiling(pattern, [doc_words[pos] for pos in positions], size)
    return sorted(
        (item_start, positions[text_start], length)
        for item_start, text_start, length in tiles
    )
