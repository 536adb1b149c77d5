"""Cluster similar items that share a hash bucket, without enumerating all pairs.

Only connected components are needed, so pairs that are already connected can be skipped.

1. For each item, the two nearest neighbours by sketch distance in its slice of a bucket become
   candidates and are verified. This connects a large group of near-duplicates with a linear number
   of comparisons.
2. In buckets that still span several components, items outside the largest component are compared
   with all other items, in tiles of bounded size. Each tile verifies its pairs locally and emits
   only the component merges. A pair that shares several buckets is verified only in the lowest one.

The clusters are identical to those from verifying every pair in every bucket. Both steps replicate
a text to wherever it is compared, so they run in sequential passes over subsets of the work, and
only one pass's copies are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    to_bytes_and_offsets,
    list_lengths,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from tapehouse.llm.frames import materialise_lookup, materialise
from tapehouse.operators.components import connected_components, min_component_labels

_CANDIDATES_PER_MEMBER = 2
_TILE_KEY = ("bucket", "row", "column")
# A text occupies one extra tile slot for each multiple of this size.
_BYTES_PER_TILE_SLOT = 8192
# Approximate size of the keys and sketch shuffled with each copy of a text.
_ROW_OVERHEAD_BYTES = 256
# The shuffle budget per pass is the larger of this and the total size of all texts.
_MIN_TURN_BYTES = 1 << 29
_SKETCHES_AT_ONCE = 1 << 14
_CHECKS_AT_ONCE = 256
_BYTES_AT_ONCE = 1 << 18

# Takes two arrays of indices into a list of texts and returns a mask of the similar pairs.
PairVerifier = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityCriteria:
    """Criteria for linking two items in the same bucket.

    Their sketches must differ in at most ``max_bits`` bits, the smaller size must be at least
    ``min_size_ratio`` of the larger, and their texts must pass the verifier built by ``prepare``.
    ``pooled`` multiplies the batch size, combining tiles, for verifiers that are cheaper in bulk.
    """

    max_bits: int
    min_size_ratio: float
    prepare: Callable[[list[str]], PairVerifier]
    pooled: int = 1

    def plausible(
        self, members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> tuple:
        """Return unconnected pairs within the size and sketch limits, with Hamming distances."""
        sizes = members["size"].to_numpy()
        components = members["component"].to_numpy()
        smaller, larger = (
            op(sizes[left], sizes[right]) for op in (np.minimum, np.maximum)
        )
        within_ratio = smaller >= self.min_size_ratio * larger - 1e-9
        is_candidate = within_ratio & (components[left] != components[right])
        left, right = left[is_candidate], right[is_candidate]
        sketches = (
            to_bytes_and_offsets(members["sketch"])[0]
            .view(np.uint64)
            .reshape(len(members), -1)
        )
        distances = np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
        return tuple(
            values[distances <= self.max_bits] for values in (left, right, distances)
        )

    def ruled_out(
        self, texts: list[str], components: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs certain to fail verification. Component labels are zero-based."""
        return np.zeros(pairs.shape[1], bool)


def cluster_by_similarity(
    items: DataFrame,
    buckets: Column,
    similarity: SimilarityCriteria,
    fetch_texts: Callable[[DataFrame], DataFrame],
    tile_size: int,
) -> DataFrame:
    """Return the ``id`` and ``component`` label of every item that is linked to another.

    ``items`` is read several times and has a unique ``id``, a ``size`` and a binary ``sketch`` of
    whole 64-bit words. ``buckets`` is an array of an item's bucket keys. ``fetch_texts`` maps a
    subset of ``items`` to rows of ``id`` and ``text``, and is called once.
    """
    postings = items.select("id", F.explode(buckets).alias("bucket"))
    shared_buckets = postings.groupBy("bucket").count().filter("count > 1")
    members = materialise(
        materialise_lookup(shared_buckets, "bucket")
        .attach(postings)
        .join(items.select("id", "size", "sketch"), "id")
        .selectExpr(
            "bucket", "id", "size", "sketch", f"ceil(count / {tile_size}) AS slices"
        )
    )
    candidates = materialise(
        _assign_slices(members).mapInArrow(
            partial(_generate_candidates, similarity=similarity),
            "bucket long, node long, neighbour long, has_more boolean",
        )
    )
    sliced_members = members.filter("slices > 1")
    candidate_ids = candidates.select(
        F.explode(F.array("node", "neighbour")).alias("id")
    )
    candidate_ids = candidate_ids.union(sliced_members.select("id")).distinct()
    texts = materialise(fetch_texts(items.join(candidate_ids, "id", "left_semi")))
    row_bytes = F.octet_length("text") + _ROW_OVERHEAD_BYTES
    total_bytes, mean_bytes = (
        texts.agg(F.sum(row_bytes), F.avg(row_bytes)).fillna(0).first()
    )
    bytes_per_pass = max(total_bytes, _MIN_TURN_BYTES)
    pairs = materialise_lookup(
        candidates.select("node", "neighbour").distinct(), "node", "neighbour"
    )
    edges = _in_turns(
        pairs.table,
        pairs.keys,
        2 * pairs.row_count * mean_bytes / bytes_per_pass,
        partial(_verify_pairs, texts=texts, similarity=similarity),
    )
    components = _label_components(edges)

    pending_buckets = (
        candidates.filter("has_more")
        .select("bucket")
        .union(sliced_members.select("bucket"))
    )
    pending_buckets = materialise_lookup(pending_buckets.distinct(), "bucket")
    if not pending_buckets.row_count:
        return components
    item_buckets = items.select("id", buckets.alias("buckets"))
    row_sizes = texts.select("id", row_bytes.alias("bytes"))
    row_sizes = row_sizes.join(
        item_buckets.selectExpr("id", "8 * size(buckets) AS more"), "id"
    )
    labelled = row_sizes.selectExpr("id", "bytes + more AS bytes").join(
        components, "id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    assignments, shuffle_bytes = _build_comparison_tiles(
        pending_buckets.matching(members).join(labelled, "id"), tile_size
    )
    group_key = F.xxhash64(*_TILE_KEY)
    if similarity.pooled > 1:
        parallelism = items.sparkSession.sparkContext.defaultParallelism
        group_key = F.pmod(
            group_key,
            F.lit(
                max(shuffle_bytes // (similarity.pooled * _BYTES_AT_ONCE), parallelism)
            ),
        )

    def verify_tiles(tile_rows: DataFrame) -> DataFrame:
        grouped = (
            tile_rows.join(texts, "id")
            .join(item_buckets, "id")
            .repartition("lot")
            .groupBy("lot")
        )
        return grouped.applyInArrow(
            lambda tiles: _merge_components(tiles, similarity),
            "node long, neighbour long",
        )

    merge_edges = _in_turns(
        assignments.withColumn("lot", group_key),
        ["lot"],
        shuffle_bytes / bytes_per_pass,
        verify_tiles,
    )
    return _label_components(merge_edges.union(components))


def _in_turns(
    rows: DataFrame,
    keys: Iterable[str],
    estimated_passes: float,
    work: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``work`` to ``rows`` in sequential passes, hash-partitioned by ``keys``."""
    num_passes = math.ceil(estimated_passes)
    if num_passes <= 1:
        return work(rows)
    pass_id = F.pmod(F.xxhash64(F.lit(num_passes), *keys), F.lit(num_passes))
    return reduce(
        DataFrame.union,
        (materialise(work(rows.filter(pass_id == i))) for i in range(num_passes)),
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).selectExpr("node AS id", "component")


def _salted_slice_id(count: str, *salt: str) -> Column:
    """Hash ``id`` to one of ``count`` slices. Items tend to stay co-located across buckets."""
    return F.floor(
        F.pmod(F.xxhash64("id", *salt), F.lit(1 << 30)) / (1 << 30) * F.col(count)
    )


def _assign_slices(members: DataFrame) -> DataFrame:
    """Group members by slice. Large buckets are sliced with two salts so that slices overlap."""
    salts = F.sequence(F.lit(0), (F.col("slices") > 1).cast("int"))
    return (
        members.withColumn("row", F.explode(salts))
        .withColumn("column", _salted_slice_id("slices", "row"))
        .repartition(*_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .agg(
            F.expr("collect_list(struct(id, size, sketch, id AS component)) AS members")
        )
    )


def _generate_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield each member's nearest candidates within its slice, and whether more remain."""
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        ids = members["id"].to_numpy()
        slice_sizes = list_lengths(batch["members"])
        slice_idx = parent_indices(slice_sizes)
        offsets = lengths_to_offsets(slice_sizes)
        sub_batch_ids = np.cumsum(slice_sizes[slice_idx]) // _SKETCHES_AT_ONCE
        id_hashes = mix64(ids.view(np.uint64))

        for member_idx in np.split(
            np.arange(len(ids)), np.flatnonzero(np.diff(sub_batch_ids)) + 1
        ):
            pair_counts = slice_sizes[slice_idx[member_idx]]
            left, right, distances = similarity.plausible(
                members,
                np.repeat(member_idx, pair_counts),
                concat_ranges(offsets[slice_idx[member_idx]], pair_counts),
            )
            # Break ties by pair hash, which is consistent across buckets and favours no item.
            ranks = (
                mix64(id_hashes[left] + ids[right].view(np.uint64)) >> 16
                | distances.astype(np.uint64) << 48
            )
            candidate_counts = np.diff(
                np.flatnonzero(run_start_mask(left)), append=len(left)
            )
            selected = _top_k_per_run(ranks, candidate_counts)
            node, neighbour = np.sort(
                [ids[left[selected]], ids[right[selected]]], axis=0
            )
            yield pa.record_batch(
                {
                    "bucket": batch["bucket"].take(slice_idx[left[selected]]),
                    "node": node,
                    "neighbour": neighbour,
                    "has_more": np.repeat(
                        candidate_counts > _CANDIDATES_PER_MEMBER, candidate_counts
                    )[selected],
                }
            )


def _top_k_per_run(ranks: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Return the indices of the ``_CANDIDATES_PER_MEMBER`` lowest ranks in each consecutive run."""
    ranks, sentinel, run_starts = (
        ranks.copy(),
        np.iinfo(ranks.dtype).max,
        lengths_to_offsets(run_lengths)[:-1],
    )
    for _ in range(_CANDIDATES_PER_MEMBER):
        ranks[
            ranks == np.repeat(np.minimum.reduceat(ranks, run_starts), run_lengths)
        ] = sentinel
    return np.flatnonzero(ranks == sentinel)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityCriteria
) -> DataFrame:
    id_cols = pairs.columns
    text_cols = [f"{id_col}_text" for id_col in pairs.columns]
    batch_limits = (
        similarity.pooled * _BYTES_AT_ONCE,
        similarity.pooled * _CHECKS_AT_ONCE,
    )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, text_cols, *batch_limits):
            verifier = similarity.prepare(
                [text for text_col in text_cols for text in batch[text_col].to_pylist()]
            )
            yield batch.select(id_cols).filter(
                verifier(*np.arange(2 * len(batch)).reshape(2, -1))
            )

    for id_col, text_col in zip(id_cols, text_cols):
        pairs = pairs.join(texts.toDF(id_col, text_col), id_col)
    # Repartition to avoid skew, since an original is paired with each of its duplicates.
    return pairs.repartition(*id_cols).mapInArrow(
        verify_batches, "node long, neighbour long"
    )


def _build_comparison_tiles(
    members: DataFrame, tile_size: int
) -> tuple[DataFrame, int]:
    """Tile each bucket: rows cover members outside its largest component, columns cover all.

    Returns the member-to-tile assignments and the sum of their ``bytes``.
    """
    slot_count = F.sum(
        F.expr(f"1 + (bytes - {_ROW_OVERHEAD_BYTES}) DIV {_BYTES_PER_TILE_SLOT}")
    )
    bucket_grids = materialise_lookup(
        members.groupBy("bucket", "component")
        .agg(slot_count.alias("places"), F.sum("bytes").alias("bytes"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("places", "component")).component.alias("largest"),
            F.ceil((F.sum("places") - F.max("places")) / tile_size).alias("rows"),
            F.ceil(F.sum("places") / tile_size).alias("columns"),
            F.sum("bytes").alias("all_bytes"),
            (F.sum("bytes") - F.max_by("bytes", "places")).alias("outside_bytes"),
        )
        .filter("rows > 0"),
        "bucket",
    )
    (total_bytes,) = bucket_grids.table.selectExpr(
        "sum(all_bytes * rows + outside_bytes * columns)"
    ).first()

    def replicate_along_axis(
        count: str,
        get_coords: Callable[[Column], tuple[Column, Column]],
        is_probe: bool,
    ) -> Column:
        def build_assignment(index: Column) -> Column:
            fields = zip(
                (*get_coords(index), F.lit(is_probe)), ("row", "column", "asks")
            )
            return F.struct(*(value.alias(name) for value, name in fields))

        return F.transform(F.sequence(F.lit(0), F.col(count) - 1), build_assignment)

    build_side = replicate_along_axis(
        "rows", lambda row: (row, _salted_slice_id("columns")), is_probe=False
    )
    probe_side = replicate_along_axis(
        "columns", lambda column: (_salted_slice_id("rows"), column), is_probe=True
    )
    assignments = F.when(F.expr("component = largest"), build_side).otherwise(
        F.concat(build_side, probe_side)
    )
    return (
        bucket_grids.attach(members).select(*members.columns, F.inline(assignments)),
        total_bytes or 0,
    )


def _find_unverified_pairs(
    members: pa.RecordBatch, similarity: SimilarityCriteria
) -> np.ndarray:
    """Return the pairs these tiles must verify as a (2, n) array of row indices, nearest first."""
    is_probe = members["asks"].to_numpy(zero_copy_only=False)
    tile_idx = np.unique(
        np.column_stack(members.select(_TILE_KEY).columns), axis=0, return_inverse=True
    )[1]
    probe_idx = np.flatnonzero(is_probe)
    sort_order = np.lexsort((is_probe, tile_idx))
    pair_counts = np.bincount(tile_idx[~is_probe], minlength=len(tile_idx))[
        tile_idx[probe_idx]
    ]
    build_idx = sort_order[
        concat_ranges(
            lengths_to_offsets(np.bincount(tile_idx))[tile_idx[probe_idx]], pair_counts
        )
    ]
    *pairs, distances = similarity.plausible(
        members, np.repeat(probe_idx, pair_counts), build_idx
    )

    item_keys = np.column_stack(
        [members["id"], members["text"].dictionary_encode().indices]
    )
    _, item_rows, item_idx = np.unique(
        item_keys, axis=0, return_index=True, return_inverse=True
    )
    pair_buckets = members["bucket"].to_numpy()[pairs[0]]
    pairs = np.sort(item_idx[np.array(pairs)], axis=0)
    pair_keys = pairs[0] * len(item_rows) + pairs[1]
    _, unique_idx, pair_idx = np.unique(
        pair_keys, return_index=True, return_inverse=True
    )
    min_buckets = _lowest_shared_bucket(
        members["buckets"].take(item_rows), pairs[:, unique_idx]
    )
    unique_idx = unique_idx[np.unique(pair_idx[pair_buckets == min_buckets[pair_idx]])]
    return item_rows[pairs[:, unique_idx[np.argsort(distances[unique_idx])]]]


def _lowest_shared_bucket(buckets: pa.Array, pairs: np.ndarray) -> np.ndarray:
    """Return the lowest shared bucket for each pair of indices into ``buckets``. One must exist."""
    counts = list_lengths(buckets)
    result_codes = np.zeros(pairs.shape[1], np.int64)
    bucket_ids, bucket_codes = np.unique(
        buckets.flatten().to_numpy(), return_inverse=True
    )
    sorted_keys = np.sort(parent_indices(counts) * len(bucket_ids) + bucket_codes)
    shorter, longer = np.where(counts[pairs[0]] <= counts[pairs[1]], pairs, pairs[::-1])
    pending = np.arange(len(result_codes))
    positions = lengths_to_offsets(counts)[shorter]
    while len(pending):
        result_codes[pending] = sorted_keys[positions] % len(bucket_ids)
        probe_keys = longer[pending] * len(bucket_ids) + result_codes[pending]
        is_missing = (
            sorted_keys.take(np.searchsorted(sorted_keys, probe_keys), mode="clip")
            != probe_keys
        )
        pending = pending[is_missing]
        positions = positions[is_missing] + 1
    return bucket_ids[result_codes]


def _merge_components(tiles: pa.Table, similarity: SimilarityCriteria) -> pa.Table:
    """Verify the pairs in ``tiles`` and return one edge per component merged into another."""
    (members,) = tiles.combine_chunks().to_batches()
    member_idx, pairs = np.unique(
        _find_unverified_pairs(members, similarity), return_inverse=True
    )
    component_ids, labels = np.unique(
        members["component"].to_numpy()[member_idx], return_inverse=True
    )
    pairs = pairs.reshape(2, -1)
    roots = np.arange(len(component_ids))
    texts = members["text"].take(member_idx).to_pylist()
    pairs = pairs[:, ~similarity.ruled_out(texts, labels, pairs)]

    verifier = pairs.size and similarity.prepare(texts)
    while pairs.size:
        pair_batch, pairs = np.split(
            pairs, [similarity.pooled * _CHECKS_AT_ONCE], axis=1
        )
        if (edges := pair_batch[:, verifier(*pair_batch)]).size:
            roots = min_component_labels(*roots[labels[edges]], len(component_ids))[
                roots
            ]
            pairs = pairs[:, np.not_equal(*roots[labels[pairs]])]
    return pa.table({"node": component_ids, "neighbour": component_ids[roots]}).filter(
        component_ids != component_ids[roots]
    )
