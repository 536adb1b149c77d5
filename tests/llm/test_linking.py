from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tapehouse.llm import linking
from tapehouse.llm.linking import SimilarityCriteria, cluster_by_similarity


def compute_components(spark, count: int, verify, tile_size: int) -> list[list[int]]:
    """Return the connected components of IDs below ``count``, all with the same bucket and sketch."""
    items_df = spark.range(count, numPartitions=2)
    items_df = items_df.withColumns({"size": F.lit(1), "sketch": F.lit(bytes(8))})
    clusters_df = cluster_by_similarity(
        items_df,
        F.array(F.lit(7).cast("long")),
        SimilarityCriteria(
            0, 1.0, lambda texts: lambda *pairs: verify(*np.array(texts, int)[[*pairs]])
        ),
        lambda df: df.selectExpr("id", "string(id) AS text"),
        tile_size,
    )
    components_df = clusters_df.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    return sorted(row.ids for row in components_df.collect())


def test_finds_sparse_edges_when_sketches_are_identical(spark):
    def sums_to_hundred(left, right):
        return left + right == 100

    assert compute_components(spark, 100, sums_to_hundred, 40) == [
        [low, 100 - low] for low in range(1, 50)
    ]


def test_connects_dense_bucket_without_verifying_all_pairs(spark):
    verified_pairs = spark.sparkContext.accumulator(0)

    def match_all(left, right):
        verified_pairs.add(len(left))
        return np.ones(len(left), bool)

    assert compute_components(spark, 1500, match_all, 256) == [list(range(1500))]
    assert verified_pairs.value < 10 * 1500


def test_replicates_texts_in_batches_without_losing_edges(spark, monkeypatch):
    original_in_turns = linking._in_turns
    batch_sizes_per_call = []

    def spy_in_turns(df, keys, num_batches, process_batch):
        def count_and_process(batch_df):
            batch_sizes_per_call[-1].append(batch_df.count())
            return process_batch(batch_df)

        batch_sizes_per_call.append([])
        return original_in_turns(df, keys, num_batches, count_and_process)

    monkeypatch.setattr(linking, "_MIN_TURN_BYTES", 1)
    monkeypatch.setattr(linking, "_in_turns", spy_in_turns)
    components = compute_components(
        spark, 40, lambda left, right: left + right == 40, 20
    )
    assert components == [[low, 40 - low] for low in range(1, 20)]
    assert len(batch_sizes_per_call) == 2 and all(
        max(sizes) < sum(sizes) for sizes in batch_sizes_per_call
    )


def test_pair_is_not_reverified_in_every_shared_bucket(spark):
    verified_pairs = spark.sparkContext.accumulator(0)

    def make_verifier(texts):
        def sums_to_forty(left, right):
            verified_pairs.add(len(left))
            return np.array(texts, int)[[left, right]].sum(axis=0) == 40

        return sums_to_forty

    clusters_df = cluster_by_similarity(
        spark.range(40).withColumns({"size": F.lit(1), "sketch": F.lit(bytes(8))}),
        F.expr("filter(sequence(-6L, 6L), bucket -> pmod(bucket + id, 3) > 0)"),
        SimilarityCriteria(0, 1.0, make_verifier),
        lambda df: df.selectExpr("id", "string(id) AS text"),
        256,
    )
    components_df = clusters_df.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    assert sorted(row.ids for row in components_df.collect()) == [
        [low, 40 - low] for low in range(1, 20)
    ]
    assert verified_pairs.value < 1.5 * (40 * 39 // 2)
