"""Detect series that hold the same instrument's history under different symbols.

After a rename, history is often downloaded again under the new symbol, so two series contain
identical bars. Series are linked through these shared bars. Because very many series may share the
same bars, pairwise links are never fully materialized:

* Series with exactly the same set of shared bars (``twins``) are collapsed into one graph node.
* Nodes are numbered and split into blocks. Two blocks are compared only if they share a bar. Each
  comparison emits only per-node link counts and a reduced edge set that preserves connectivity.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.measures import all_finite, all_positive
from tapehouse.operators.bar_studies import filter_daily_bars
from tapehouse.operators.components import connected_components, min_component_labels
from tapehouse.operators.keyed import LookupTable
from tapehouse.operators.ordering import add_global_row_number
from tapehouse.runtime import materialize
from tapehouse.schema import BAR_PRICES, INSTRUMENT_KEY, build_schema

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BAR_MATCH_KEY = ["exchange", "datetime", "volume", *BAR_PRICES]
_SIGNATURE_KEY = ["exchange", "signature"]


def group_renamed_series(
    bars: DataFrame, min_days: int = 3, block_size: int = 128
) -> DataFrame:
    """Group daily series that are linked directly or transitively.

    Two series on the same exchange are linked if they have bars with identical prices and positive
    volume on at least ``min_days`` days. Returns every daily series with its group's smallest
    symbol, the group's size, and its own number of direct links.
    """
    traded_bars = (
        filter_daily_bars(bars)
        .filter(all_positive("volume") & all_finite(*BAR_PRICES))
        .select("symbol", *_BAR_MATCH_KEY)
    )
    symbol_counts = traded_bars.groupBy(*_BAR_MATCH_KEY).agg(
        F.countDistinct("symbol").alias("holders")
    )
    shared_bars = materialize(
        LookupTable(symbol_counts.filter("holders > 1"), _BAR_MATCH_KEY)
        .matching(traded_bars)
        .distinct()
    )

    signatures = materialize(
        _compute_signatures(shared_bars).filter(F.col("days") >= min_days)
    )
    signature_groups = signatures.groupBy(*_SIGNATURE_KEY).agg(
        F.min("symbol").alias("symbol"),
        F.count("*").alias("twins"),
        F.min("kin").alias("kin"),
    )
    nodes = LookupTable(
        add_global_row_number(signature_groups, ("exchange", "kin", "symbol"), "node"),
        INSTRUMENT_KEY,
    )
    edges = materialize(_build_edges(nodes.attach(shared_bars), min_days, block_size))

    link_counts = edges.groupBy("node").agg((F.sum("linked") - 1).alias("link_count"))
    components = connected_components(edges.select("node", "neighbour"))
    labelled_nodes = nodes.table.join(components, "node").join(link_counts, "node")
    groups = labelled_nodes.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), F.sum("twins").alias("group_size")
    )
    assignments = LookupTable(groups, ["component"]).attach(labelled_nodes)
    assignments = LookupTable(
        assignments.select(*_SIGNATURE_KEY, "group_symbol", "group_size", "link_count"),
        _SIGNATURE_KEY,
    )
    return (
        filter_daily_bars(bars)
        .select(*INSTRUMENT_KEY)
        .distinct()
        .join(assignments.attach(signatures), list(INSTRUMENT_KEY), "left")
        .selectExpr(
            *INSTRUMENT_KEY,
            "nvl(group_symbol, symbol) AS group_symbol",
            "nvl(group_size, 1) AS group_size",
            "nvl(link_count, 0) AS link_count",
        )
    )


def _compute_signatures(shared_bars: DataFrame) -> DataFrame:
    """Compute a 128-bit digest and a distinct day count for each series' shared bars.

    ``kin`` is the MinHash of these bars. Related series tend to have the same value, so numbering
    nodes in that order places them in the same block.
    """
    hashes = [F.xxhash64(F.lit(seed), *_BAR_MATCH_KEY) for seed in (1, 2)]
    return shared_bars.groupBy(*INSTRUMENT_KEY).agg(
        F.array(*map(F.bit_xor, hashes)).alias("signature"),
        F.min(hashes[0]).alias("kin"),
        F.countDistinct("datetime").alias("days"),
    )


def _build_edges(shared_bars: DataFrame, min_days: int, block_size: int) -> DataFrame:
    """Build ``node`` to ``neighbour`` edges, each with a partial count of ``linked`` series.

    The counts include a self-link, so a node's total is one more than the link count of each
    series it represents.
    """
    block_bars = shared_bars.groupBy(
        *_BAR_MATCH_KEY, F.expr(f"node DIV {block_size} AS block")
    ).agg(F.collect_list(F.array(F.col("node") % block_size, "twins")).alias("holders"))
    other_block_bars = block_bars.withColumnsRenamed(
        {"block": "other_block", "holders": "other_holders"}
    )
    return (
        block_bars.join(other_block_bars, _BAR_MATCH_KEY)
        .filter("block <= other_block")
        .select("block", "other_block", "datetime", "holders", "other_holders")
        .groupBy("block", "other_block")
        .applyInArrow(
            lambda matches: _build_block_pair_edges(matches, min_days, block_size),
            build_schema(node="bigint", linked="bigint", neighbour="bigint"),
        )
    )


def _build_block_pair_edges(matches: pa.Table, min_days: int, size: int) -> pa.Table:
    """Compute the edges and link counts between two blocks from their shared bars.

    The product of the two incidence matrices counts the shared bars of each node pair. This equals
    the number of shared days, except on the rare days when a node has multiple bars.
    """
    day_idx = np.unique(matches["datetime"].to_numpy(), return_inverse=True)[1]
    incidence = np.zeros((2, len(day_idx), size), np.float32)
    node_weights = np.zeros((2, size), np.int64)
    for side, name in enumerate(("holders", "other_holders")):
        nodes_per_bar = matches[name].combine_chunks()
        node_idx, series_counts = (
            nodes_per_bar.flatten().flatten().to_numpy().reshape(-1, 2).T
        )
        bar_idx = np.repeat(np.arange(len(day_idx)), nodes_per_bar.value_lengths())
        incidence[side, bar_idx, node_idx], node_weights[side, node_idx] = (
            1,
            series_counts,
        )

    shared_days = incidence[0].T @ incidence[1]
    for multi_bar_day in np.unique(
        np.flatnonzero(np.bincount(day_idx[bar_idx] * size + node_idx) > 1) // size
    ):
        left_incidence, right_incidence = incidence[:, day_idx == multi_bar_day]
        shared_days -= np.maximum(left_incidence.T @ right_incidence - 1, 0)

    adjacency = shared_days >= min_days
    blocks = np.array([matches[name][0].as_py() for name in ("block", "other_block")])
    nodes = np.add.outer(blocks * size, np.arange(size)).ravel()
    left, right = np.nonzero(adjacency)
    neighbours = nodes[min_component_labels(left, size + right, 2 * size)]
    # When a block is paired with itself, one side already counts each link at both endpoints.
    link_counts = np.append(
        adjacency @ node_weights[1],
        node_weights[0] @ adjacency * (blocks[0] != blocks[1]),
    )
    return pa.table(
        {"node": nodes, "linked": link_counts, "neighbour": neighbours}
    ).filter(link_counts > 0)
