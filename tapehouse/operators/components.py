"""Connected components of a graph stored as an edge DataFrame."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.keyed import LookupTable
from tapehouse.operators.ordering import SLICE_ROWS_KEY
from tapehouse.runtime import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` (bigints ``node`` and ``neighbour``) with its ``component``.

    Each iteration contracts every node into its lowest-priority neighbour and drops the resulting
    self-loops. Priorities are re-randomized per iteration, so even a long chain shrinks by a
    constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Once the remaining edges fit in a single task, that task finishes the labelling in memory.
    """
    max_task_edges = int(
        edges.sparkSession.conf.get(SLICE_ROWS_KEY, str(_MAX_EDGES_PER_TASK))
    )
    contractions: list[LookupTable] = []
    edges = materialize(edges.select("node", "neighbour"))
    while edges.count() > max_task_edges:
        # Prioritize by node ID first, so stars centred on their lowest node collapse in one step.
        priority = (
            F.xxhash64(F.lit(len(contractions)), "choice")
            if contractions
            else F.col("choice")
        )
        endpoints = F.explode(F.array("node", "neighbour"))
        candidates = edges.select("*", endpoints.alias("end")).select(
            "end", endpoints.alias("choice")
        )
        assignments = candidates.groupBy(F.col("end").alias("node")).agg(
            F.min_by("choice", priority).alias("component")
        )
        contractions.append(LookupTable(assignments, ["node"]))
        for _ in range(2):
            relabelled = contractions[-1].attach(edges)
            edges = relabelled.selectExpr("neighbour AS node", "component AS neighbour")
        edges = materialize(edges.filter("node != neighbour").distinct())

    labels = edges.coalesce(1).mapInArrow(_label_in_memory, "node long, component long")
    for contraction in reversed(contractions):
        node_mapping = contraction.table.selectExpr(
            "node AS original", "component AS node"
        )
        resolved = LookupTable(labels, ["node"]).attach(node_mapping, "left")
        labels = resolved.selectExpr(
            "original AS node", "nvl(component, node) AS component"
        )
    return materialize(labels)


def min_component_labels(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label nodes 0 to ``size - 1`` with the minimum node ID in their connected component."""
    labels = np.arange(size)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        roots = np.sort([labels[src], labels[dst]], axis=0)
        np.minimum.at(labels, roots[1], roots[0])
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["neighbour"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = min_component_labels(*node_indices.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
