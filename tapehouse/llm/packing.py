"""Pack documents into training sequences using best-fit bin packing on a length histogram.

Chunks of equal length are interchangeable, so best-fit decreasing needs only their counts. The plan
is a list of slots per length, whose size depends on the sequence length rather than the corpus.
Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
)
from tapehouse.llm.encoding import CachingEncoder
from tapehouse.llm.frames import materialise, cache_per_worker, select_texts


class SlotRange(NamedTuple):
    """Slots for the chunks of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` chunks, starting at
    ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter than ``capacity``. Returns ``doc_id``, ``piece``
    (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text produces only ``eos_id``. Rows with a null or
    duplicate ``doc_id`` are processed like any other.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, CachingEncoder, tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=6 << 20, max_rows=10_000):
            token_ids, offsets = get_encoder().encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            row_idx = parent_indices(chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            ends = (
                token_counts[row_idx]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(token_ids, offsets[1:], eos_id),
                        lengths_to_offsets(lengths),
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).mapInArrow(tokenize_batches, schema)


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, lanes: int = 1024
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Input columns with those two names are replaced; all others are preserved. Duplicate rows each
    get their own slot, and ties are broken by row hash. Rows with a null length are dropped, and a
    length outside 1 to ``capacity`` raises ``ValueError``. To avoid skew, chunks of each length are
    salted into ``lanes`` groups for ranking, which spreads a very common length over many tasks.
    """
    chunks = chunks.drop("sequence_id", "offset").filter(F.col("length").isNotNull())
    salted = materialise(
        chunks.select(
            F.col("length").cast("long"),
            F.xxhash64("*").alias("draw"),
            F.struct("*").alias("row"),
        )
    ).withColumn("lane", F.pmod("draw", F.lit(lanes)))
    group_counts = materialise(salted.groupBy("length", "lane").count())

    histogram = dict(group_counts.groupBy("length").sum("count").take(capacity + 1))
    slots = pa.Table.from_pylist(
        [slot_range._asdict() for slot_range in plan_slots(histogram, capacity)],
        pa.schema([(name, pa.int64()) for name in SlotRange._fields]),
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    rank_in_group = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )
    return (
        salted.join(
            group_counts.withColumn("before", cumulative_count - F.col("count")),
            ["length", "lane"],
        )
        .withColumn("rank", F.col("before") + rank_in_group)
        .join(F.broadcast(chunks.sparkSession.createDataFrame(slots)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row of ``ids``, ``doc_ids`` and ``lengths`` per sequence."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a histogram of chunk lengths.

    Sequences with the same layout are handled as one block. Each length adds at most three blocks,
    and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths, which bounds the plan.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan: list[SlotRange] = []
    # Blocks are (free space, first sequence, sequence count). Start with an empty sequence per chunk.
    blocks = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, num_available = blocks.pop(
                bisect_left(blocks, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            num_used = min(num_available, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            insort(
                blocks, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_available:
                insort(
                    blocks,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )
    return plan
