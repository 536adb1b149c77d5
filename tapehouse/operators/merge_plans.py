"""Plan small-file compaction.

Both planners take one row per segment with its ``stored_rows`` and ``files``. They return the
segments to rewrite, each with its destination segment in ``target``. The target is null when all
of a partition's segments are merged into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plan_target_size_merges(
    segments: DataFrame, partition_keys: Sequence[str], target_rows: int
) -> DataFrame:
    """Plan merges of each partition's undersized files into files of about ``target_rows`` rows.

    Files are undersized below half the target. A group is merged once it has more than twice as
    many files as it needs.
    """
    segments = _with_segment_count(segments, partition_keys)
    cumulative_rows = F.sum("stored_rows").over(
        Window.partitionBy(*partition_keys).orderBy("segment")
    )
    undersized = segments.filter(
        2 * F.col("stored_rows") < F.col("files") * target_rows
    )
    groups = _assign_merge_targets(
        undersized, partition_keys, F.floor(cumulative_rows / target_rows)
    )
    return groups.filter(F.col("all_files") > 1 + 2 * F.col("all_rows") / target_rows)


def plan_adjacent_merges(
    segments: DataFrame, partition_keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Plan a merge for each run of two or more consecutively written files below ``min_rows``."""
    is_large = F.col("stored_rows") >= F.col("files") * min_rows
    run_id = F.count_if(is_large).over(
        Window.partitionBy(*partition_keys).orderBy("segment")
    )
    undersized = (
        _with_segment_count(segments, partition_keys)
        .withColumn("run", run_id)
        .filter(~is_large)
    )
    return _assign_merge_targets(undersized, partition_keys, F.col("run")).filter(
        "all_files > 1"
    )


def _with_segment_count(
    segments: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    return segments.withColumn(
        "segments", F.count("*").over(Window.partitionBy(*partition_keys))
    )


def _assign_merge_targets(
    segments: DataFrame, partition_keys: Sequence[str], group_id: Column
) -> DataFrame:
    group_window = Window.partitionBy(*partition_keys, "group")
    is_partial_merge = F.count("*").over(group_window) < F.col("segments")
    return segments.withColumn("group", group_id).select(
        *partition_keys,
        "segment",
        F.when(is_partial_merge, F.min("segment").over(group_window)).alias("target"),
        F.sum("files").over(group_window).alias("all_files"),
        F.sum("stored_rows").over(group_window).alias("all_rows"),
    )
