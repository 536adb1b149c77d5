"""Write rows as a globally ordered, numbered sequence for a single reader to consume in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.ordering import SLICE_COLUMN, as_single_group
from tapehouse.sources.folder import Folder


def write_sequence(
    df: DataFrame, sort_columns: Sequence[str], output_path: str
) -> DataFrame:
    """Add a 1-based ``seq_no``, write the rows to a new directory, and read them back.

    Each slice is written by the task that numbered it, as one sorted file in its own partition
    directory. The directory names sort in sequence order.
    """
    grouped_df, sliced_order = as_single_group(df, sort_columns)
    numbered_df = sliced_order.assign(sliced_order.number(grouped_df, "seq_no")).select(
        "seq_no",
        *df.columns,
        F.lpad(F.col(SLICE_COLUMN).cast("string"), 8, "0").alias("part"),
    )
    numbered_df.sortWithinPartitions("part", "seq_no").write.partitionBy(
        "part"
    ).parquet(output_path)
    return (
        Folder(df.sparkSession, output_path)
        .read_parquet(numbered_df.schema)
        .drop("part")
    )
