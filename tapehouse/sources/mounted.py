"""Append many small Parquet files to a table on a mounted file system.

Without its native library, Hadoop spawns a process for every file and directory it creates there,
which takes far longer than writing a series' rows. Tasks write these files with Arrow instead.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tapehouse.sources.folder import Folder, ScopedFolder
from tapehouse.sources.layouts import ESCAPES, NULL_LABEL

_BATCHES_PER_ROW_GROUP = 16
_PARQUET_WRITER_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "store_schema": False,
    "data_page_size": 128 * 1024,
    "write_page_index": True,
    "write_page_checksum": True,
}


def append_files(
    df: DataFrame, table_dir: Folder, partition_cols: Sequence[str]
) -> None:
    """Append ``df`` to the table, partitioned by ``partition_cols``.

    Each task's rows must already be sorted by ``partition_cols``. No file becomes visible until
    all are written, and task retries do not create duplicates.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    staging_dir = ScopedFolder(table_dir, prefix="_")
    try:
        files_df = _write_staging_files(df, staging_dir.mounted_path, partition_cols)
        # The shuffle is a barrier: it waits for all write tasks and keeps one attempt of each.
        _commit_files(
            files_df.repartition(parallelism, "target"),
            staging_dir.mounted_path,
            table_dir.mounted_path,
        )
    finally:
        staging_dir.remove()


def _write_staging_files(
    df: DataFrame, staging_path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Stage ``df`` and return each file's staging path (``draft``) and final path (``target``).

    The final path is the same across task attempts.
    """
    write_id = secrets.token_hex(8)
    key_col = F.concat_ws(
        "\0",
        *(F.nvl(F.col(c).cast("string"), F.lit(NULL_LABEL)) for c in partition_cols),
    )
    df = df.withColumn("_labels", key_col).drop(*partition_cols)
    # Make every field nullable, as Spark's writer does, since a null struct has null fields.
    schema = to_arrow_schema(df.drop("_labels").schema.toNullable())
    # Arrow omits NaN from min/max statistics, so filter pushdown on a measure would skip NaN rows.
    stats_cols = [name for name, type_ in df.dtypes if type_ not in ("float", "double")]

    def split_by_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            key_runs = pc.run_end_encode(batch["_labels"])
            data_batch = batch.drop_columns("_labels").cast(schema)
            run_bounds = pairwise([0, *key_runs.run_ends.to_pylist()])
            for partition_key, (start, end) in zip(
                key_runs.values.to_pylist(), run_bounds
            ):
                yield partition_key, data_batch[start:end]

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, files = secrets.token_hex(8), []
        file_name = f"part-{TaskContext.get().partitionId():05}-{write_id}.parquet"
        Path(staging_path, attempt_id).mkdir()
        for partition_key, slices in groupby(
            split_by_partition(batches), itemgetter(0)
        ):
            staged_file = f"{attempt_id}/{len(files)}"
            with (
                pa.OSFile(f"{staging_path}/{staged_file}", "wb") as sink,
                pq.ParquetWriter(
                    sink, schema, write_statistics=stats_cols, **_PARQUET_WRITER_OPTIONS
                ) as writer,
            ):
                for row_group in batched(
                    map(itemgetter(1), slices), _BATCHES_PER_ROW_GROUP
                ):
                    writer.write_table(pa.Table.from_batches(row_group))
            partition_dirs = map(
                "=".join,
                zip(partition_cols, partition_key.translate(ESCAPES).split("\0")),
            )
            files.append(
                {"draft": staged_file, "target": "/".join([*partition_dirs, file_name])}
            )
        if files:
            yield pa.RecordBatch.from_pylist(files)

    return df.mapInArrow(write_batches, "draft string, target string")


def _commit_files(files_df: DataFrame, staging_path: str, table_path: str) -> None:
    def commit_file(file: Row) -> None:
        target = Path(table_path, file.target)
        target.parent.mkdir(parents=True, exist_ok=True)
        try:
            Path(staging_path, file.draft).replace(target)
        except FileNotFoundError:
            if not target.exists():
                raise

    files_df.foreach(commit_file)
