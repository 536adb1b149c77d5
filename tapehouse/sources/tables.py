"""Plain Parquet tables with a declared schema: unpartitioned, or partitioned and sorted by time."""

from __future__ import annotations

import math
import secrets
import time
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, starmap

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tapehouse.functions.measures import any_of
from tapehouse.functions.times import MINUTE, period_number
from tapehouse.operators.ordering import MIN_SLICE_ROWS, SLICE_COLUMN, SlicedOrder
from tapehouse.sources.folder import Folder, ScopedFiles
from tapehouse.sources.layouts import (
    DIGEST_PATTERN,
    SEGMENT,
    PartitionLayout,
    folder_name,
)
from tapehouse.sources.mounted import append_files
from tapehouse.sources.scopes import ScanScope, prune_partitions

# Spark cannot skip row groups on a timestamp_ntz column, so each row also stores its minute number.
# Externally written files lack this column and are read without data skipping.
MINUTE_NO = "minute_no"

# Each task sorts everything it writes. The row target is approximate, as tasks write whole files.
_ROWS_PER_SORTING_TASK = 250_000
_MAX_FILE_ROWS = 500_000
_FILES_PER_SMALL_TABLE = 16
# Writes up to this size produce too few files to justify a second job and Python workers.
_SMALL_ROW_COUNT = 1_000
_BYTES_PER_WRITING_TASK = 128 * 1024 * 1024
# For up to this many directories, check that each one exists instead of listing the parent.
_SMALL_FOLDER_COUNT = 4
# A segment ID is the write time in milliseconds, followed by this many bits for the slice index.
_SLICE_BITS = 20
# Routes output files to segment 0 when a write is not partitioned by the segment column.
_FIRST_SEGMENT_OPTIONS = {"mapreduce.output.basename": f"{SEGMENT}=0/part"}

# Measures are usually too high-cardinality for dictionary encoding. Plain encoding with zstd is
# smaller, and faster to both read and write.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
_VERIFY_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}
_SPELLING = "spelling"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 256 * 1024


def rows_per_file(total_rows: int) -> int:
    """Return the target rows per file. Small tables get smaller files to preserve parallelism."""
    return min(
        max(total_rows // _FILES_PER_SMALL_TABLE, MIN_SLICE_ROWS), _MAX_FILE_ROWS
    )


def repartition_for_write(df: DataFrame, order: SlicedOrder) -> DataFrame:
    """Repartition to write one file per group, or per ``SLICE_COLUMN`` value of a large group.

    A group's slices go to consecutive tasks, so its files never overlap in time.
    """
    num_tasks = max(
        _num_sort_tasks(df.sparkSession, order.row_count), order.most_cuts + 1
    )
    if num_tasks == 1:
        return order.assign(df).coalesce(1)
    partition_id = F.pmod(
        F.hash(*order.keys).cast("bigint") + F.col(SLICE_COLUMN), F.lit(num_tasks)
    )
    return order.assign(df).repartitionById(num_tasks, partition_id.cast("int"))


class UnpartitionedTable:
    """An unpartitioned table that is always overwritten in full."""

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = folder
        self.schema = self.staged_schema = schema

    def read(self) -> DataFrame:
        return self.folder.read_parquet(self.schema)

    def overwrite_from(self, staging_folder: Folder) -> None:
        df = staging_folder.read_parquet(self.schema).coalesce(
            _num_write_tasks(staging_folder)
        )
        df.write.mode("overwrite").parquet(self.folder.path)


class PartitionedTable:
    """A table with one directory per partition, whose files are sorted by ``order``.

    The first column of ``order`` is a non-null wall-clock timestamp. Data is replaced only through
    dynamic partition overwrite, so the unit of replacement is a leaf directory, called a *segment*.
    In a segmented layout each segment holds one file; otherwise the whole partition is segment 0.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        layout: PartitionLayout,
        order: Sequence[str],
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.layout = layout
        self.order = tuple(order)
        self._time = order[0]
        self._texts = [
            n for n in layout.columns if schema[n].dataType.typeName() == "string"
        ]
        segment_fields = [StructField(SEGMENT, LongType())] if layout.segmented else []
        self.staged_schema = StructType([*schema.fields, *segment_fields])
        self._listings: dict[frozenset[str], DataFrame] | None = None
        _configure_small_file_reads(folder.spark)

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache file listings within this block. Writes through this instance clear the cache."""
        is_outermost = self._listings is None
        if is_outermost:
            self._listings = {}
        try:
            yield
        finally:
            if is_outermost:
                self._listings = None

    def read(
        self,
        scope: ScanScope = ScanScope(),
        metadata_fields: Sequence[str] = (),
        helpers: Sequence[str] = (),
    ) -> DataFrame:
        """Read the rows in ``scope``.

        Use ``metadata_fields`` to add ``_metadata`` fields, and ``helpers`` to add ``SEGMENT`` or
        ``MINUTE_NO``.
        """
        df = self._scan(scope.partitions)
        if scope.minutes:
            minute = F.col(MINUTE_NO)
            df = df.filter(
                minute.isNull() | any_of(starmap(minute.between, scope.minutes))
            )
        if not self.layout.segmented and helpers:
            minute = (
                period_number(self._time, MINUTE)
                if self.layout.adopted
                else F.col(MINUTE_NO)
            )
            df = df.withColumns({SEGMENT: F.lit(0).cast("bigint"), MINUTE_NO: minute})
        return self._as_declared(
            df, [*(f"_metadata.{name}" for name in metadata_fields), *helpers]
        )

    def scope_of(
        self, df: DataFrame, range_columns: tuple[str, str] | None = None
    ) -> ScanScope:
        """Build a scope covering the partitions or segments in ``df``. Evaluates ``df`` eagerly."""
        return ScanScope.covering(
            df, [n for n in self.layout.levels if n in df.columns], range_columns
        )

    def files(self) -> DataFrame:
        """Return each file's segment, ``file_name`` and row ``count``, reading only its footer."""
        df = self.read(ScanScope(), ["file_name"], [SEGMENT])
        return df.groupBy(*self.layout.columns, SEGMENT, "file_name").count()

    def segments(self, files_df: DataFrame | None = None) -> DataFrame:
        """Count ``stored_rows`` and ``files`` per segment, from ``files_df`` or the current files."""
        files_df = self.files() if files_df is None else files_df
        return files_df.groupBy(*self.layout.columns, SEGMENT).agg(
            F.sum("count").alias("stored_rows"), F.count("*").alias("files")
        )

    def append(
        self,
        df: DataFrame,
        sizing_df: DataFrame | None = None,
        row_count: int | None = None,
    ) -> None:
        """Append rows to the table.

        If ``df`` is expensive to compute twice, pass a cheaper superset as ``sizing_df`` to size
        the output files.
        """
        order = self._file_order(df if sizing_df is None else sizing_df, row_count)
        output_df = repartition_for_write(
            df.select(*self.schema.names).to(self.schema), order
        )
        output_df = self._with_new_segments(output_df)
        levels = self.layout.levels
        with self._changing_files():
            if (
                order.row_count > _SMALL_ROW_COUNT
                and self.layout.segmented
                and self.folder.mounted_path
            ):
                append_files(self._as_filed(output_df, levels), self.folder, levels)
            else:
                self._writer(output_df).mode("append").parquet(self.folder.path)

    def in_new_segments(self, df: DataFrame) -> DataFrame:
        """Assign new segments to rows that will be staged to replace their partitions."""
        if not self.layout.segmented:
            return df
        segmented_df = self._with_new_segments(self._file_order(df).assign(df))
        return segmented_df.withColumn(
            SEGMENT, F.when(F.col(SLICE_COLUMN) > 0, F.col(SEGMENT))
        )

    def overwrite_from(
        self, staging_folder: Folder, file_rows: int | None = None
    ) -> None:
        """Overwrite only the segments present in the staged data.

        Rows with a null segment overwrite their entire partition in one step, so its existing
        segments do not have to be truncated individually.
        """
        df = staging_folder.read_parquet(self.staged_schema)
        if not self.layout.segmented:
            output_df = repartition_for_write(
                df, self._file_order(df, file_rows=file_rows)
            )
            self._overwrite(self._writer(output_df))
            return
        replaces_partition = F.isnull(SEGMENT)
        columns = self.layout.columns
        partition_rows, segment_rows = df.agg(
            F.count_if(replaces_partition), F.count(SEGMENT)
        ).first()
        num_tasks = partial(_num_sort_tasks, self.folder.spark)
        if partition_rows:
            output_df = df.filter(replaces_partition).repartition(
                num_tasks(partition_rows), *columns
            )
            self._overwrite(
                self._writer(output_df, columns).options(**_FIRST_SEGMENT_OPTIONS)
            )
        if segment_rows:
            output_df = df.filter(~replaces_partition).repartition(
                num_tasks(segment_rows), *self.layout.levels
            )
            self._overwrite(self._writer(output_df))

    def empty(self, segments_df: DataFrame) -> None:
        """Truncate the given segments.

        Spark only replaces directories that it writes to, so each segment is overwritten with a
        uniquely named placeholder file, which is then deleted.
        """
        levels = self.layout.levels
        placeholder_df = self._labelled(segments_df).select(
            *levels, F.lit(None).cast("int").alias("blank")
        )
        if placeholder_df.isEmpty():
            return
        temp_files = ScopedFiles()
        cores = self.folder.spark.sparkContext.defaultParallelism
        self._overwrite(
            placeholder_df.repartition(cores)
            .write.partitionBy(*levels)
            .options(**temp_files.naming)
        )
        for labels in placeholder_df.toLocalIterator():
            folder = self.folder / "/".join(map(folder_name, levels, labels))
            temp_files.remove_from(folder, with_folder=self.layout.segmented)

    def _overwrite(self, writer: DataFrameWriter) -> None:
        with self._changing_files():
            writer.options(partitionOverwriteMode="dynamic").parquet(
                self.folder.path, "overwrite"
            )

    @contextmanager
    def _changing_files(self) -> Iterator[None]:
        try:
            yield
        finally:
            if self._listings is not None:
                self._listings = {}

    def _file_order(
        self, df: DataFrame, row_count: int | None = None, file_rows: int | None = None
    ) -> SlicedOrder:
        keys, order = self.layout.columns, self.order
        return SlicedOrder.of(
            df, keys, order, lambda n: file_rows or rows_per_file(n), row_count
        )

    def _with_new_segments(self, sliced_df: DataFrame) -> DataFrame:
        base_segment_id = time.time_ns() // 1_000_000 << _SLICE_BITS
        return sliced_df.withColumn(SEGMENT, F.col(SLICE_COLUMN) + base_segment_id)

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Encode string partition values as directory labels.

        If any label differs from its value, the original values are preserved in ``_SPELLING``.
        """
        if not self._texts:
            return df
        labels = {name: self.layout.label_column(name) for name in self._texts}
        originals = F.struct(*self._texts)
        is_encoded = (
            F.struct(*(label.alias(name) for name, label in labels.items()))
            != originals
        )
        return df.withColumns(labels | {_SPELLING: F.when(is_encoded, originals)})

    def _writer(self, df: DataFrame, levels: Sequence[str] = ()) -> DataFrameWriter:
        levels = levels or self.layout.levels
        writer = self._as_filed(df, levels).write.partitionBy(*levels)
        return writer.options(**PARQUET_WRITE_OPTIONS, **isolated_append_options())

    def _as_filed(self, df: DataFrame, levels: Sequence[str]) -> DataFrame:
        minute = period_number(self._time, MINUTE).alias(MINUTE_NO)
        encoded_df = self._labelled(
            df.select(*dict.fromkeys([*self.schema.names, *levels]), minute)
        )
        return encoded_df.sortWithinPartitions(*levels, *self.order)

    def _scan(self, partitions: Collection[tuple]) -> DataFrame:
        """Scan rows in their storage schema, minimizing listing and reads outside ``partitions``."""
        labels = {
            tuple(map(self.layout.label, key)) for key in partitions if None not in key
        }
        folders = self._folders(
            self.folder, {key[: len(self.layout.columns)] for key in labels}
        )
        df = self._listed(frozenset(folder.pattern for folder in folders))
        df = prune_partitions(df, self.layout.levels, labels)
        # An unsegmented table may hold a null-timestamp placeholder row for a deleted partition.
        return df if self.layout.segmented else df.filter(f"{self._time} IS NOT NULL")

    def _listed(self, paths: frozenset[str]) -> DataFrame:
        """Return a scan covering at least ``paths``, reusing a cached file listing if possible."""
        listing_cache = {} if self._listings is None else self._listings
        for cached_paths, df in list(listing_cache.items()):
            if paths and all(
                _is_under_any_folder(path, cached_paths) for path in paths
            ):
                return df
        extra_fields = [StructField(MINUTE_NO, LongType())]
        if self._texts:
            extra_fields.append(
                StructField(
                    _SPELLING, StructType([self.schema[n] for n in self._texts])
                )
            )
        listing_cache[paths] = (
            self.folder.spark.read.schema(
                StructType([*self.staged_schema.fields, *extra_fields])
            )
            .options(basePath=self.folder.path, **_VERIFY_CHECKSUM_OPTIONS)
            .parquet(*sorted(paths))
        )
        return listing_cache[paths]

    def _folders(
        self, parent: Folder, partition_labels: Collection[tuple], depth: int = 0
    ) -> Iterator[Folder]:
        """Yield existing directories for the labels, or their parent if most children match."""
        labels_by_child = defaultdict(list)
        for labels in partition_labels:
            if len(labels) == depth:
                yield parent
                return
            labels_by_child[
                folder_name(self.layout.levels[depth], labels[depth])
            ].append(labels)
        if len(labels_by_child) <= _SMALL_FOLDER_COUNT:
            matched_names = [
                name for name in labels_by_child if (parent / name).exists()
            ]
        else:
            child_names = parent.child_names()
            matched_names = [name for name in child_names if name in labels_by_child]
            if len(labels) == depth + 1 and 2 * len(matched_names) > len(child_names):
                yield parent
                return
        for name in matched_names:
            yield from self._folders(parent / name, labels_by_child[name], depth + 1)

    def _as_declared(
        self, stored_df: DataFrame, extra_columns: Sequence[str]
    ) -> DataFrame:
        """Project to the declared schema, restoring the original values of hashed partitions.

        Hashed partitions get a separate union branch so that filters still prune partitions.
        """
        if not self._texts:
            return stored_df.selectExpr(*self.schema.names, *extra_columns)
        is_hashed = " OR ".join(
            f"{name} RLIKE '^{DIGEST_PATTERN}$'" for name in self._texts
        )
        restore_exprs = (
            f"nvl({_SPELLING}.{n}, {n})" if n in self._texts else n
            for n in self.schema.names
        )
        unhashed_df = stored_df.filter(f"NOT ({is_hashed})").selectExpr(
            *self.schema.names, *extra_columns
        )
        return unhashed_df.union(
            stored_df.filter(is_hashed).selectExpr(*restore_exprs, *extra_columns)
        )


@dataclass(frozen=True)
class SegmentTruncation:
    """The part of a staged change that lists the segments of ``table`` to truncate."""

    table: PartitionedTable

    @property
    def staged_schema(self) -> StructType:
        return StructType(
            [self.table.staged_schema[name] for name in self.table.layout.levels]
        )

    def between(self, existing_df: DataFrame, staged_df: DataFrame) -> DataFrame:
        """Return the segments in ``existing_df`` that ``staged_df`` does not overwrite."""
        layout = self.table.layout
        remaining_df = existing_df.select(*layout.levels).subtract(
            staged_df.select(*layout.levels)
        )
        if not layout.segmented:
            return remaining_df
        replaced_partitions_df = (
            staged_df.filter(F.isnull(SEGMENT)).select(*layout.columns).distinct()
        )
        return remaining_df.join(
            replaced_partitions_df, list(layout.columns), "left_anti"
        )

    def overwrite_from(self, staging_folder: Folder) -> None:
        self.table.empty(
            staging_folder.read_parquet(self.staged_schema).coalesce(
                _num_write_tasks(staging_folder)
            )
        )


def isolated_append_options() -> dict[str, int]:
    """Return writer options that give an append its own temporary directory.

    By default all writes to a table share one, so a write would also commit files left there by a
    killed application and duplicate their rows.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}


def append_new_rows(df: DataFrame, folder: Folder) -> None:
    """Deduplicate rows and append those missing from an unpartitioned Parquet directory."""
    if folder.child_names():
        df = df.subtract(folder.read_parquet(df.schema))
        if df.isEmpty():
            return
    df.distinct().write.mode("append").options(**isolated_append_options()).parquet(
        folder.path
    )


def _configure_small_file_reads(spark: SparkSession) -> None:
    """Pack many directories or small files into each task, without overriding explicit configs.

    By default Spark runs one listing task per directory and assumes a 4 MB open cost per file. The
    resulting task overhead far exceeds the cost of listing or reading the few files in a series.
    """
    configs = {
        _LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism,
        _OPEN_COST: _OPEN_COST_BYTES,
    }
    for key, value in configs.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _is_under_any_folder(path: str, folders: frozenset[str]) -> bool:
    return not folders.isdisjoint(accumulate(path.split("/"), "{}/{}".format))


def _num_sort_tasks(spark: SparkSession, row_count: int) -> int:
    min_tasks = min(spark.sparkContext.defaultParallelism, row_count)
    return max(min_tasks, math.ceil(row_count / _ROWS_PER_SORTING_TASK))


def _num_write_tasks(staging_folder: Folder) -> int:
    return max(1, math.ceil(staging_folder.size_in_bytes() / _BYTES_PER_WRITING_TASK))
