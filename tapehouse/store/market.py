"""A market-data store: four Parquet tables and their settings under one root."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce
from itertools import starmap
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators.statements import run_statement
from tapehouse.runtime import run_concurrently
from tapehouse.schema import BAR, DEFAULT_ZONE, KINDS, MEASURE_TYPES, DatasetKind
from tapehouse.sources.folder import Folder
from tapehouse.sources.layouts import PartitionLayout, normalize_partition_dirs
from tapehouse.sources.settings import SETTINGS_FILE, load_or_init_settings
from tapehouse.sources.tables import MINUTE_NO
from tapehouse.store.series import SeriesStore


class MarketStore:
    """A market-data store at ``root``, which may be any path or URI that Spark can access.

    Opening a store attaches existing tables and creates missing ones empty, without modifying any
    rows. The storage time ``zone`` (default UTC+8) and the ``measure_type`` (float or double,
    default float) are fixed at creation, so reopening requires only the root. In a zone with
    daylight saving time, two instants in the repeated hour map to the same key.

    Externally written tables that are partitioned by series are adopted in place.

    Use ``read_only`` when another application may be writing. Reads then raise
    ``UnfinishedChange`` instead of returning a partially overwritten table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone: str | None = None,
        measure_type: str | None = None,
        read_only: bool = False,
    ) -> None:
        folder, defaults = Folder(spark, root), {}
        if not (folder / SETTINGS_FILE).exists():
            if read_only:
                raise FileNotFoundError(f"there is no store at {root}")
            defaults = _init_store_settings(folder, zone, measure_type)
        settings = load_or_init_settings(
            folder, defaults, zone=zone, measure_type=measure_type
        )

        self.spark = spark
        self.root = folder.path
        self.zone: str = settings["zone"]
        self.measure_type: str = settings["measure_type"]
        # If the settings specify no layouts, the store is unsegmented.
        self.layouts = {
            kind.table: PartitionLayout(kind.partition_columns) for kind in KINDS
        } | {
            table: PartitionLayout(**layout)
            for table, layout in settings.get("layouts", {}).items()
        }
        self.bars, self.ticks = (
            SeriesStore(folder, kind, self.zone, self.measure_type, layout, read_only)
            for kind, layout in zip(KINDS, self.layouts.values())
        )

    @classmethod
    def adopt(
        cls, spark: SparkSession, root: str, **settings: str | None
    ) -> MarketStore:
        """Open a root containing externally written bars and ticks, and rebuild their overviews."""
        store = cls(spark, root, **settings)
        store.rebuild_overviews()
        return store

    def of(self, kind: DatasetKind) -> SeriesStore:
        """Return the bar or tick store for ``kind``."""
        return self.bars if kind == BAR else self.ticks

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables, keyed by name."""
        return {name: read() for name, read in self._readers().items()}

    def describe(self) -> DataFrame:
        """Return each table's row count, series count, minimum symbol and partition columns."""

        def summarize_table(name: str, df: DataFrame) -> DataFrame:
            counts_df = df.groupBy(
                *(column for column in BAR.series if column in df.columns)
            ).count()
            layout = self.layouts.get(name, PartitionLayout(()))
            return counts_df.agg(
                F.lit(name).alias("table_name"),
                F.expr("nvl(sum(count), 0) AS row_count"),
                F.count("*").alias("series_count"),
                F.min("symbol").alias("least_symbol"),
                F.lit(",".join(layout.columns)).alias("partitioned_by"),
            )

        return reduce(DataFrame.union, starmap(summarize_table, self.tables().items()))

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a SQL query against the store's tables, binding ``:name`` parameter markers.

        Spark cannot skip data on ``datetime``. To enable data skipping, also filter bars or ticks
        on ``minute_no``, using values from ``minute_number``. That column is exposed only to
        queries that reference it. Write statements raise ``ValueError``.
        """
        # Reading a table triggers a file listing, so skip tables the query cannot be referencing.
        query_text = f"{statement} {parameters}".lower()
        readers = self._readers([MINUTE_NO] if MINUTE_NO in query_text else [])
        tables = {name: read() for name, read in readers.items() if name in query_text}
        return run_statement(self.spark, statement, tables, parameters or {}, self.zone)

    def compact(self) -> dict[DatasetKind, DataFrame]:
        """Compact small bar and tick files, and return the file counts before compaction."""
        return dict(
            zip(
                KINDS,
                run_concurrently(self.spark, self.bars.compact, self.ticks.compact),
            )
        )

    def merge_small_files(self, row_threshold: int) -> None:
        """Merge adjacent files with fewer than ``row_threshold`` rows, for both bars and ticks."""
        merge_jobs = (
            partial(self.of(kind).merge_small_files, row_threshold) for kind in KINDS
        )
        run_concurrently(self.spark, *merge_jobs)

    def rebuild_overviews(self) -> None:
        """Recompute both overview tables from the stored rows."""
        run_concurrently(
            self.spark, self.bars.rebuild_overview, self.ticks.rebuild_overview
        )

    def _readers(
        self, helpers: Sequence[str] = ()
    ) -> dict[str, Callable[[], DataFrame]]:
        return {
            **{
                kind.table: partial(self.of(kind).rows, helpers=helpers)
                for kind in KINDS
            },
            **{kind.overview_table: self.of(kind).overview for kind in KINDS},
        }


def _init_store_settings(
    root: Folder, zone: str | None, measure_type: str | None
) -> dict[str, Any]:
    """Validate the requested settings, adopt existing tables, and return a new store's defaults."""
    if measure_type not in (None, *MEASURE_TYPES):
        raise ValueError(f"measure_type must be one of {', '.join(MEASURE_TYPES)}")
    if zone is not None:
        root.spark.sql(
            "SELECT from_utc_timestamp(now(), :zone)", {"zone": zone}
        ).first()
    layouts = {
        k.table: PartitionLayout.found_in(root / k.table, k.partition_columns)
        for k in KINDS
    }
    for table, layout in layouts.items():
        if layout.adopted:
            normalize_partition_dirs(root / table, len(layout.columns))
    return {
        "zone": DEFAULT_ZONE,
        "measure_type": "float",
        "layouts": {table: asdict(layout) for table, layout in layouts.items()},
    }
