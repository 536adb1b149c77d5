"""Save, load, list and delete time series of one dataset kind (bars or ticks)."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tapehouse.functions.measures import all_of
from tapehouse.functions.times import HOUR, MINUTE, period_number, storage_time_literal
from tapehouse.operators import intake, loading, merge_plans, overviews
from tapehouse.operators.intake import Exchanges
from tapehouse.operators.keyed import LookupTable
from tapehouse.operators.ordering import MIN_SLICE_ROWS, add_global_row_number
from tapehouse.operators.time_joins import flag_in_ranges
from tapehouse.runtime import materialize, materialize_with_metrics, run_concurrently
from tapehouse.schema import OVERVIEW_VALUE_COLUMNS, TIME_ORDER, DatasetKind
from tapehouse.sources.folder import Folder
from tapehouse.sources.layouts import SEGMENT, PartitionLayout
from tapehouse.sources.rewrites import StagedOverwrites
from tapehouse.sources.row_ids import RowIdAllocator
from tapehouse.sources.scopes import ScanScope
from tapehouse.sources.tables import (
    SegmentTruncation,
    UnpartitionedTable,
    PartitionedTable,
    append_new_rows,
    rows_per_file,
)

_log = logging.getLogger(__name__)

_ROWS = "rows"
_EMPTIED = "emptied"
_OVERVIEW = "overview"
# Internal overview column: the ID of the streaming writer that last counted the series, if any.
_COUNTED_BY = "counted_by"
# Up to this many series, scanning their files twice is faster than running an extra Spark job.
_SMALL_SERIES_COUNT = 64
_IN_INCOMING_RANGE = "datetime BETWEEN first_offered AND last_offered"


class InvalidRecords(ValueError):
    """Raised when a save is rejected because a record has an invalid key. Nothing is written."""


@dataclass(frozen=True)
class SaveReport:
    """The rows inserted by a save, and each rejected ``batch_id`` with its ``first_reason``."""

    added: DataFrame
    refused_batches: int
    refusals: DataFrame


class SeriesStore:
    """Manages a store's bar or tick table and its overview.

    Data is always updated before the overview, and every operation is safe to retry after an
    interruption. Concurrent writers are not supported. Returned DataFrames are lazy and should be
    consumed before the next write to their source tables.
    """

    def __init__(
        self,
        root: Folder,
        kind: DatasetKind,
        zone: str,
        measure_type: str,
        layout: PartitionLayout,
        read_only: bool = False,
    ) -> None:
        self.spark = root.spark
        self.kind = kind
        self.zone = zone
        self.measure_type = measure_type
        self._read_only = read_only
        self._table = get_data_table(root, kind, layout, measure_type)
        self._emptied = SegmentTruncation(self._table)
        self._row_ids = RowIdAllocator(root / "next_row_id", kind.table, self._table)
        self._overview = UnpartitionedTable(
            root / kind.overview_table,
            kind.overview_schema().add(_COUNTED_BY, StringType()),
        )
        self._rewrites = StagedOverwrites(
            root / "staging" / kind.table,
            {_ROWS: self._table, _EMPTIED: self._emptied, _OVERVIEW: self._overview},
        )
        self._quarantine = root / "quarantine" / kind.table
        self._stream_id: str | None = None
        if not read_only:
            for folder in (self._table.folder, self._overview.folder, self._quarantine):
                folder.create()

    @property
    def location(self) -> str:
        """The full URI of the data table."""
        return self._table.folder.uri

    # Reading

    def listed_once(self) -> AbstractContextManager[None]:
        """Cache file listings within a block. Its reads may miss writes from other instances."""
        return self._table.listed_once()

    def rows(
        self, metadata_columns: Sequence[str] = (), helpers: Sequence[str] = ()
    ) -> DataFrame:
        """Return all stored rows.

        ``metadata_columns`` adds fields of Spark's ``_metadata``, such as file_path. ``helpers``
        selects which helper columns to include: segment and minute_no.
        """
        self._before_read()
        return self._table.read(ScanScope(), metadata_columns, helpers)

    def rows_around(
        self,
        keys_df: DataFrame,
        range_columns: tuple[str, str] | None = None,
        helpers: Sequence[str] = (),
    ) -> DataFrame:
        """Scan the series in ``keys_df``, pruned by ``range_columns``. May return extra rows."""
        self._before_read()
        return self._table.read(
            self._table.scope_of(keys_df, range_columns), (), helpers
        )

    def rows_of(
        self,
        lookup: LookupTable,
        range_columns: tuple[str, str] | None = None,
        helpers: Sequence[str] = (),
    ) -> DataFrame:
        """Return only rows matching the given series, segments or keys, with partition pruning."""
        helpers = [SEGMENT] if SEGMENT in lookup.keys else helpers
        return lookup.matching(
            self.rows_around(lookup.gathered, range_columns, helpers)
        )

    def rows_before(self, cutoff: datetime) -> DataFrame:
        """Return rows older than ``cutoff`` with their segments, skipping newer row groups."""
        self._before_read()
        cutoff_lit = storage_time_literal(cutoff, self.zone)
        df = self._table.read(
            ScanScope(minutes=[(0, period_number(cutoff_lit, MINUTE))]), (), [SEGMENT]
        )
        return df.filter(F.col("datetime") < cutoff_lit)

    def rows_saved_after(self, row_id: int | None) -> DataFrame:
        """Return rows saved after the high-water mark ``row_id``, or all rows with an ID if None.

        Saves assign monotonically increasing IDs, so older row groups are skipped.
        """
        is_newer = F.isnotnull("row_id") if row_id is None else F.col("row_id") > row_id
        return self.rows().filter(is_newer)

    def overview(self) -> DataFrame:
        """Return each listed series' count and time range without scanning bars or ticks."""
        self._before_read()
        return self._overview.read().drop(_COUNTED_BY)

    def unknown_series(self, exchanges: Exchanges = None) -> DataFrame:
        """Return the listed series that would now fail validation, with their ``unknown_code``."""
        flagged_df = overviews.flag_unknown_codes(self.overview(), self.kind, exchanges)
        return flagged_df.filter("unknown_code IS NOT NULL")

    def overview_of(self, *series: str) -> DataFrame:
        """Return the overview row for one series. The result is empty if the series is new."""
        key_items = self._named(series).items()
        return self.overview().filter(
            all_of(F.col(name) == value for name, value in key_items)
        )

    def count(self, *series: str) -> int:
        """Count the rows of one series that have a non-null price."""
        return self._read_series(series).filter(F.isnotnull(self.kind.price)).count()

    def load(self, *series: str, start: datetime, end: datetime) -> DataFrame:
        """Load one series from ``start`` to ``end`` inclusive, oldest first.

        A series is identified by symbol, exchange and, for bars, interval. Naive datetimes are
        interpreted in the storage time zone.
        """
        bounds = storage_time_literal(start, self.zone), storage_time_literal(
            end, self.zone
        )
        df = self._read_series(
            series, [tuple(period_number(bound, MINUTE) for bound in bounds)]
        )
        df = df.filter(F.col("datetime").between(*bounds)).orderBy(*TIME_ORDER)
        return loading.with_load_metadata(df.drop("row_id"), self.zone)

    def load_requests(self, requests_df: DataFrame) -> DataFrame:
        """Load all requested ranges in one job."""
        return loading.load_ranges(self.rows_around, requests_df, self.kind, self.zone)

    def load_warmup(self, requests_df: DataFrame, row_count: int = 20) -> DataFrame:
        """Load the last ``row_count`` rows before each requested range."""
        return loading.load_warmup_rows(
            self.rows_around, requests_df, self.kind, row_count, self.zone
        )

    def load_as_of(self, requests_df: DataFrame) -> DataFrame:
        """Load each request's latest row with a price at or before ``range_end``, and its age."""
        return loading.load_rows_as_of(
            self.rows_around, requests_df, self.kind, self.zone
        )

    def files(self) -> DataFrame:
        """Return the row ``count`` per series, segment and ``file_name``."""
        self._before_read()
        return self._table.files()

    def segments(self) -> DataFrame:
        """Return the ``stored_rows`` and ``files`` counts per series and segment."""
        return self._table.segments(self.files())

    def file_counts(self) -> DataFrame:
        """Return the ``stored_rows`` and ``files`` counts per series."""
        return self._per_series(self.segments())

    def quarantined(self) -> DataFrame:
        """Return the distinct quarantined feed records, with times in the storage time zone."""
        return self._quarantine.read_parquet(self._quarantine_schema())

    # Saving

    def save(
        self, records_df: DataFrame, exchanges: Exchanges = None, stream: bool = False
    ) -> DataFrame:
        """Insert the records whose keys do not exist yet, and return the inserted rows.

        Existing rows are never updated. If any record is invalid, nothing is written.
        """
        feed_df = intake.as_feed(records_df, self.kind)
        reasons_df = feed_df.select(
            intake.invalid_reason(self.kind, exchanges).alias("reason")
        ).dropna()
        for (reason,) in reasons_df.orderBy("reason").take(1):
            raise InvalidRecords(
                f"a {self.kind.name} has a missing or unknown {reason}"
            )
        return self.insert(self.conform(feed_df), stream)

    def save_feed(
        self, feed_df: DataFrame, exchanges: Exchanges = None, stream: bool = False
    ) -> SaveReport:
        """Save multiple batches at once, with the same result as saving them sequentially.

        If a batch contains an invalid record, the entire batch is quarantined.
        """
        validation = intake.validate_feed(feed_df, self.kind, exchanges)
        inserted_df, _ = run_concurrently(
            self.spark,
            lambda: self.insert(self.conform(validation.accepted), stream),
            lambda: self.refuse(validation),
        )
        return SaveReport(
            inserted_df, validation.refusals.row_count, validation.refusals.table
        )

    def conform(self, feed_df: DataFrame) -> DataFrame:
        """Convert feed records to this store's time zone and numeric precision."""
        return intake.conform(feed_df, self.kind, self.zone, self.measure_type)

    def refuse(self, validation: intake.ValidationResult) -> None:
        """Quarantine a feed's rejected batches and log a warning."""
        if validation.refusals.row_count:
            self.set_aside(validation.refused)
            _log.warning(
                "refused %d %s batches; the records and reasons are in %s",
                validation.refusals.row_count,
                self.kind.name,
                self._quarantine.path,
            )

    def set_aside(self, records_df: DataFrame) -> None:
        """Append feed records, with their ``reason`` column, to the quarantine table."""
        self._require_writable()
        quarantine_df = intake.with_storage_time(records_df, self.zone).to(
            self._quarantine_schema()
        )
        append_new_rows(quarantine_df, self._quarantine)

    def insert(
        self, df: DataFrame, stream: bool = False, keep_ids: bool = False
    ) -> DataFrame:
        """Insert conformed rows with new keys, without validating codes; return those inserted.

        Inserted rows get new IDs in arrival order, and their original IDs are returned as
        ``record_id``. Set ``keep_ids`` to preserve the originals, e.g. when copying another store.

        A save recounts every affected series. With ``stream``, the caller guarantees that nothing
        is appended between its saves, so each series is counted once, then updated incrementally.
        """
        kind = self.kind
        last_stream_id = self._before_write()
        stream_id = (last_stream_id or uuid.uuid4().hex) if stream else None
        if "batch_id" not in df.columns:
            df = df.withColumn("batch_id", F.lit(0))
        hourly_stats = LookupTable(
            overviews.summarize_incoming_by_hour(df, kind), [*kind.series, "hour"]
        )
        scope = self._table.scope_of(
            hourly_stats.gathered, ("first_offered", "last_offered")
        )
        with self.listed_once():
            existing_keys_df, counts_df = self._keys_and_counts(
                hourly_stats, scope, stream_id
            )
            to_insert_df = intake.find_rows_to_insert(df, existing_keys_df, kind)
            new_df, (row_count, max_row_id) = materialize_with_metrics(
                to_insert_df.selectExpr(
                    *self._table.schema.names, "batch_id", "row_id AS record_id"
                ),
                F.count("*"),
                F.max("row_id"),
            )
            overview_df = self._overview_after(
                hourly_stats.table, new_df, counts_df, stream_id
            )
        if keep_ids:
            self._row_ids.skip_past(max_row_id)
        inserted_df = (
            new_df
            if keep_ids or not row_count
            else self.with_new_ids(new_df, row_count)
        )
        if hourly_stats.row_count:
            if row_count:
                with self._rewrites.change() as stage:
                    run_concurrently(
                        self.spark,
                        lambda: self._table.append(inserted_df, new_df, row_count),
                        lambda: stage(_OVERVIEW, overview_df),
                    )
            elif not overview_df.filter("changed").isEmpty():
                self._rewrites.replace(_OVERVIEW, overview_df)
        self._stream_id = stream_id
        return inserted_df.select(*self._table.schema.names, "record_id")

    def with_new_ids(self, df: DataFrame, row_count: int) -> DataFrame:
        """Assign ``row_count`` IDs above all stored IDs, ordered by ``batch_id`` and current ID."""
        self._require_writable()
        if row_count <= MIN_SLICE_ROWS:
            df = df.coalesce(1)
        numbered_df = add_global_row_number(
            df, ("batch_id", "row_id", *self.kind.key), "_number", row_count
        )
        id_offset = F.lit(self._row_ids.take(row_count) - 1)
        return numbered_df.withColumn("row_id", id_offset + F.col("_number")).drop(
            "_number"
        )

    def append(self, df: DataFrame, sizing_df: DataFrame | None = None) -> None:
        """Append rows as is, preserving IDs and duplicate keys, without updating the overview.

        If ``df`` is expensive to recompute, pass a cheaper superset as ``sizing_df``.
        """
        self._before_write()
        superset_df = df if sizing_df is None else sizing_df
        row_count, max_row_id = superset_df.agg(F.count("*"), F.max("row_id")).first()
        self._row_ids.skip_past(max_row_id)
        self._table.append(df, superset_df, row_count)

    def append_once(self, df: DataFrame, sizing_df: DataFrame | None = None) -> None:
        """Like ``append``, but idempotent: skip rows whose key and row_id match a stored row."""
        superset_df = df if sizing_df is None else sizing_df
        self._before_read()
        if self._table.folder.child_names():
            keys_df = superset_df.select(*self.kind.key)
            stored_df = self.rows_around(keys_df, ("datetime", "datetime")).alias(
                "stored"
            )
            join_condition = all_of(
                F.expr(f"new.{n} <=> stored.{n}") for n in (*self.kind.key, "row_id")
            )
            df = df.alias("new").join(stored_df, join_condition, "left_anti")
        self.append(df, superset_df)

    # Deleting and rewriting

    def delete(self, *series: str) -> int:
        """Delete one series and its overview row; return how many deleted rows had a price."""
        result = self.delete_series(self._as_table(series)).first()
        return result.deleted_count if result else 0

    def delete_series(self, series_df: DataFrame) -> DataFrame:
        """Delete the given series and their overview rows.

        Returns one row per series that had data or an overview row, with ``deleted_count`` (rows
        with a non-null price), ``removed_rows`` (all rows) and ``overview_removed``.
        """
        self._before_write()
        kind, keys = self.kind, list(self.kind.series)
        series_lookup = LookupTable(series_df.select(*keys).dropna().distinct(), keys)
        stored_df = self.rows_around(series_lookup.gathered, helpers=[SEGMENT])
        # Overview rows appear in the union with a null segment.
        matches = series_lookup.matching(
            stored_df.unionByName(self.overview(), allowMissingColumns=True)
        )
        matches = matches.groupBy(*keys, SEGMENT).agg(
            F.count(kind.price).alias("priced"), F.count(SEGMENT).alias("rows")
        )
        matches = LookupTable(matches, keys)
        if matches.row_count:
            with self._rewrites.change() as stage:
                run_concurrently(
                    self.spark,
                    lambda: stage(_EMPTIED, matches.gathered.filter("rows > 0")),
                    lambda: stage(
                        _OVERVIEW, series_lookup.others(self._overview.read())
                    ),
                )
        return matches.gathered.groupBy(*keys).agg(
            F.sum("priced").alias("deleted_count"),
            F.sum("rows").alias("removed_rows"),
            F.bool_or(F.isnull(SEGMENT)).alias("overview_removed"),
        )

    def delete_requests(self, requests_df: DataFrame) -> DataFrame:
        """Apply delete requests and return the ``delete_series`` metrics for each one.

        Results follow ``request_id`` order, so only the first request per series reports deletions.
        """
        keys = list(self.kind.series)
        kind_requests_df = requests_df.filter(F.col("kind") == self.kind.name).select(
            "request_id", *keys
        )
        metrics_df = self.delete_series(kind_requests_df)
        first_requests_df = kind_requests_df.groupBy(*keys).agg(
            F.min("request_id").alias("request_id")
        )
        results_df = first_requests_df.join(metrics_df, keys).drop(*keys)
        defaults = {"deleted_count": 0, "removed_rows": 0, "overview_removed": False}
        return kind_requests_df.join(results_df, "request_id", "left").fillna(defaults)

    def erase(self, *series: str, start: datetime, end: datetime) -> int:
        """Delete one series' rows from ``start`` to ``end`` inclusive; return the deleted count."""
        bounds = {"range_start": start, "range_end": end}
        bounds = {
            name: storage_time_literal(bound, self.zone)
            for name, bound in bounds.items()
        }
        result = self.erase_ranges(self._as_table(series).withColumns(bounds)).first()
        return result.removed_rows if result else 0

    def erase_ranges(self, ranges_df: DataFrame) -> DataFrame:
        """Delete each series' rows from ``range_start`` to ``range_end`` in the storage time zone.

        Only affected segments are rewritten, and their series are recounted. Returns those series
        with their ``removed_rows``. Deleted keys can be inserted again.
        """
        self._before_write()
        series_keys = self.kind.series
        segment_keys = [*self.kind.series, SEGMENT]
        ranges_df = materialize(ranges_df.select(*series_keys, *loading.RANGE_COLUMNS))
        candidates_df = self.rows_around(
            ranges_df, loading.RANGE_COLUMNS, [SEGMENT]
        ).select(*segment_keys, *TIME_ORDER)
        # Materialize first: flagging rescans its input, and opening a file per series is expensive.
        to_delete_df = flag_in_ranges(
            materialize(candidates_df), ranges_df, series_keys
        ).filter("in_range")
        affected_segments = LookupTable(
            to_delete_df.groupBy(*segment_keys).count(), segment_keys
        )
        if affected_segments.row_count:
            flagged_df = flag_in_ranges(
                self.rows_of(affected_segments), ranges_df, series_keys
            )
            self.replace_segments(affected_segments, flagged_df.filter("NOT in_range"))
        return affected_segments.table.groupBy(*series_keys).agg(
            F.sum("count").alias("removed_rows")
        )

    def replace_segments(self, segments: LookupTable, df: DataFrame) -> None:
        """Overwrite ``segments`` with ``df``, which needs a segment column; recount the series."""
        self._before_write()
        keys = self.kind.series
        columns = self._table.schema.names
        series_lookup = LookupTable(segments.gathered.select(*keys).distinct(), keys)
        unchanged_df = segments.others(
            series_lookup.matching(
                self.rows_around(series_lookup.table, helpers=[SEGMENT])
            )
        )
        with self._rewrites.change() as stage:
            staged_df = stage(_ROWS, df)
            remaining_df = unchanged_df.select(*columns).union(
                staged_df.select(*columns)
            )
            run_concurrently(
                self.spark,
                lambda: stage(
                    _EMPTIED, self._emptied.between(segments.table, staged_df)
                ),
                lambda: stage(_OVERVIEW, self._recounted(series_lookup, remaining_df)),
            )

    def replace_series(
        self, df: DataFrame, to_delete_df: DataFrame | None = None
    ) -> None:
        """Fully overwrite each series in ``df``, and delete the series in ``to_delete_df``.

        The overview rows for both sets of series are updated in the same staged change.
        """
        self._before_write()
        keys = self.kind.series
        with self._rewrites.change() as stage:
            staged_df = stage(_ROWS, self._table.in_new_segments(df))
            key_dfs = (
                source_df.select(*keys)
                for source_df in (staged_df, to_delete_df)
                if source_df is not None
            )
            series_lookup = LookupTable(
                reduce(DataFrame.union, key_dfs).distinct(), keys
            )
            # New rows replace all files of their series, so only scan the series with no new rows.
            empty_series_df = series_lookup.gathered.subtract(staged_df.select(*keys))
            obsolete_df = self.rows_of(
                LookupTable(empty_series_df, keys), helpers=[SEGMENT]
            )
            run_concurrently(
                self.spark,
                lambda: stage(_EMPTIED, self._emptied.between(obsolete_df, staged_df)),
                lambda: stage(_OVERVIEW, self._recounted(series_lookup, staged_df)),
            )

    def compact(self) -> DataFrame:
        """Compact small files to the target size, leaving other files unchanged.

        Returns ``file_counts`` from before compaction.
        """
        self._require_writable()
        with self.listed_once():
            segments_df, (total_rows,) = materialize_with_metrics(
                self.segments(), F.sum("stored_rows")
            )
            file_rows = rows_per_file(total_rows or 0)
            self._merge(
                merge_plans.plan_target_size_merges(
                    segments_df, self.kind.series, file_rows
                ),
                file_rows,
            )
        return self._per_series(segments_df)

    def merge_small_files(self, row_threshold: int) -> DataFrame:
        """Merge each run of a series' consecutive files under ``row_threshold`` rows into one file.

        Returns ``files`` from before the merge.
        """
        self._require_writable()
        with self.listed_once():
            files_df = materialize(self.files())
            segments_df = self._table.segments(files_df)
            self._merge(
                merge_plans.plan_adjacent_merges(
                    segments_df, self.kind.series, row_threshold
                )
            )
        return files_df

    def set_overview(self, overview_df: DataFrame) -> None:
        """Overwrite the overview table."""
        self._before_write()
        self._rewrites.replace(_OVERVIEW, _clear_counted_by(overview_df))

    def rebuild_overview(self) -> None:
        """Recompute the overview from the stored rows."""
        self.set_overview(overviews.compute_overview(self.rows(), self.kind))

    def _merge(self, plan_df: DataFrame, file_rows: int | None = None) -> None:
        """Move rows to their ``target`` segments. An active stream's counts remain valid."""
        plan_lookup = LookupTable(plan_df, [*self.kind.series, SEGMENT])
        if not plan_lookup.row_count:
            return
        source_df = plan_lookup.attach(
            self.rows_around(plan_lookup.gathered, helpers=[SEGMENT])
        )
        reassigned_df = source_df.withColumn(SEGMENT, F.col("target"))
        with self._rewrites.change() as stage:
            run_concurrently(
                self.spark,
                lambda: stage(_ROWS, reassigned_df, file_rows=file_rows),
                lambda: stage(
                    _EMPTIED, plan_lookup.gathered.filter(f"{SEGMENT} != target")
                ),
            )

    def _per_series(self, segments_df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("stored_rows", "files"))
        return segments_df.groupBy(*self.kind.series).agg(*totals)

    def _recounted(self, series_lookup: LookupTable, df: DataFrame) -> DataFrame:
        """Return the overview with the given series recomputed from ``df``."""
        recomputed_df = _clear_counted_by(overviews.compute_overview(df, self.kind))
        return series_lookup.others(self._overview.read()).unionByName(recomputed_df)

    def _keys_and_counts(
        self, hourly_stats: LookupTable, scope: ScanScope, stream_id: str | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return stored keys that may conflict, and partial ``stored_priced`` counts.

        The counts cover the series that need a recount. If those are numerous and make up most of
        the scope, a single scan produces both results to avoid opening files twice.
        """
        kind, keys = self.kind, list(self.kind.series)
        recount_scope = scope.at_all_times()
        if stream_id:
            counted_df = self._overview.read().filter(F.col(_COUNTED_BY) == stream_id)
            recount_scope = self._table.scope_of(
                hourly_stats.table.join(counted_df, keys, "left_anti")
            )
        has_price = F.isnotnull(kind.price).cast("bigint")
        if len(recount_scope.partitions) <= max(
            _SMALL_SERIES_COUNT, len(scope.partitions) // 2
        ):
            overlapping_df = self._contested(hourly_stats, scope)
            uncounted_df = self._table.read(recount_scope)
            return overlapping_df, uncounted_df.select(
                *keys, has_price.alias("stored_priced")
            )

        incoming_ranges = self._offered_spans(hourly_stats)
        stored_df = self._with_hours(scope.at_all_times())
        if incoming_ranges.is_small:
            # Null out times outside the incoming ranges so those rows aggregate before the shuffle.
            masked_time = F.when(F.expr(_IN_INCOMING_RANGE), F.col("datetime"))
            stored_df = incoming_ranges.attach(stored_df, "left").withColumn(
                "datetime", masked_time
            )
        counts_df = materialize(
            stored_df.groupBy(*kind.key).agg(F.sum(has_price).alias("stored_priced"))
        )
        return counts_df.filter("datetime IS NOT NULL"), counts_df

    def _contested(self, hourly_stats: LookupTable, scope: ScanScope) -> DataFrame:
        """Prefilter stored rows to the incoming time ranges to reduce the shuffle size."""
        return self._offered_spans(hourly_stats).prefilter(
            self._with_hours(scope), F.expr(_IN_INCOMING_RANGE)
        )

    def _offered_spans(self, hourly_stats: LookupTable) -> LookupTable:
        if hourly_stats.is_small:
            return hourly_stats
        return LookupTable(
            overviews.summarize_incoming_by_series(hourly_stats.table, self.kind),
            self.kind.series,
        )

    def _with_hours(self, scope: ScanScope) -> DataFrame:
        return self._table.read(scope).withColumn(
            "hour", period_number("datetime", HOUR)
        )

    def _overview_after(
        self,
        hourly_stats_df: DataFrame,
        new_df: DataFrame,
        counts_df: DataFrame,
        stream_id: str | None,
    ) -> DataFrame:
        """Compute the overview after appending ``new_df``, with a ``changed`` flag on each row."""
        kind, keys = self.kind, list(self.kind.series)
        stream_id_lit = F.lit(stream_id).cast("string")
        flags = {"listed": F.lit(True), "counted": F.col(_COUNTED_BY) == stream_id_lit}
        overview_df = self._overview.read().withColumns(flags).drop(_COUNTED_BY)

        # Union the inputs and aggregate once per series to avoid multiple joins.
        input_dfs = (
            overview_df,
            hourly_stats_df,
            counts_df.select(*keys, "stored_priced"),
            new_df.selectExpr(*keys, f"{kind.price} AS added_price"),
        )
        recount_sql = "nvl(sum(stored_priced), 0)"
        previous_priced_count = F.expr(
            f"if(bool_or(counted), max(overview_count), {recount_sql})"
        )
        totals_df = overviews.summarize_incoming_by_series(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs),
            kind,
            *(F.max(name).alias(name) for name in OVERVIEW_VALUE_COLUMNS),
            *((F.count_if(name) > 0).alias(name) for name in flags),
            (previous_priced_count + F.count("added_price")).alias("priced_rows"),
        )
        has_incoming = F.isnotnull("offered_times")
        overview_values = F.struct("listed", *OVERVIEW_VALUE_COLUMNS)
        is_count_exact = F.when(
            has_incoming, F.expr("overview_count = priced_rows")
        ).otherwise(F.col("counted"))
        return (
            overviews.extend(
                totals_df.filter(has_incoming | F.col("listed")).withColumn(
                    "before", overview_values
                )
            )
            .withColumns(
                {
                    "listed": F.lit(True),
                    _COUNTED_BY: F.when(is_count_exact, stream_id_lit),
                }
            )
            .withColumn("changed", overview_values != F.col("before"))
        )

    def _quarantine_schema(self) -> StructType:
        return self.kind.feed_schema(time_type="timestamp_ntz").add(
            "reason", StringType()
        )

    def _named(self, series: Sequence[str]) -> dict[str, str]:
        if len(series) != len(self.kind.series):
            raise TypeError(
                f"a {self.kind.name} series is given as {', '.join(self.kind.series)}"
            )
        return dict(zip(self.kind.series, series))

    def _as_table(self, series: Sequence[str]) -> DataFrame:
        key_columns = (
            F.lit(v).cast("string").alias(name)
            for name, v in self._named(series).items()
        )
        return self.spark.range(1, numPartitions=1).select(*key_columns)

    def _read_series(
        self, series: Sequence[str], minute_ranges: Sequence[tuple] = ()
    ) -> DataFrame:
        self._before_read()
        partition = tuple(map(self._named(series).get, self._table.layout.columns))
        return self._table.read(ScanScope([partition], minute_ranges))

    def _before_read(self) -> None:
        if self._read_only:
            self._rewrites.require_settled()
        else:
            self._rewrites.settle()

    def _before_write(self) -> str | None:
        """Prepare for a write and invalidate the current stream's incremental counts.

        Returns the previous stream ID so that a streaming save can restore it on success.
        """
        self._require_writable()
        self._rewrites.settle()
        stream_id, self._stream_id = self._stream_id, None
        return stream_id

    def _require_writable(self) -> None:
        if self._read_only:
            raise PermissionError("the store was opened read-only")


def get_data_table(
    root: Folder,
    kind: DatasetKind,
    layout: PartitionLayout,
    measure_type: str = "float",
) -> PartitionedTable:
    """Return the bar or tick table under a store's root."""
    return PartitionedTable(
        root / kind.table, kind.stored_schema(measure_type), layout, TIME_ORDER
    )


def _clear_counted_by(overview_df: DataFrame) -> DataFrame:
    return overview_df.withColumn(_COUNTED_BY, F.lit(None).cast("string"))
