"""Tables that are incrementally maintained from the live tick stream.

These tables accept arbitrarily late records, so a watermark cannot bound their state. The state is
stored in Parquet next to each table instead, partitioned by time and by a hash bucket of the
instrument. A micro-batch reads and rewrites only the partitions that its records affect, and
applying it is idempotent.

Records without a symbol, exchange or timestamp are skipped. Codes are not validated.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions import times
from tapehouse.functions.measures import all_valid_prices
from tapehouse.operators.intake import filter_complete_keys
from tapehouse.operators.keyed import LookupTable, first_per_key
from tapehouse.operators.merge_plans import plan_target_size_merges
from tapehouse.operators.ordering import SlicedOrder, MergeableAggregate
from tapehouse.runtime import materialize, materialize_with_metrics, run_concurrently
from tapehouse.schema import (
    ARRIVAL_ORDER,
    BAR_PRICES,
    DEFAULT_ZONE,
    INSTRUMENT_KEY,
    TICK,
    build_schema,
)
from tapehouse.sources.folder import Folder
from tapehouse.sources.layouts import PartitionLayout
from tapehouse.sources.rewrites import StagedOverwrites
from tapehouse.sources.scopes import ScanScope
from tapehouse.sources.settings import load_or_init_settings
from tapehouse.sources.tables import (
    SegmentTruncation,
    UnpartitionedTable,
    PartitionedTable,
    rows_per_file,
)
from tapehouse.streaming.feeds import start_sink

_TABLE = "table"
_EMPTIED = "emptied"
_LEDGER = "ledger"
_PERIOD, _BUCKET = _PARTITION = ("period", "bucket")
_DEFAULT_SETTINGS = {
    "zone": DEFAULT_ZONE,
    "partition_seconds": times.HOUR,
    "buckets": 16,
}
_COMPACTION_INTERVAL = 32
_INSTRUMENT_TYPES = dict.fromkeys(INSTRUMENT_KEY, "string")


class LiveTable(ABC):
    """A table stored under ``root``, together with its state and streaming checkpoint.

    Three settings are fixed on first use: the time ``zone`` (default UTC+8), the time span of one
    partition (``partition_seconds``, default one hour), and the number of ``buckets`` that the
    instruments are hashed into (default 16). The last two bound how much a micro-batch rewrites.
    """

    columns: dict[str, str]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone: str | None = None,
        partition_seconds: int | None = None,
        buckets: int | None = None,
    ) -> None:
        self._root = Folder(spark, root)
        settings = load_or_init_settings(
            self._root,
            _DEFAULT_SETTINGS,
            zone=zone,
            partition_seconds=partition_seconds,
            buckets=buckets,
        )
        self._zone: str = settings["zone"]
        self._partition_seconds: int = settings["partition_seconds"]
        self._buckets: int = settings.get("buckets", 1)
        self._tables = self._open_tables()
        self._table = self._tables[_TABLE]
        self._table.folder.create()
        self._rewrites = StagedOverwrites(self._root / "staging", self._tables)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start consuming a stream of tick records, resuming from the last checkpoint."""
        self._rewrites.settle()
        return start_sink(stream, self.apply, (self._root / "progress").path, **trigger)

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Update the table with the micro-batch identified by ``epoch_id``."""
        self._rewrites.settle()
        self._revise(filter_complete_keys(batch_df, TICK, self._zone), epoch_id)

    def read(self) -> DataFrame:
        """Return the current table; raise ``UnfinishedChange`` if an overwrite is incomplete."""
        self._rewrites.require_settled()
        return self._table.read().select(*self.columns)

    @abstractmethod
    def _open_tables(
        self,
    ) -> Mapping[str, UnpartitionedTable | PartitionedTable | SegmentTruncation]: ...

    @abstractmethod
    def _revise(self, ticks_df: DataFrame, epoch_id: int) -> None: ...


class LatestQuotes(LiveTable):
    """The latest record for each instrument. Timestamp ties keep the first record to arrive."""

    columns = {
        **_INSTRUMENT_TYPES,
        "datetime": "timestamp_ntz",
        "record_id": "bigint",
        **dict.fromkeys(("last_price", "volume", "open_interest"), "double"),
        **dict.fromkeys(
            ("bid_price_1", "ask_price_1", "bid_volume_1", "ask_volume_1"), "double"
        ),
    }

    def _open_tables(self) -> dict[str, UnpartitionedTable]:
        schema = build_schema(**self.columns, batch_id="bigint")
        return {_TABLE: UnpartitionedTable(self._root / _TABLE, schema)}

    def _revise(self, ticks_df: DataFrame, epoch_id: int) -> None:
        candidates_df = ticks_df.select(*self._table.schema.names).union(
            self._table.read()
        )
        latest_df = first_per_key(
            candidates_df, INSTRUMENT_KEY, (F.desc("datetime"), *ARRIVAL_ORDER)
        )
        self._rewrites.replace(_TABLE, latest_df)


class _LedgerTable(LiveTable):
    """A partitioned table with a narrow state table (the ledger) for detecting late duplicates."""

    ledger_columns: dict[str, str]
    spread_by: tuple[str, ...] = INSTRUMENT_KEY

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        super().apply(batch_df, epoch_id)
        if (epoch_id + 1) % _COMPACTION_INTERVAL == 0:
            self.compact()

    def compact(self) -> None:
        """Compact the small files that micro-batches have written to the ledger."""
        self._rewrites.settle()
        ledger = self._tables[_LEDGER]
        partition_cols = ledger.layout.columns
        segments_df, (total_rows,) = materialize_with_metrics(
            ledger.segments(), F.sum("stored_rows")
        )
        file_rows = rows_per_file(total_rows or 0)
        merge_plan = LookupTable(
            plan_target_size_merges(segments_df, partition_cols, file_rows),
            partition_cols,
        )
        if merge_plan.row_count:
            to_compact_df = merge_plan.matching(
                ledger.read(ledger.scope_of(merge_plan.gathered))
            )
            with self._rewrites.change() as stage:
                stage(_LEDGER, to_compact_df, file_rows=file_rows)

    def _partitioned(
        self, name: str, columns: dict[str, str], *sort_cols: str
    ) -> PartitionedTable:
        folder = self._root / name
        folder.create()
        layout = PartitionLayout(_PARTITION if self._buckets > 1 else [_PERIOD])
        schema = build_schema(**columns, **dict.fromkeys(layout.columns, "bigint"))
        return PartitionedTable(folder, schema, layout, sort_cols)

    def _filed(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the partition columns."""
        partition_exprs = {
            _PERIOD: times.period_number(time_col, self._partition_seconds),
            _BUCKET: F.pmod(F.xxhash64(*self.spread_by), F.lit(self._buckets)),
        }
        return df.withColumns(
            {name: partition_exprs[name] for name in self._table.layout.columns}
        )


class _WindowedTable(_LedgerTable):
    """One row per key and tumbling window, recomputed whenever a record arrives for that group."""

    # The grouping columns; the last one is the window start.
    cell: tuple[str, ...]

    @abstractmethod
    def _entries(self, ticks_df: DataFrame, epoch_id: int) -> DataFrame:
        """Return the ledger entries for a micro-batch."""

    @abstractmethod
    def _summarize(self, entries_df: DataFrame) -> DataFrame:
        """Aggregate complete groups into table rows. Exact duplicates must not affect the result."""

    def _open_tables(self) -> dict[str, PartitionedTable]:
        return {
            _TABLE: self._partitioned(_TABLE, self.columns, *reversed(self.cell)),
            _LEDGER: self._partitioned(
                _LEDGER, self.ledger_columns, self.cell[-1], "record_id"
            ),
        }

    def _revise(self, ticks_df: DataFrame, epoch_id: int) -> None:
        window_col = self.cell[-1]
        ledger = self._tables[_LEDGER]
        partition_cols = self._table.layout.columns
        entries_df, (row_count,) = materialize_with_metrics(
            self._filed(self._entries(ticks_df, epoch_id), window_col), F.count("*")
        )
        if not row_count:
            return
        affected_groups = LookupTable(
            entries_df.select(*self.cell, *partition_cols).distinct(), self.cell
        )
        affected_partitions = LookupTable(
            affected_groups.gathered.select(*partition_cols).distinct(), partition_cols
        )
        scope = ledger.scope_of(affected_groups.gathered, (window_col, window_col))
        updated_df = self._summarize(
            affected_groups.matching(ledger.read(scope)).unionByName(entries_df)
        )
        unchanged_df = affected_groups.others(
            affected_partitions.matching(self._table.read(scope.at_all_times()))
        )
        output_df = self._filed(updated_df, window_col).unionByName(unchanged_df)
        run_concurrently(
            ticks_df.sparkSession,
            lambda: ledger.append(entries_df, row_count=row_count),
            lambda: self._rewrites.replace(_TABLE, output_df),
        )


class MinuteBars(_WindowedTable):
    """One-minute OHLC bars of the last price, updated when late ticks arrive.

    ``day_volume`` is the cumulative volume at the minute's last tick, not the minute's own volume.
    """

    cell = TICK.key
    columns = {
        **_INSTRUMENT_TYPES,
        "datetime": "timestamp_ntz",
        **dict.fromkeys((*BAR_PRICES, "day_volume", "open_interest"), "double"),
        "tick_count": "bigint",
    }
    ledger_columns = {
        **_INSTRUMENT_TYPES,
        **dict.fromkeys(("datetime", "tick_time"), "timestamp_ntz"),
        **dict.fromkeys(ARRIVAL_ORDER, "bigint"),
        **dict.fromkeys(("last_price", "volume", "open_interest"), "double"),
    }

    def _entries(self, ticks_df: DataFrame, epoch_id: int) -> DataFrame:
        minute_start = times.period_start("datetime", times.MINUTE)
        return (
            ticks_df.filter(all_valid_prices("last_price"))
            .withColumns({"tick_time": F.col("datetime"), "datetime": minute_start})
            .select(*self.ledger_columns)
            .distinct()
        )

    def _summarize(self, entries_df: DataFrame) -> DataFrame:
        sort_key = F.struct("tick_time", *ARRIVAL_ORDER)
        return entries_df.groupBy(*self.cell).agg(
            F.min_by("last_price", sort_key).alias("open_price"),
            F.max("last_price").alias("high_price"),
            F.min("last_price").alias("low_price"),
            F.max_by("last_price", sort_key).alias("close_price"),
            F.max_by("volume", sort_key).alias("day_volume"),
            F.max_by("open_interest", sort_key).alias("open_interest"),
            F.countDistinct("record_id").alias("tick_count"),
        )


class FeedHealth(_WindowedTable):
    """Traffic, redelivery, missing prices and latency per gateway, exchange and five-minute window."""

    window_seconds = 5 * times.MINUTE
    spread_by = ("gateway_name", "exchange")
    cell = (*spread_by, "window_start")
    _cell_types = {
        "gateway_name": "string",
        "exchange": "string",
        "window_start": "timestamp_ntz",
    }
    columns = {
        **_cell_types,
        **dict.fromkeys(("delivered_rows", "record_count", "symbol_count"), "bigint"),
        **dict.fromkeys(("unpriced_records", "max_delay_us"), "bigint"),
    }
    ledger_columns = {
        **_cell_types,
        "symbol": "string",
        "priced": "boolean",
        **dict.fromkeys(("record_id", "delay_us", "epoch", "copies"), "bigint"),
    }

    def _entries(self, ticks_df: DataFrame, epoch_id: int) -> DataFrame:
        # The epoch distinguishes a redelivery, which counts as traffic, from a replayed micro-batch.
        return ticks_df.groupBy(
            F.coalesce("gateway_name", F.lit("")).alias("gateway_name"),
            "exchange",
            times.period_start("datetime", self.window_seconds).alias("window_start"),
            "symbol",
            all_valid_prices("last_price").alias("priced"),
            "record_id",
            times.micros_between("datetime", "local_time").alias("delay_us"),
        ).agg(
            F.lit(epoch_id).cast("bigint").alias("epoch"), F.count("*").alias("copies")
        )

    def _summarize(self, entries_df: DataFrame) -> DataFrame:
        per_symbol_df = (
            entries_df.distinct()
            .groupBy(*self.cell, "symbol", "priced")
            .agg(
                F.sum("copies").alias("copies"),
                F.countDistinct("record_id").alias("records"),
                F.max("delay_us").alias("delay_us"),
            )
        )
        return per_symbol_df.groupBy(*self.cell).agg(
            F.sum("copies").alias("delivered_rows"),
            F.sum("records").alias("record_count"),
            F.countDistinct("symbol").alias("symbol_count"),
            F.expr("sum(if(priced, 0, records)) AS unpriced_records"),
            F.max("delay_us").alias("max_delay_us"),
        )


class RecordingSessions(_LedgerTable):
    """Session windows (runs) in which an instrument's ticks are at most five minutes apart.

    New timestamps are merged into the existing runs, so a late tick can join two of them. Runs are
    partitioned by end time: on-time ticks affect only the latest partitions, and a late tick
    affects only partitions in its own bucket.
    """

    max_pause_seconds = 5 * times.MINUTE
    columns = {
        **_INSTRUMENT_TYPES,
        **dict.fromkeys(("run_start", "run_end"), "timestamp_ntz"),
        "tick_times": "bigint",
    }
    ledger_columns = {
        **_INSTRUMENT_TYPES,
        "datetime": "timestamp_ntz",
        "epoch": "bigint",
    }

    def _open_tables(self) -> dict[str, PartitionedTable | SegmentTruncation]:
        runs_table = self._partitioned(
            _TABLE, self.columns | {"epoch": "bigint"}, "run_end", *INSTRUMENT_KEY
        )
        ledger = self._partitioned(
            _LEDGER, self.ledger_columns, "datetime", *INSTRUMENT_KEY
        )
        return {
            _TABLE: runs_table,
            _EMPTIED: SegmentTruncation(runs_table),
            _LEDGER: ledger,
        }

    def _revise(self, ticks_df: DataFrame, epoch_id: int) -> None:
        ledger = self._tables[_LEDGER]
        tick_keys_df = self._filed(ticks_df.select(*TICK.key).distinct(), "datetime")
        tick_keys_df, (row_count,) = materialize_with_metrics(
            tick_keys_df, F.count("*")
        )
        if not row_count:
            return
        scope = ledger.scope_of(tick_keys_df, ("datetime", "datetime"))
        seen_keys_df = (
            ledger.read(scope).filter(F.col("epoch") < epoch_id).select(*TICK.key)
        )
        new_keys_df = tick_keys_df.join(seen_keys_df, list(TICK.key), "left_anti")
        new_keys_df = new_keys_df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        run_concurrently(
            ticks_df.sparkSession,
            lambda: ledger.append(new_keys_df, tick_keys_df, row_count),
            lambda: self._extend_runs(tick_keys_df, new_keys_df, scope, epoch_id),
        )

    def _extend_runs(
        self,
        tick_keys_df: DataFrame,
        new_keys_df: DataFrame,
        scope: ScanScope,
        epoch_id: int,
    ) -> None:
        """Merge new timestamps into the runs they may extend and overwrite the affected partitions."""
        table = self._table
        partition_cols = self._table.layout.columns
        cutoff = F.min("datetime") - times.seconds(self.max_pause_seconds)
        cutoffs = LookupTable(
            tick_keys_df.groupBy(*INSTRUMENT_KEY).agg(cutoff.alias("earliest")),
            INSTRUMENT_KEY,
        )
        is_candidate = F.expr("(run_end >= earliest) IS TRUE")
        runs_df = cutoffs.attach(table.read(self._from_then_on(scope))).filter(
            is_candidate
        )
        merged_df = materialize(
            self._filed(
                self._merge(runs_df.drop("earliest"), new_keys_df, epoch_id), "run_end"
            )
        )

        periods = F.explode(F.array_append("absorbed", F.col(_PERIOD)))
        changed_df = merged_df.filter(F.col("epoch") == epoch_id).withColumn(
            _PERIOD, periods
        )
        affected_partitions = LookupTable(
            changed_df.select(*partition_cols).distinct(), partition_cols
        )
        stored_df = table.read(table.scope_of(affected_partitions.gathered))
        unchanged_df = cutoffs.attach(stored_df, "left").filter(~is_candidate)
        output_df = merged_df.select(*table.schema.names).union(
            unchanged_df.select(*table.schema.names)
        )
        with self._rewrites.change() as stage:
            staged = stage(_TABLE, affected_partitions.matching(output_df))
            stage(
                _EMPTIED,
                self._tables[_EMPTIED].between(affected_partitions.table, staged),
            )

    def _from_then_on(self, scope: ScanScope) -> ScanScope:
        """Extend the scope to each bucket's partitions from one session gap before its earliest onward."""
        min_period_by_bucket = {
            tuple(bucket): period for period, *bucket in sorted(scope.partitions)[::-1]
        }
        lookback_periods = -(-self.max_pause_seconds // self._partition_seconds)
        dir_name_parts = (
            name.partition("=") for name in self._table.folder.child_names()
        )
        periods = [
            int(period) for col_name, _, period in dir_name_parts if col_name == _PERIOD
        ]
        return ScanScope(
            [
                (period, *bucket)
                for bucket, min_period in min_period_by_bucket.items()
                for period in periods
                if period >= min_period - lookback_periods
            ]
        )

    def _merge(
        self, runs_df: DataFrame, new_keys_df: DataFrame, epoch_id: int
    ) -> DataFrame:
        """Merge runs with new timestamps; ``absorbed`` lists the source runs' partition periods."""
        # Timestamps in one tumbling window the length of the session gap always share a run.
        new_runs = new_keys_df.groupBy(
            *INSTRUMENT_KEY, times.period_number("datetime", self.max_pause_seconds)
        )
        new_runs = new_runs.agg(
            F.min("datetime").alias("run_start"),
            F.max("datetime").alias("run_end"),
            F.count("*").alias("tick_times"),
        ).selectExpr(*self.columns, "true AS new")
        intervals_df = runs_df.withColumn("new", F.lit(False)).unionByName(
            new_runs, allowMissingColumns=True
        )

        order = SlicedOrder.of(intervals_df, INSTRUMENT_KEY, ["run_start", "new"])
        with_prior_end_df = order.running(
            intervals_df, inclusive=False, reached=MergeableAggregate.max("run_end")
        )
        continues_run = F.col("run_start") <= F.col("reached") + times.seconds(
            self.max_pause_seconds
        )
        start_marker = F.when(continues_run, None).otherwise(F.col("run_start"))
        # A run tagged with this epoch already counts the new timestamps: the micro-batch is a replay.
        added_count_sql = (
            f"if(max(epoch) <=> {epoch_id}, 0, sum(if(new, tick_times, 0)))"
        )
        return (
            order.running(
                with_prior_end_df, opened=MergeableAggregate.max(start_marker)
            )
            .groupBy(*INSTRUMENT_KEY, "opened")
            .agg(
                F.max("run_end").alias("run_end"),
                F.expr(
                    f"sum(if(new, 0, tick_times)) + {added_count_sql} AS tick_times"
                ),
                F.expr(f"max(if(new, {epoch_id}, epoch)) AS epoch"),
                F.collect_set(_PERIOD).alias("absorbed"),
            )
            .withColumnRenamed("opened", "run_start")
        )
