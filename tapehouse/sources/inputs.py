"""Schemas and readers for the input tables of the built-in jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapehouse.schema import BAR, KINDS, TICK, DatasetKind, build_schema
from tapehouse.sources.scopes import ScanScope

_MAX_COLLECTED_EXCHANGES = 200
_REQUEST_TYPES = {
    "request_id": "bigint",
    "kind": "string",
    "symbol": "string",
    "exchange": "string",
    "bar_interval": "string",
}

SCHEMAS = {
    **{kind.table: kind.stored_schema() for kind in KINDS},
    **{kind.overview_table: kind.overview_schema(count_type="int") for kind in KINDS},
    **{kind.feed_table: kind.feed_schema() for kind in KINDS},
    "load_requests": build_schema(
        **_REQUEST_TYPES,
        range_start="timestamp_ntz",
        range_end="timestamp_ntz",
        utc_offset_minutes="int",
    ),
    "delete_requests": build_schema(**_REQUEST_TYPES),
    "bar_file_lines": build_schema(line_id="bigint", file_name="string", line="string"),
    "exchanges": build_schema(exchange="string", time_zone="string"),
    "trading_sessions": build_schema(
        session_id="bigint",
        exchange="string",
        trading_day="date",
        open_time="timestamp_ntz",
        close_time="timestamp_ntz",
    ),
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema declared for table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def exchange_codes(exchanges: DataFrame) -> list[str] | DataFrame:
    """Return the exchange codes as a list, or as a DataFrame to join if too many to collect."""
    codes_df = exchanges.select("exchange").dropna()
    rows = codes_df.take(_MAX_COLLECTED_EXCHANGES + 1)
    return (
        [row.exchange for row in rows]
        if len(rows) <= _MAX_COLLECTED_EXCHANGES
        else codes_df
    )


@dataclass(frozen=True)
class InputTables:
    """Reader for input tables, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, f"{self.folder}/{name}.parquet")

    def rows(self, kind: DatasetKind) -> DataFrame:
        return self.table(kind.table)

    def source(
        self, kind: DatasetKind
    ) -> Callable[[DataFrame, tuple[str, str]], DataFrame]:
        """Return a reader that pushes series and time range filters down to the scan."""

        def read_series(series_df: DataFrame, time_range: tuple[str, str]) -> DataFrame:
            scope = ScanScope.covering(series_df, kind.partition_columns, time_range)
            return scope.narrow(self.rows(kind), kind.partition_columns, "datetime")

        return read_series

    def bars(self) -> DataFrame:
        return self.rows(BAR)

    def ticks(self) -> DataFrame:
        return self.rows(TICK)

    def feed(self, kind: DatasetKind) -> DataFrame:
        return self.table(kind.feed_table)

    def overview(self, kind: DatasetKind) -> DataFrame:
        return self.table(kind.overview_table).to(kind.overview_schema())

    def exchange_codes(self) -> list[str] | DataFrame:
        return exchange_codes(self.table("exchanges"))
