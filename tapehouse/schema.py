"""Schemas for the two kinds of market data: bars and ticks.

A *series* is all rows of one instrument (and, for bars, one interval). A row's *key* is its series
and its ``datetime``. Stored times are wall-clock times in the store's zone, called *storage time*.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

DEFAULT_ZONE = "+08:00"

# Bar duration in seconds for each supported bar_interval code.
BAR_SECONDS = {"1m": 60, "1h": 3_600, "d": 86_400, "w": 604_800}

INSTRUMENT_KEY = ("symbol", "exchange")
BOOK_LEVELS = (1, 2, 3, 4, 5)
BID_PRICES = tuple(f"bid_price_{level}" for level in BOOK_LEVELS)
ASK_PRICES = tuple(f"ask_price_{level}" for level in BOOK_LEVELS)
BID_VOLUMES = tuple(f"bid_volume_{level}" for level in BOOK_LEVELS)
ASK_VOLUMES = tuple(f"ask_volume_{level}" for level in BOOK_LEVELS)

AMOUNT_COLUMNS = ("volume", "turnover", "open_interest")
BAR_PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_MEASURES = (*AMOUNT_COLUMNS, *BAR_PRICES)
TICK_MEASURES = (
    *AMOUNT_COLUMNS,
    "last_price",
    "last_volume",
    "limit_up",
    "limit_down",
    "open_price",
    "high_price",
    "low_price",
    "pre_close",
    *BID_PRICES,
    *ASK_PRICES,
    *BID_VOLUMES,
    *ASK_VOLUMES,
)

OVERVIEW_VALUE_COLUMNS = ("overview_count", "start_time", "end_time")
MEASURE_TYPES = {"float": FloatType(), "double": DoubleType()}

# Sort keys: time order for the rows of a series, arrival order for feed records.
TIME_ORDER = ("datetime", "row_id")
ARRIVAL_ORDER = ("batch_id", "record_id")

_SQL_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    **MEASURE_TYPES,
}


def build_schema(**columns: str) -> StructType:
    """Build a schema from column names and SQL type names, without needing a session."""
    return StructType(
        [StructField(name, _SQL_TYPES[type_]) for name, type_ in columns.items()]
    )


@dataclass(frozen=True)
class DatasetKind:
    """Metadata that distinguishes bars from ticks, so that all other code can be shared."""

    name: str
    series: tuple[str, ...]
    columns: tuple[str, ...]
    measures: tuple[str, ...]
    price: str

    @property
    def key(self) -> tuple[str, ...]:
        return (*self.series, "datetime")

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return self.series[::-1]

    @property
    def table(self) -> str:
        return f"{self.name}s"

    @property
    def overview_table(self) -> str:
        return f"{self.name}_overview"

    @property
    def feed_table(self) -> str:
        return f"{self.name}_feed"

    def stored_schema(self, measure_type: str = "float") -> StructType:
        """Return the storage schema. ``row_id`` identifies a row and breaks ties within a key."""
        return build_schema(
            row_id="bigint", **self._types(measure_type, "timestamp_ntz")
        )

    def feed_schema(self, time_type: str = "timestamp") -> StructType:
        """Return the feed schema: ``datetime`` is an instant by default; measures are doubles."""
        return build_schema(
            record_id="bigint",
            batch_id="bigint",
            gateway_name="string",
            **self._types("double", time_type),
        )

    def overview_schema(self, count_type: str = "bigint") -> StructType:
        """Return the overview schema: one row per series with its row count and time range."""
        return build_schema(
            **dict.fromkeys(self.series, "string"),
            overview_count=count_type,
            start_time="timestamp_ntz",
            end_time="timestamp_ntz",
        )

    def _types(self, measure_type: str, time_type: str) -> dict[str, str]:
        type_overrides = dict.fromkeys(self.measures, measure_type)
        type_overrides.update(datetime=time_type, local_time="timestamp_ntz")
        return {name: type_overrides.get(name, "string") for name in self.columns}


BAR = DatasetKind(
    name="bar",
    series=(*INSTRUMENT_KEY, "bar_interval"),
    columns=(*INSTRUMENT_KEY, "datetime", "bar_interval", *BAR_MEASURES),
    measures=BAR_MEASURES,
    price="close_price",
)
TICK = DatasetKind(
    name="tick",
    series=INSTRUMENT_KEY,
    columns=(*INSTRUMENT_KEY, "datetime", "name", *TICK_MEASURES, "local_time"),
    measures=TICK_MEASURES,
    price="last_price",
)
KINDS = (BAR, TICK)
