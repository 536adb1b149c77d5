"""Builders for small test DataFrames, so that tests specify only the relevant columns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapehouse.schema import DatasetKind

START = datetime(2024, 11, 4, 9)
ALL_TIME = {"start": datetime(1990, 1, 1), "end": datetime(2090, 1, 1)}
_DEFAULT_VALUES = {
    "symbol": "A",
    "exchange": "EAST",
    "bar_interval": "1m",
    "batch_id": 1,
    "price": 1.0,
}


def at(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def series(kind: DatasetKind, **overrides: str) -> tuple[str, ...]:
    """Return the default series key with the given fields overridden."""
    return tuple((_DEFAULT_VALUES | overrides)[name] for name in kind.series)


def row(minute: float = 0, **values: object) -> dict:
    """Build a row of the default series; ``price`` maps to the close price or the last price."""
    return _DEFAULT_VALUES | {"datetime": at(minute)} | values


def table(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_stored_df(
    spark: SparkSession, kind: DatasetKind, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the stored schema, assigning row IDs in input order."""
    rows_with_ids = (
        {"row_id": row_id, kind.price: r["price"]} | r for row_id, r in enumerate(rows)
    )
    return table(spark, rows_with_ids, kind.stored_schema())


def feed(spark: SparkSession, kind: DatasetKind, rows: Iterable[dict]) -> DataFrame:
    """Build feed records with IDs in input order. Naive timestamps are interpreted as UTC+8."""

    def make_record(record_id: int, values: dict) -> dict:
        timestamp = values["datetime"]
        instant = (
            timestamp - timedelta(hours=8)
            if timestamp and not timestamp.tzinfo
            else timestamp
        )
        return (
            {"record_id": record_id, kind.price: values["price"]}
            | values
            | {"datetime": instant}
        )

    return table(
        spark, (make_record(*pair) for pair in enumerate(rows)), kind.feed_schema()
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(record) for record in selected_df.orderBy(*selected_df.columns).collect()
    ]


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))
