"""Tapehouse: a market-data store for price bars and order-book ticks, on Spark and Parquet."""

from tapehouse.functions.times import minute_number
from tapehouse.runtime import build_session
from tapehouse.schema import BAR, TICK
from tapehouse.sources.rewrites import UnfinishedChange
from tapehouse.store.market import MarketStore
from tapehouse.store.series import InvalidRecords, SaveReport, SeriesStore

__all__ = [
    "BAR",
    "TICK",
    "InvalidRecords",
    "MarketStore",
    "SaveReport",
    "SeriesStore",
    "UnfinishedChange",
    "build_session",
    "minute_number",
]
