"""Run user-supplied SQL queries against named DataFrames."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.times import storage_time_literal
from tapehouse.schema import DEFAULT_ZONE

_temp_view_lock = threading.Lock()


def run_statement(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any],
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Run ``statement`` with ``tables`` as temporary views and ``:name`` parameters bound.

    Values are bound as data and never parsed as SQL. A ``datetime`` is bound as storage time. The
    views exist only while the statement is analysed, and any session views they shadow are then
    restored. Raises ``ValueError`` if the statement is not a query.
    """
    _require_query(spark, statement)
    bound_parameters = {
        name: (
            _time_literal(spark, value, zone) if isinstance(value, datetime) else value
        )
        for name, value in parameters.items()
    }
    catalog = spark.catalog
    with _temp_view_lock:
        shadowed_views = {
            name: spark.table(name)
            for name in tables
            if catalog.tableExists(name) and catalog.getTable(name).isTemporary
        }
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            return spark.sql(statement, bound_parameters)
        finally:
            for name in tables:
                catalog.dropTempView(name)
            for name, df in shadowed_views.items():
                df.createTempView(name)


def _require_query(spark: SparkSession, statement: str) -> None:
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(statement)
    except ParseException:
        # Invalid SQL fails here with Spark's own parse error.
        plan = parser.parsePlan(statement)
        raise ValueError(
            f"only queries can be run, not {plan.nodeName()}; use save, delete or erase instead"
        ) from None


def _time_literal(spark: SparkSession, timestamp: datetime, zone: str) -> Column:
    """Convert a datetime to a ``TIMESTAMP_NTZ`` literal in storage time.

    Spark binds only literals and would treat a Python datetime as an instant in the local zone.
    """
    if timestamp.utcoffset() is not None:
        timestamp = (
            spark.range(1).select(storage_time_literal(timestamp, zone)).first()[0]
        )
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")
