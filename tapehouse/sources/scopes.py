"""Partition pruning and time-range filtering for scans of partitioned tables.

A join does not prune the table it scans, so the other side is first converted to literal
predicates. These are capped in size. Above the caps, a scope covers a superset of the required
data, and the join still selects the correct rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.measures import any_of
from tapehouse.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start_from_number,
)
from tapehouse.runtime import materialize, run_concurrently

# Collecting this many partitions still takes less driver memory than the file listing it avoids.
_MAX_PARTITIONS = 500_000
_MAX_FILTER_VALUES = 20_000
_MAX_LITERAL_PARTITIONS = 200
_MAX_HOURS = 20_000
_MAX_RANGES = 16


@dataclass(frozen=True)
class ScanScope:
    """The partitions and minute ranges to scan.

    Each partition is a tuple of values for the leading partition columns. An empty tuple matches
    all partitions, and an empty ``minutes`` matches all times. Minutes are numbered by
    ``period_number``. Ranges are inclusive and in ascending order.
    """

    partitions: Collection[tuple] = ((),)
    minutes: Sequence[tuple[Column | int, Column | int]] = ()

    @classmethod
    def covering(
        cls,
        keys_df: DataFrame,
        columns: Sequence[str],
        range_columns: tuple[str, str] | None = None,
    ) -> ScanScope:
        """Build a scope covering the partition values and optional time ranges in ``keys_df``."""
        if range_columns is None:
            return cls(_collect_partitions(keys_df, columns))
        partitions, minutes = run_concurrently(
            keys_df.sparkSession,
            lambda: _collect_partitions(keys_df, columns),
            lambda: _compute_minute_ranges(keys_df, *range_columns),
        )
        return cls(partitions, minutes)

    def at_all_times(self) -> ScanScope:
        return ScanScope(self.partitions)

    def narrow(
        self, df: DataFrame, columns: Sequence[str], time_column: str
    ) -> DataFrame:
        """Apply the scope to any table as predicates that can be pushed down to its source."""
        df = df.filter(_build_partition_predicate(columns, self.partitions))
        time_predicates = [
            (F.col(time_column) >= period_start_from_number(first, MINUTE))
            & (F.col(time_column) < period_start_from_number(last + 1, MINUTE))
            for first, last in self.minutes
        ]
        return df.filter(any_of(time_predicates)) if time_predicates else df


def prune_partitions(
    df: DataFrame, columns: Sequence[str], partitions: Collection[tuple]
) -> DataFrame:
    """Prune a scan to ``partitions``, matching on a composite key of their leading columns.

    A long list of literals would be reanalysed for every plan built on the scan and serialized with
    every task. Long lists are joined as a table instead, which triggers dynamic partition pruning.
    """
    depth = min(map(len, partitions), default=0)
    key_expr = f"concat_ws('/', {', '.join(columns[:depth])})"
    keys = ["/".join(map(str, values[:depth])) for values in partitions]
    if not depth or len(keys) <= _MAX_LITERAL_PARTITIONS:
        return df.filter(
            _build_partition_predicate([key_expr] if depth else [], list(zip(keys)))
        )
    keys_df = df.sparkSession.createDataFrame(pa.table({"_partition": keys})).coalesce(
        1
    )
    # Dynamic partition pruning requires a filter on the other side of the join. Materialize first,
    # because Spark optimizes away a filter on a local relation.
    broadcast_df = F.broadcast(materialize(keys_df).filter("length(_partition) >= 0"))
    return df.join(broadcast_df, F.expr(f"{key_expr} = _partition"), "left_semi")


def _build_partition_predicate(
    columns: Sequence[str], partitions: Collection[tuple]
) -> str:
    """Build a SQL predicate that matches at least ``partitions``.

    Strings are hex-encoded so that they need no escaping.
    """

    def build_in_clause(name: str, values: set) -> str:
        literals = (
            f"string(X'{v.encode().hex()}')" if isinstance(v, str) else v
            for v in values
        )
        return f"{name} IN ({', '.join(map(str, literals))})"

    predicates = [
        build_in_clause(name, values)
        for name, values in zip(columns, map(set, zip(*partitions)))
        if len(values) <= _MAX_FILTER_VALUES
    ]
    return " AND ".join(predicates) or str(bool(partitions))


def _collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Collect distinct partition keys, dropping trailing columns to fit ``_MAX_PARTITIONS``."""
    if not columns:
        return [()]
    keys = _collect_first_rows(
        df.select(*columns).dropna().distinct(), _MAX_PARTITIONS + 1
    )
    return (
        keys if len(keys) <= _MAX_PARTITIONS else _collect_partitions(df, columns[:-1])
    )


def _collect_first_rows(df: DataFrame, limit: int) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.limit(limit).toArrow().columns))
    )


def _compute_minute_ranges(
    df: DataFrame, start: str, end: str
) -> list[tuple[int, int]]:
    """Merge all time intervals into a few minute ranges, splitting at the largest gaps.

    With a single range, one late-arriving record would force a save to scan all later data.
    """
    valid_df = df.filter(f"{start} <= {end}")
    bounds = F.min(period_number(start, MINUTE)), F.max(period_number(end, MINUTE))
    hourly = _collect_first_rows(
        valid_df.groupBy(period_number(start, HOUR)).agg(*bounds), _MAX_HOURS + 1
    )
    if len(hourly) > _MAX_HOURS:
        return [tuple(valid_df.agg(*bounds).first())]
    if not hourly:
        return []
    _, starts, ends = zip(*sorted(hourly))
    max_ends = list(accumulate(ends, max))
    gap_indices = sorted(
        range(1, len(starts)), key=lambda i: max_ends[i - 1] - starts[i]
    )
    split_indices = [0, *sorted(gap_indices[: _MAX_RANGES - 1]), len(starts)]
    return [(starts[lo], max_ends[hi - 1]) for lo, hi in pairwise(split_indices)]
