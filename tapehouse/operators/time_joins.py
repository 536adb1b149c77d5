"""Range and as-of joins against stored time series.

Joining on the series key and filtering on time would compare every request with every row of its
series. Instead, request timestamps are unioned with the data as marker rows and sorted, and a
running aggregate summarises the rows preceding each marker. The cost is a sort plus the output
size, regardless of how skewed rows and requests are across series and time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.times import MINUTE, microseconds, period_number
from tapehouse.operators.keyed import LookupTable, first_per_key
from tapehouse.operators.ordering import (
    SlicedOrder,
    MergeableAggregate,
    count_matching_prefix,
)
from tapehouse.runtime import materialize

# Sort order of markers relative to data rows with the same timestamp.
_BEFORE, _ROW, _AFTER = -1, 0, 1
_SORT_COLUMNS = ("datetime", "_side", "row_id")

_BLOCK_ROWS = 256
_BLOCKS_PER_CHUNK = 4_096


def range_join(
    df: DataFrame, requests: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Join each request to its rows from ``range_start`` to ``range_end``, inclusive.

    Returns the columns of ``df`` with ``request_id`` and ``seq_no``, which numbers a request's
    rows from 1 by ``datetime`` and ``row_id``.
    """
    requests = requests.dropna(subset=list(series_key)).filter(
        "range_start <= range_end"
    )
    df = _prefilter_by_requests(df, requests, series_key)
    start_markers = _markers(requests, series_key, "range_start", _BEFORE)
    end_markers = _markers(requests, series_key, "range_end", _AFTER)
    order, numbered_rows = _add_row_positions(
        df, start_markers.union(end_markers), series_key
    )
    spans = (
        numbered_rows.filter(F.col("_side") != _ROW)
        .groupBy(*series_key, F.col("row_id").alias("request_id"))
        .agg(
            (F.min("_position") + 1).alias("_first"), F.max("_position").alias("_last")
        )
    )
    return _join_by_position(numbered_rows, spans, order).selectExpr(
        "request_id", "_position - _first + 1 AS seq_no", *df.columns
    )


def flag_in_ranges(
    df: DataFrame, ranges: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Add an ``in_range`` flag for rows within any range of their series, bounds inclusive."""
    start_markers = (
        ranges.dropna(subset=list(series_key))
        .filter("range_start <= range_end")
        .groupBy(*series_key, F.col("range_start").alias("datetime"))
        .agg(F.max("range_end").alias("_end"), F.lit(_BEFORE).alias("_side"))
    )
    merged = df.withColumn("_side", F.lit(_ROW)).unionByName(
        start_markers, allowMissingColumns=True
    )
    return (
        SlicedOrder.of(merged, series_key, _SORT_COLUMNS)
        .running(merged, _reach=MergeableAggregate.max("_end"))
        .filter(F.col("_side") == _ROW)
        .selectExpr(*df.columns, "(datetime <= _reach) IS TRUE AS in_range")
    )


def lookback_join(
    df: DataFrame, requests: DataFrame, series_key: Sequence[str], count: int
) -> DataFrame:
    """Join each request to the last ``count`` rows strictly before ``range_start``, of any age.

    Rows are first deduplicated by series and timestamp, keeping the lowest ``row_id``. Returns the
    columns of ``df`` with ``request_id`` and ``rows_back``, which is 1 for the latest row.
    """
    requests = requests.dropna(subset=[*series_key, "range_start"])
    cutoffs = requests.groupBy(*series_key).agg(F.max("range_start").alias("_until"))
    df = LookupTable(cutoffs, series_key).prefilter(df, F.expr("datetime < _until"))
    df = materialize(first_per_key(df, ["datetime", *series_key]))
    order, numbered_rows = _add_row_positions(
        df, _markers(requests, series_key, "range_start", _BEFORE), series_key
    )
    spans = numbered_rows.filter(F.col("_side") != _ROW).selectExpr(
        *series_key,
        "row_id AS request_id",
        f"greatest(_position - {count - 1}, 1) AS _first",
        "_position AS _last",
    )
    return _join_by_position(numbered_rows, spans, order).selectExpr(
        "request_id", "int(_last - _position + 1) AS rows_back", *df.columns
    )


def asof_join(
    probes: DataFrame,
    df: DataFrame,
    series_key: Sequence[str],
    asof_time: Column,
    probe_id: str,
) -> DataFrame:
    """Add a ``latest`` struct to each probe with its series' last row at or before ``asof_time``.

    Timestamp ties are broken by the lowest ``row_id``. ``latest`` is null if no row matches.
    """
    all_markers = probes.select(
        *series_key,
        asof_time.alias("datetime"),
        F.lit(_AFTER).alias("_side"),
        F.col(probe_id).alias("row_id"),
        F.struct(*probes.columns).alias("_probe"),
    )
    has_join_keys = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*series_key, "datetime"))
    )
    markers = all_markers.filter(has_join_keys)

    values = F.struct(*(name for name in df.columns if name not in series_key)).alias(
        "values"
    )
    candidates = _prefilter_asof_candidates(df, markers, series_key).select(
        *series_key,
        "datetime",
        F.lit(_ROW).alias("_side"),
        "row_id",
        F.struct("datetime", values).alias("_candidate"),
    )
    merged = candidates.unionByName(markers, allowMissingColumns=True)
    joined_probes = (
        SlicedOrder.of(merged, series_key, _SORT_COLUMNS)
        .running(merged, _newest=MergeableAggregate.max("_candidate"))
        .filter(F.col("_side") == _AFTER)
        .select("_probe.*", F.col("_newest.values").alias("latest"))
    )
    null_key_probes = all_markers.filter(~has_join_keys).select("_probe.*")
    return joined_probes.unionByName(null_key_probes, allowMissingColumns=True)


def _prefilter_by_requests(
    df: DataFrame, requests: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Filter out rows outside the requested ranges during the scan to reduce the sort input.

    The filter is exact if the requests can be broadcast. Otherwise it uses each series' outer bounds.
    """
    ranges = LookupTable(
        requests.select(*series_key, "range_start", "range_end"), series_key
    )
    if not ranges.is_small:
        outer_bounds = ranges.table.groupBy(*series_key).agg(
            F.min("range_start").alias("_from"), F.max("range_end").alias("_to")
        )
        return materialize(
            LookupTable(outer_bounds, series_key).prefilter(
                df, F.expr("datetime BETWEEN _from AND _to")
            )
        )

    running_max_end = F.max("range_end").over(
        Window.partitionBy(*series_key).orderBy("range_start")
    )
    sorted_ranges = (
        ranges.table.withColumn("reach", running_max_end)
        .groupBy(*series_key)
        .agg(
            F.sort_array(F.collect_set(F.struct("range_start", "reach"))).alias(
                "sorted"
            )
        )
        .selectExpr(
            *series_key, "sorted.range_start AS _starts", "sorted.reach AS _reaches"
        )
    )
    joined = df.join(F.broadcast(sorted_ranges), list(series_key))
    joined = count_matching_prefix(
        joined,
        "_starts",
        ranges.row_count,
        lambda start: start <= F.col("datetime"),
        "_begun",
    )
    return materialize(
        joined.filter("datetime <= get(_reaches, _begun - 1)").select(*df.columns)
    )


def _prefilter_asof_candidates(
    df: DataFrame, markers: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Reduce each minute to its last row before shuffling, unless a marker splits that minute.

    Series without markers, and rows after a series' last marker, are filtered out during the scan.
    """
    cutoffs = LookupTable(
        markers.groupBy(*series_key).agg(F.max("datetime").alias("_until")), series_key
    )
    df = cutoffs.prefilter(df, F.expr("datetime <= _until"))
    minute = period_number("datetime", MINUTE)
    is_minute_end = period_number(F.col("datetime") + microseconds(1), MINUTE) != minute
    split_minutes = markers.filter(~is_minute_end).select(
        *series_key, minute.alias("_minute"), F.lit(True).alias("_divided")
    )
    bucketed_rows = (
        LookupTable(split_minutes.distinct(), [*series_key, "_minute"])
        .attach(df.withColumn("_minute", minute), "left")
        .withColumn("_exact", F.when(F.col("_divided"), F.col("datetime")))
    )
    latest_rows = first_per_key(
        bucketed_rows,
        ["_minute", "_exact", *series_key],
        (F.desc("datetime"), "row_id"),
    )
    return materialize(latest_rows.select(*df.columns))


def _markers(
    requests: DataFrame, series_key: Sequence[str], time_column: str, side: int
) -> DataFrame:
    return requests.selectExpr(
        *series_key,
        f"{time_column} AS datetime",
        f"{side} AS _side",
        "request_id AS row_id",
    )


def _add_row_positions(
    df: DataFrame, markers: DataFrame, series_key: Sequence[str]
) -> tuple[SlicedOrder, DataFrame]:
    """Union rows with markers and add ``_position``, the running count of data rows per series."""
    merged = df.withColumn("_side", F.lit(_ROW)).unionByName(
        markers, allowMissingColumns=True
    )
    order = SlicedOrder.of(merged, series_key, _SORT_COLUMNS)
    is_data_row = (F.col("_side") == _ROW).cast("int")
    return order, materialize(
        order.running(merged, _position=MergeableAggregate.sum(is_data_row))
    )


def _join_by_position(
    numbered_rows: DataFrame, spans: DataFrame, order: SlicedOrder
) -> DataFrame:
    """Join each span with the rows at positions ``_first`` to ``_last``, block by block.

    For very large series, spans are first split into chunks and repartitioned so that no single
    task explodes all blocks of a request.
    """
    first_block = f"_first DIV {_BLOCK_ROWS}"
    last_block = f"_last DIV {_BLOCK_ROWS}"
    chunks = spans.filter("_first <= _last").selectExpr(
        "*",
        f"explode(sequence({first_block}, {last_block}, {_BLOCKS_PER_CHUNK})) AS _stretch",
    )
    if order.is_cut:
        chunks = chunks.repartition("request_id", "_stretch")
    chunk_end = f"least(_stretch + {_BLOCKS_PER_CHUNK - 1}, {last_block})"
    blocks = chunks.selectExpr(
        *spans.columns, f"explode(sequence(_stretch, {chunk_end})) AS _block"
    )
    join_keys = [*order.keys, "_block"]
    return (
        numbered_rows.filter(F.col("_side") == _ROW)
        .withColumn("_block", F.expr(f"_position DIV {_BLOCK_ROWS}"))
        .join(LookupTable(blocks, join_keys).hinted, join_keys)
        .filter("_position BETWEEN _first AND _last")
    )
