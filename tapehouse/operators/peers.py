"""Find the instruments on each exchange with the most highly correlated daily returns.

An exact result requires an all-pairs comparison, done here without a row per pair. Instruments
are indexed and grouped into blocks. Each task takes a pair of blocks, streams their common days
through fixed-size matrix multiplications, and emits only the top peers for each instrument.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.measures import as_double
from tapehouse.operators.bar_studies import filter_daily_bars, select_positive_closes
from tapehouse.operators.keyed import LookupTable, top_n_per_key
from tapehouse.operators.ordering import SlicedOrder, with_lag
from tapehouse.schema import BAR, INSTRUMENT_KEY, build_schema

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANKING_DECIMALS = 6
# A variance this small relative to the sum of squares indicates catastrophic cancellation and is
# recomputed from centred values.
_CANCELLATION_THRESHOLD = 1e-4
_MAX_CELLS_PER_BATCH = 1 << 18
_CANDIDATE_SCHEMA = build_schema(
    exchange="string",
    member="bigint",
    peer="bigint",
    common_days="bigint",
    correlation="double",
).add("closeness", "double")


def correlated_peers(
    bars: DataFrame, count: int = 3, min_days: int = 20, block_size: int = 256
) -> DataFrame:
    """Return each daily series' top ``count`` peers by Pearson correlation of log returns.

    Each pair is compared over the days on which both have a return. At least ``min_days`` common
    days are required, and neither series' returns may be constant over them. Ties at six decimal
    places are broken by ascending symbol.
    """
    bars = filter_daily_bars(bars)
    bar_counts = bars.groupBy(*INSTRUMENT_KEY).count()
    eligible = bar_counts.filter(F.col("count") > min_days).drop("count")
    indexed = SlicedOrder.of(eligible, ["exchange"], ["symbol"]).number(
        eligible, "member"
    )
    instrument_lookup = LookupTable(indexed, INSTRUMENT_KEY)

    lagged_closes = with_lag(
        select_positive_closes(bars),
        BAR.series,
        ["datetime"],
        sized_like=bars,
        close_before="close_price",
    ).filter("close_before IS NOT NULL")
    return_entry = F.struct(
        (F.col("member") % block_size).alias("slot"),
        F.log(as_double("close_price") / as_double("close_before")).alias("value"),
    )
    block_returns = (
        instrument_lookup.attach(lagged_closes)
        .groupBy("exchange", "datetime", F.expr(f"member DIV {block_size} AS block"))
        .agg(F.collect_list(return_entry).alias("returns"))
    )
    other_block_returns = block_returns.withColumnsRenamed(
        {"block": "other_block", "returns": "other_returns"}
    )

    def correlate_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        exchange, block, other_block = (part.as_py() for part in key)
        moments = reduce(
            _merge, (_compute_moments(batch, block_size) for batch in batches)
        )
        correlation = _compute_correlation(moments, min_days)
        offset = block * block_size
        other_offset = other_block * block_size
        if block == other_block:
            np.fill_diagonal(correlation, np.nan)
        else:
            yield _select_top_peers(
                exchange, other_offset, offset, correlation.T, moments.days.T, count
            )
        yield _select_top_peers(
            exchange, offset, other_offset, correlation, moments.days, count
        )

    candidates = (
        block_returns.join(other_block_returns, ["exchange", "datetime"])
        .filter("block <= other_block")
        .drop("datetime")
        .groupBy("exchange", "block", "other_block")
        .applyInArrow(correlate_blocks, _CANDIDATE_SCHEMA)
    )
    top_peers = top_n_per_key(
        candidates,
        ["exchange", "member"],
        (F.desc("closeness"), "peer"),
        count,
        "rank_no",
    )
    peer_symbols = instrument_lookup.table.withColumnsRenamed(
        {"member": "peer", "symbol": "peer_symbol"}
    )
    return (
        top_peers.join(instrument_lookup.table, ["exchange", "member"])
        .join(peer_symbols, ["exchange", "peer"])
        .select(*INSTRUMENT_KEY, "rank_no", "peer_symbol", "common_days", "correlation")
    )


class _Moments(NamedTuple):
    """Pairwise counts, means and sums of centred products over common days for two blocks."""

    days: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray


def _to_dense_matrix(entries: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Convert a block's returns to a dense day-by-instrument matrix and a 0/1 presence mask."""
    flat_entries = entries.flatten()
    indices = (
        entries.value_parent_indices().to_numpy(),
        flat_entries.field("slot").to_numpy(),
    )
    values, mask = np.zeros((2, len(entries), size))
    values[indices], mask[indices] = flat_entries.field("value").to_numpy(), 1
    return values, mask


def _compute_moments(batch: pa.RecordBatch, size: int) -> _Moments:
    """Compute pairwise moments for one batch of days. Constant returns get exactly zero variance."""
    x, mask_x = _to_dense_matrix(batch["returns"], size)
    y, mask_y = _to_dense_matrix(batch["other_returns"], size)
    days = mask_x.T @ mask_y
    sum_sq_x = (x * x).T @ mask_y
    sum_sq_y = mask_x.T @ (y * y)
    mean_x = x.T @ mask_y / np.maximum(days, 1)
    mean_y = mask_x.T @ y / np.maximum(days, 1)
    xx = sum_sq_x - days * mean_x**2
    yy = sum_sq_y - days * mean_y**2
    xy = x.T @ y - days * mean_x * mean_y

    is_unstable = (days > 1) & (
        (xx < _CANCELLATION_THRESHOLD * sum_sq_x)
        | (yy < _CANCELLATION_THRESHOLD * sum_sq_y)
    )
    unstable_pairs = np.argwhere(is_unstable).T
    for i, j in np.array_split(
        unstable_pairs, 1 + is_unstable.sum() * len(x) // _MAX_CELLS_PER_BATCH, axis=1
    ):
        common_mask = mask_x[:, i] * mask_y[:, j]
        mean_x[i, j], dx = _center_columns(x[:, i], common_mask)
        mean_y[i, j], dy = _center_columns(y[:, j], common_mask)
        xx[i, j], yy[i, j], xy[i, j] = (
            product.sum(axis=0) for product in (dx * dx, dy * dy, dx * dy)
        )
    return _Moments(days, mean_x, mean_y, xx, yy, xy)


def _center_columns(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's mean and deviations over the entries where ``mask`` is 1.

    Constant columns have deviations of exactly zero.
    """
    shift = values[mask.argmax(axis=0), np.arange(values.shape[1])]
    means = shift + ((values - shift) * mask).sum(axis=0) / mask.sum(axis=0)
    return means, (values - means) * mask


def _merge(a: _Moments, b: _Moments) -> _Moments:
    """Merge the moments of two disjoint sets of days (Chan, Golub and LeVeque, 1979)."""
    days = a.days + b.days
    b_fraction = b.days / np.maximum(days, 1)
    dx = b.mean_x - a.mean_x
    dy = b.mean_y - a.mean_y
    weight = a.days * b_fraction
    return _Moments(
        days,
        a.mean_x + dx * b_fraction,
        a.mean_y + dy * b_fraction,
        a.xx + b.xx + dx * dx * weight,
        a.yy + b.yy + dy * dy * weight,
        a.xy + b.xy + dx * dy * weight,
    )


def _compute_correlation(moments: _Moments, min_days: int) -> np.ndarray:
    """Compute pairwise correlations, with NaN for too few common days or zero variance."""
    is_valid = (moments.days >= min_days) & (moments.xx > 0) & (moments.yy > 0)
    denominator = np.sqrt(np.where(is_valid, moments.xx * moments.yy, np.nan))
    return np.clip(moments.xy / denominator, -1, 1)


def _select_top_peers(
    exchange: str,
    member_offset: int,
    peer_offset: int,
    correlation: np.ndarray,
    common_days: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Select the top ``count`` peers for each row of the correlation matrix.

    Instruments are indexed in symbol order, so the stable sort breaks ties by symbol.
    """
    scores = correlation.round(_RANKING_DECIMALS)
    top_columns = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    row_indices, ranks = np.nonzero(
        ~np.isnan(np.take_along_axis(scores, top_columns, axis=1))
    )
    indices = row_indices, top_columns[row_indices, ranks]
    return pa.record_batch(
        {
            "exchange": pa.repeat(exchange, len(row_indices)),
            "member": member_offset + indices[0],
            "peer": peer_offset + indices[1],
            "common_days": common_days[indices].astype(np.int64),
            "correlation": correlation[indices],
            "closeness": scores[indices],
        }
    )
