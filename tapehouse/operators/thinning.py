"""Thin (downsample) tick history using price change and elapsed time thresholds.

Each tick is compared with the last *retained* tick, called the anchor, so selection is sequential.
A series too large for one task is split into slices and still thinned exactly:

1. Each slice computes a transition table that maps any incoming anchor to its outgoing anchor. The
   table is small because sequences of retained ticks with different starts converge quickly.
2. The tables of adjacent slices are composed in a tree reduction. The actual anchors are then
   propagated down the tree to every slice. No task processes more than a few tables.
3. All slices are thinned in parallel.

Only tick keys and prices are sent to Python. Other columns are joined to the retained ticks later.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.measures import all_valid_prices
from tapehouse.functions.times import MICROS_PER_SECOND
from tapehouse.operators.keyed import LookupTable
from tapehouse.operators.ordering import SLICE_COLUMN, SlicedOrder
from tapehouse.runtime import materialize
from tapehouse.schema import INSTRUMENT_KEY, TIME_ORDER, build_schema

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FAN_IN = 8
_SLICE_KEY = [*INSTRUMENT_KEY, SLICE_COLUMN]
_TICK_KEY = [*INSTRUMENT_KEY, *TIME_ORDER]
_INSTRUMENT_TYPES = dict.fromkeys(INSTRUMENT_KEY, "string")
_ANCHOR_TYPES = {
    "_anchor_time": "bigint",
    "_anchor_row": "bigint",
    "_anchor_price": "double",
}
_PREFIX_BOUND_TYPES = {"_until": "bigint", "_low": "double", "_high": "double"}

_TRANSITION_SCHEMA = build_schema(
    **_INSTRUMENT_TYPES, **{SLICE_COLUMN: "int"}, **_PREFIX_BOUND_TYPES, **_ANCHOR_TYPES
)
_ANCHOR_SCHEMA = build_schema(
    **_INSTRUMENT_TYPES, **{SLICE_COLUMN: "int"}, **_ANCHOR_TYPES
)
_COVERAGE_SCHEMA = build_schema(
    **_INSTRUMENT_TYPES, datetime="timestamp_ntz", row_id="bigint", covered="bigint"
)


def thin_ticks(
    ticks: DataFrame, max_age_seconds: int = 60, threshold_divisor: int = 1_000
) -> DataFrame:
    """Return the retained ticks with all their columns, plus a ``stands_for`` count of ticks covered.

    A tick with a valid last price is retained if the anchor is at least ``max_age_seconds`` old, or
    if the relative price change from the anchor is at least ``1 / threshold_divisor``.
    """
    rule = _ThinningRule(max_age_seconds * MICROS_PER_SECOND, threshold_divisor)
    valid_ticks = ticks.filter(all_valid_prices("last_price"))
    prices = valid_ticks.select(*_TICK_KEY, "last_price")
    order = SlicedOrder.of(prices, INSTRUMENT_KEY, TIME_ORDER)
    sliced_prices = order.assign(prices)
    if order.is_cut:
        slices = order.cut_groups(prices).groupBy(*_SLICE_KEY)
        transitions = slices.applyInArrow(
            lambda tick_slice: _compute_transitions(tick_slice, rule),
            _TRANSITION_SCHEMA,
        )
        anchors = _resolve_anchors(transitions, order.most_cuts + 1, rule)
        sliced_prices = sliced_prices.join(
            F.broadcast(materialize(anchors)), _SLICE_KEY, "left"
        )

    coverage = (
        sliced_prices.groupBy(*_SLICE_KEY)
        .applyInArrow(
            lambda tick_slice: _compute_coverage(tick_slice, rule), _COVERAGE_SCHEMA
        )
        .groupBy(*_TICK_KEY)
        .agg(F.sum("covered").alias("stands_for"))
    )
    return valid_ticks.join(LookupTable(coverage, _TICK_KEY).hinted, _TICK_KEY).select(
        *ticks.columns, "stands_for"
    )


def _resolve_anchors(
    transitions: DataFrame, max_slices: int, rule: _ThinningRule
) -> DataFrame:
    """Resolve the incoming anchor for every slice of a series except the first."""
    parent_anchors = transitions.sparkSession.range(0).to(_ANCHOR_SCHEMA)
    if max_slices > _FAN_IN:
        transitions = materialize(transitions)
    groups = transitions.withColumn(
        "_group", F.expr(f"int({SLICE_COLUMN} DIV {_FAN_IN})")
    )
    groups = groups.groupBy(*INSTRUMENT_KEY, "_group")
    if max_slices > _FAN_IN:
        composed = groups.applyInArrow(
            lambda tables: _compose_transitions(tables, rule), _TRANSITION_SCHEMA
        )
        parent_anchors = materialize(
            _resolve_anchors(composed, -(-max_slices // _FAN_IN), rule)
        )
    return groups.cogroup(parent_anchors.groupBy(*_SLICE_KEY)).applyInArrow(
        lambda tables, incoming_anchor: _propagate_anchors(
            tables, incoming_anchor, rule
        ),
        _ANCHOR_SCHEMA,
    )


@dataclass(frozen=True)
class _ThinningRule:
    max_age_us: int
    one_part_in: int

    def moved(self, anchor_price, price):
        return self.one_part_in * np.abs(price - anchor_price) >= np.abs(anchor_price)

    def displaces(self, anchor: dict, time, price):
        is_expired = time - anchor["_anchor_time"] >= self.max_age_us
        return is_expired | self.moved(anchor["_anchor_price"], price)

    def handed_on(self, anchors: dict, table: dict) -> dict:
        """Map each incoming anchor to its outgoing anchor using a slice's transition table.

        If a prefix replaces an anchor, every longer prefix does too, so a binary search finds the
        first one. An anchor that no prefix replaces is returned unchanged.
        """
        num_rows = len(table["_until"])
        first = np.zeros(len(anchors["_anchor_time"]), np.int64)
        for power in reversed(range(num_rows.bit_length())):
            last = np.minimum(first + (1 << power), num_rows) - 1
            price_bounds = np.stack([table["_low"][last], table["_high"][last]])
            is_replaced = self.displaces(
                anchors, table["_until"][last], price_bounds
            ).any(axis=0)
            first = np.where(is_replaced, first, last + 1)
        return {
            name: np.where(
                first < num_rows, table[name].take(first, mode="clip"), anchors[name]
            )
            for name in _ANCHOR_TYPES
        }

    def successors(self, times: np.ndarray, prices: np.ndarray) -> np.ndarray:
        """Return the next retained index for each tick as anchor, or the tick count if there is none.

        Uses vectorized binary lifting over a sparse table of minimum and maximum prices to skip
        ranges that stay within the price threshold.
        """
        next_idx = np.arange(1, len(times) + 1)
        expiry_idx = np.searchsorted(times, times + self.max_age_us)
        levels = [(1, prices, prices)]
        while 2 * levels[-1][0] <= (expiry_idx - next_idx).max():
            width, low, high = levels[-1]
            low = np.minimum(low[:-width], low[width:])
            high = np.maximum(high[:-width], high[width:])
            levels.append((2 * width, low, high))
        for width, low, high in reversed(levels):
            idx = np.minimum(next_idx, len(low) - 1)
            within_threshold = ~self.moved(prices, low[idx]) & ~self.moved(
                prices, high[idx]
            )
            next_idx += width * (within_threshold & (next_idx + width <= expiry_idx))
        return next_idx


def _to_sorted_arrays(
    tick_slice: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a slice's timestamps, row ids and prices in time order."""
    times = tick_slice["datetime"].cast(pa.int64()).to_numpy()
    row_ids = tick_slice["row_id"].to_numpy()
    order = np.lexsort((row_ids, times))
    return (
        times[order],
        row_ids[order],
        tick_slice["last_price"].to_numpy().astype(np.float64)[order],
    )


def _compute_coverage(tick_slice: pa.Table, rule: _ThinningRule) -> pa.Table:
    """Count the ticks in a slice covered by each retained tick, including the incoming anchor."""
    times, row_ids, prices = _to_sorted_arrays(tick_slice)
    anchor = tick_slice.slice(0, 1).drop(["datetime"]).to_pylist()[0]
    start = 0
    if anchor.get("_anchor_time") is not None:
        start = int(np.append(rule.displaces(anchor, times, prices), True).argmax())

    successors = rule.successors(times, prices).tolist()
    bounds = [start]
    while bounds[-1] < len(times):
        bounds.append(successors[bounds[-1]])
    coverage = np.stack(
        [times[bounds[:-1]], row_ids[bounds[:-1]], np.diff(bounds)], axis=1
    )
    if start:
        coverage = np.vstack(
            [coverage, [anchor["_anchor_time"], anchor["_anchor_row"], start]]
        )
    return pa.table(
        {
            **{name: tick_slice[name][: len(coverage)] for name in INSTRUMENT_KEY},
            "datetime": coverage[:, 0].astype("datetime64[us]"),
            "row_id": coverage[:, 1],
            "covered": coverage[:, 2],
        }
    )


def _compute_transitions(tick_slice: pa.Table, rule: _ThinningRule) -> pa.Table:
    """Build the transition table that maps a slice's incoming anchor to its outgoing anchor.

    Each row describes a prefix of the slice by its last timestamp and its price range. The first
    row whose prefix replaces the incoming anchor gives the outgoing anchor.
    """
    times, row_ids, prices = _to_sorted_arrays(tick_slice)
    successors = rule.successors(times, prices)
    last_retained = np.where(successors < len(times), successors, np.arange(len(times)))
    while not np.array_equal(
        jump_targets := last_retained[last_retained], last_retained
    ):
        last_retained = jump_targets

    low = np.minimum.accumulate(prices)
    high = np.maximum.accumulate(prices)
    extends_bounds = np.append(
        True, (np.diff(times) > 0) | (np.diff(low) < 0) | (np.diff(high) > 0)
    )
    expiry_idx = np.searchsorted(times, times[0] + rule.max_age_us)
    candidates = np.flatnonzero(extends_bounds[: expiry_idx + 1])
    prefix_ends = candidates[np.append(np.diff(last_retained[candidates]) != 0, True)]
    return pa.table(
        {
            **{name: tick_slice[name][: len(prefix_ends)] for name in _SLICE_KEY},
            "_until": times[prefix_ends],
            "_low": low[prefix_ends],
            "_high": high[prefix_ends],
            "_anchor_time": times[last_retained[prefix_ends]],
            "_anchor_row": row_ids[last_retained[prefix_ends]],
            "_anchor_price": prices[last_retained[prefix_ends]],
        }
    )


def _split_transitions_by_part(transitions: pa.Table) -> list[dict]:
    """Return each slice's transition table in order, as arrays sorted by increasing prefix length."""
    columns = {
        name: transitions[name].to_numpy()
        for name in (SLICE_COLUMN, *_PREFIX_BOUND_TYPES, *_ANCHOR_TYPES)
    }
    order = np.lexsort(
        (-columns["_low"], columns["_high"], columns["_until"], columns[SLICE_COLUMN])
    )
    indices_by_slice = np.split(
        order, np.flatnonzero(np.diff(columns[SLICE_COLUMN][order])) + 1
    )
    return [
        {name: values[indices] for name, values in columns.items()}
        for indices in indices_by_slice
    ]


def _compose_transitions(transitions: pa.Table, rule: _ThinningRule) -> pa.Table:
    """Compose the transition tables of adjacent slices into a single table."""
    composed, *remaining_tables = _split_transitions_by_part(transitions)
    for table in remaining_tables:
        composed |= rule.handed_on(composed, table)
        if composed["_until"][-1] - composed["_until"][0] < rule.max_age_us:
            table["_low"] = np.minimum(table["_low"], composed["_low"][-1])
            table["_high"] = np.maximum(table["_high"], composed["_high"][-1])
            composed = {
                name: np.append(composed[name], table[name]) for name in composed
            }
    # A prefix with the same bounds as the previous one is never the first to replace an anchor.
    extends_bounds = np.append(
        True, np.any([np.diff(composed[name]) for name in _PREFIX_BOUND_TYPES], axis=0)
    )
    composed = {name: values[extends_bounds] for name, values in composed.items()}
    is_run_end = np.append(
        np.any([np.diff(composed[name]) for name in _ANCHOR_TYPES], axis=0), True
    )
    composed[SLICE_COLUMN] //= _FAN_IN
    return _named(
        transitions, {name: values[is_run_end] for name, values in composed.items()}
    )


def _propagate_anchors(
    transitions: pa.Table, incoming_anchor: pa.Table, rule: _ThinningRule
) -> pa.Table:
    """Propagate a group's incoming anchor, if any, through its slices."""
    anchor, slice_anchors = {
        name: incoming_anchor[name].to_numpy() for name in _ANCHOR_TYPES
    }, []
    for table in _split_transitions_by_part(transitions):
        has_anchor = len(anchor["_anchor_time"])
        slice_anchors.append({SLICE_COLUMN: table[SLICE_COLUMN][:has_anchor], **anchor})
        anchor = (
            rule.handed_on(anchor, table)
            if has_anchor
            else {n: table[n][:1] for n in anchor}
        )
    return _named(
        transitions,
        {
            n: np.concatenate([entry[n] for entry in slice_anchors])
            for n in slice_anchors[0]
        },
    )


def _named(group: pa.Table, columns: dict) -> pa.Table:
    """Build an Arrow table from ``columns``, prepending the group's instrument key."""
    key_columns = {
        name: pa.repeat(group[name][0], len(columns[SLICE_COLUMN]))
        for name in INSTRUMENT_KEY
    }
    return pa.table(key_columns | columns)
