"""Scratch stores for the built-in jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators.overviews import compute_overview, union_bars_and_ticks
from tapehouse.runtime import run_concurrently, new_scratch_path
from tapehouse.schema import KINDS, DatasetKind
from tapehouse.sources.inputs import InputTables
from tapehouse.store.market import MarketStore


def create_empty_store(spark: SparkSession, **settings: str) -> MarketStore:
    """Create an empty store under the checkpoint directory."""
    return MarketStore(spark, new_scratch_path(spark, "store"), **settings)


def create_store_with_copied_overviews(
    inputs: InputTables, *kinds: DatasetKind
) -> MarketStore:
    """Create a store from the input rows for ``kinds``, copying their possibly stale overviews."""
    return _create_populated_store(
        inputs, kinds, {kind: inputs.overview(kind) for kind in kinds}
    )


def create_store_with_computed_overviews(
    inputs: InputTables, *kinds: DatasetKind
) -> MarketStore:
    """Create a store from the input rows for ``kinds``, computing overviews from those rows."""
    return _create_populated_store(
        inputs,
        kinds,
        {kind: compute_overview(inputs.rows(kind), kind) for kind in kinds},
    )


def create_store_with_empty_overviews(
    inputs: InputTables, *kinds: DatasetKind
) -> MarketStore:
    """Create a store from the input rows for ``kinds``, leaving the overviews empty."""
    return _create_populated_store(inputs, kinds, {})


def reopen_store(store: MarketStore) -> MarketStore:
    """Reopen the store from its root path alone, as another application would."""
    return MarketStore(store.spark, store.root)


def build_for_both_kinds(
    spark: SparkSession, build_fn: Callable[[DatasetKind], DataFrame]
) -> DataFrame:
    """Run ``build_fn`` for bars and ticks concurrently and union the results."""
    return union_bars_and_ticks(
        *run_concurrently(spark, *(partial(build_fn, kind) for kind in KINDS))
    )


def _create_populated_store(
    inputs: InputTables,
    kinds: tuple[DatasetKind, ...],
    overviews: dict[DatasetKind, DataFrame],
) -> MarketStore:
    store = create_empty_store(inputs.spark)
    run_concurrently(
        inputs.spark,
        *(partial(store.of(kind).append, inputs.rows(kind)) for kind in kinds),
        *(partial(store.of(kind).set_overview, df) for kind, df in overviews.items()),
    )
    return store
