"""Skew-resistant window functions over ordered groups.

A window partitioned by series sends the whole series to one task, and one heavily traded
instrument can account for a third of the data. This module range-partitions such groups into
slices of similar row count and evaluates the window per slice. Running aggregates are carried
across slices, and bounded windows use overlapping slices. Results match the unsliced window.

Rows are grouped by ``keys`` and sorted ascending by ``order``. These columns must be non-null and
together should uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapehouse.runtime import materialize

SLICE_COLUMN = "_slice"
SLICE_ROWS_KEY = "spark.tapehouse.sliceRows"
MIN_SLICE_ROWS = 60_000

_MAX_SLICE_ROWS = 1_000_000
_SAMPLES_PER_SLICE = 32
_SAMPLES_PER_NEIGHBOUR = 8
# Slices grow as needed to keep the sample within this size. This caps the number of boundaries at
# about 250,000, which limits the size of every per-boundary and per-slice broadcast.
_MAX_SAMPLES = 8_000_000


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results over two row ranges can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> MergeableAggregate:
        return cls(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))

    @classmethod
    def product(cls, value: Column | str) -> MergeableAggregate:
        return cls(value, F.product, lambda a, b: F.coalesce(a * b, a, b))

    @classmethod
    def min(cls, value: Column | str) -> MergeableAggregate:
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column | str) -> MergeableAggregate:
        return cls(value, F.max, F.greatest)


@dataclass(frozen=True)
class SlicedOrder:
    """Group keys and sort order, with the slice boundaries (``cuts``) that split large groups.

    A row's slice depends only on its own columns and the materialized boundaries, so assignment is
    deterministic across task retries. Boundaries affect load balancing but never results, so they
    may be computed from a cheaper DataFrame than the one they are applied to.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    row_count: int
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_rows: Callable[[int], int] | None = None,
        row_count: int | None = None,
    ) -> SlicedOrder:
        """Compute slice boundaries for the groups in ``rows`` that are too large for one task.

        ``slice_rows`` maps the total row count to a slice size. The default size keeps all cores
        busy while fitting in task memory. Passing ``row_count`` avoids a count job.
        """
        total_rows = rows.count() if row_count is None else row_count
        return _compute_slice_boundaries(total_rows, rows, keys, order, slice_rows)

    @property
    def is_cut(self) -> bool:
        return self.most_cuts > 0

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, the zero-based slice index within each group."""
        if not self.is_cut:
            return rows.withColumn(SLICE_COLUMN, F.lit(0))
        return _assign_slices(self, rows, "left")

    def cut_groups(self, rows: DataFrame) -> DataFrame:
        """Assign slices like ``assign``, keeping only groups that span multiple slices."""
        return _assign_slices(self, rows, "inner")

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if a running aggregate would otherwise compute it twice."""
        return materialize(rows) if self.is_cut else rows

    def window(self, backwards: bool = False) -> WindowSpec:
        """Return the ordered window spec for a single slice."""
        partition_keys = (*self.keys, SLICE_COLUMN) if self.is_cut else self.keys
        return Window.partitionBy(*partition_keys).orderBy(
            *map(F.desc if backwards else F.asc, self.order)
        )

    def running(
        self,
        rows: DataFrame,
        *,
        inclusive: bool = True,
        backwards: bool = False,
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Add running aggregates within each group, in descending order if ``backwards``."""
        frame = self.window(backwards).rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1
        )
        local_aggs = {
            name: agg.aggregate(agg.value).over(frame)
            for name, agg in aggregates.items()
        }
        if not self.is_cut:
            return rows.withColumns(local_aggs)

        carry_window = (
            Window.partitionBy(*self.keys)
            .orderBy(F.desc(SLICE_COLUMN) if backwards else SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slices = self.cut_groups(rows).groupBy(*self.keys, SLICE_COLUMN)
        carry_df = slices.agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carry_aggs = [
            agg.aggregate(name).over(carry_window).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_df = materialize(
            carry_df.select(
                *self.keys, SLICE_COLUMN, F.struct(*carry_aggs).alias("_carry")
            )
        )
        merged_aggs = {
            name: agg.merge(F.col("_carry")[name], F.col(name))
            for name, agg in aggregates.items()
        }
        return (
            self.assign(rows)
            .withColumns(local_aggs)
            .join(F.broadcast(carry_df), [*self.keys, SLICE_COLUMN], "left")
            .withColumns(merged_aggs)
            .drop(SLICE_COLUMN, "_carry")
        )

    def number(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add a 64-bit row number as ``output_column``, starting at 1 in each group."""
        return self.running(rows, **{output_column: MergeableAggregate.sum(F.lit(1))})


def as_single_group(
    rows: DataFrame, order: Sequence[str], row_count: int | None = None
) -> tuple[DataFrame, SlicedOrder]:
    """Add a constant group key and return the resulting DataFrame with its ``SlicedOrder``."""
    # Use a computed key because Spark would constant-fold a literal, leaving no equi-join
    # condition for the join with the slice boundaries.
    grouped = rows.withColumn("_all", F.pmod(F.hash(order[-1]), F.lit(1)))
    return grouped, SlicedOrder.of(grouped, ["_all"], order, row_count=row_count)


def add_global_row_number(
    rows: DataFrame,
    order: Sequence[str],
    output_column: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a global row number starting at 1, distributing the work across slices."""
    grouped, sliced_order = as_single_group(rows, order, row_count)
    return sliced_order.number(grouped, output_column).drop(*sliced_order.keys)


def with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    before: int = 0,
    after: int = 0,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to add window columns over a bounded frame.

    The frame may span at most ``before`` preceding and ``after`` following rows. If ``rows`` is
    expensive to count, pass a cheaper superset as ``sized_like``.
    """
    sizing_df = rows if sized_like is None else sized_like
    sliced_order = _compute_slice_boundaries(
        sizing_df.count(), rows, keys, order, before=before, after=after
    )
    if not sliced_order.is_cut:
        return transform(rows, sliced_order.window())

    sort_key = F.struct(*order)
    slice_index = F.col(SLICE_COLUMN)
    next_slice = F.when(
        sort_key > F.get("_cuts", slice_index)["overlap_after"], slice_index + 1
    )
    previous_slice = F.when(
        sort_key <= F.get("_cuts", slice_index - 1)["overlap_until"], slice_index - 1
    )
    padded = _assign_slices(sliced_order, rows, "left", (next_slice, previous_slice))
    return (
        transform(padded, sliced_order.window())
        .filter("_copy = 0")
        .drop(SLICE_COLUMN, "_copy")
    )


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sized_like: DataFrame | None = None,
    **values: Column | str,
) -> DataFrame:
    """Add ``values`` from the previous row in each group, or null for the first row."""
    add_lag_columns = partial(_with_offset_columns, F.lag, values)
    return with_bounded_window(
        rows, keys, order, add_lag_columns, before=1, sized_like=sized_like
    )


def with_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sized_like: DataFrame | None = None,
    **values: Column | str,
) -> DataFrame:
    """Add ``values`` from the next row in each group, or null for the last row."""
    add_lead_columns = partial(_with_offset_columns, F.lead, values)
    return with_bounded_window(
        rows, keys, order, add_lead_columns, after=1, sized_like=sized_like
    )


def count_matching_prefix(
    rows: DataFrame,
    array_column: str,
    max_length: int,
    predicate: Callable[[Column], Column],
    output_column: str,
) -> DataFrame:
    """Add the count of array elements that satisfy ``predicate``. Matches must form a prefix.

    This is a binary search, unrolled so that Spark compiles it together with the broadcast join
    that supplies the array, and never copies the array into the rows.
    """
    result = rows.withColumn(output_column, F.lit(0))
    prefix_length = F.col(output_column)
    for power in reversed(range(max_length.bit_length())):
        step = 2**power
        is_match = predicate(F.get(array_column, prefix_length + (step - 1)))
        result = result.withColumn(
            output_column, prefix_length + F.when(is_match, step).otherwise(0)
        )
    # The one-element explode keeps the optimizer from inlining the steps into later filters, which
    # would double the expression size with every step.
    return result.withColumn(output_column, F.explode(F.array(output_column)))


def _with_offset_columns(
    offset_fn: Callable, values: dict, rows: DataFrame, window: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: offset_fn(value).over(window) for name, value in values.items()}
    )


def _compute_slice_boundaries(
    total_rows: int,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_rows: Callable[[int], int] | None = None,
    before: int = 0,
    after: int = 0,
) -> SlicedOrder:
    """Choose boundaries roughly one slice apart from a hash-based sample of the sort keys.

    Each boundary is the inclusive upper bound of its slice. Its overlap extends ``before`` samples
    back and ``after`` samples forward, so it covers at least that many rows on each side.
    """
    spark = rows.sparkSession
    rows_per_task = total_rows // (2 * spark.sparkContext.defaultParallelism)
    default_size = min(max(rows_per_task, MIN_SLICE_ROWS), _MAX_SLICE_ROWS)
    slice_size = slice_rows(total_rows) if slice_rows else default_size
    slice_size = int(spark.conf.get(SLICE_ROWS_KEY, str(slice_size)))
    if total_rows <= 2 * slice_size:
        return SlicedOrder(tuple(keys), tuple(order), total_rows)

    target_samples = max(_SAMPLES_PER_SLICE, _SAMPLES_PER_NEIGHBOUR * (before + after))
    samples_per_slice = max(min(target_samples, slice_size), before + 1, after)
    stride = max(slice_size // samples_per_slice, total_rows // _MAX_SAMPLES, 1)
    window = Window.partitionBy(*keys).orderBy("at")
    boundary = F.struct(
        "at",
        F.lag("at", before).over(window).alias("overlap_after"),
        F.lead("at", after).over(window).alias("overlap_until"),
    )
    has_enough_remaining = (
        F.lead("at", max(samples_per_slice // 2, after)).over(window).isNotNull()
    )
    is_boundary = (
        F.row_number().over(window) % samples_per_slice == 0
    ) & has_enough_remaining
    boundaries = materialize(
        rows.filter(F.pmod(F.xxhash64(*keys, *order), F.lit(stride)) == 0)
        .select(*keys, F.struct(*order).alias("at"))
        .distinct()
        .select(*keys, boundary.alias("cut"), is_boundary.alias("chosen"))
        .filter("chosen")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("cut")).alias("_cuts"))
    )
    max_boundaries = boundaries.selectExpr("nvl(max(size(_cuts)), 0)").first()[0]
    return SlicedOrder(
        tuple(keys), tuple(order), total_rows, boundaries, max_boundaries
    )


def _assign_slices(
    sliced_order: SlicedOrder,
    rows: DataFrame,
    how: str,
    extra_slices: Sequence[Column] = (),
) -> DataFrame:
    """Assign each row to its slice (``_copy`` 0) and replicate it to any ``extra_slices``."""
    sort_key = F.struct(*sliced_order.order)
    joined = rows.join(F.broadcast(sliced_order.cuts), list(sliced_order.keys), how)
    assigned = count_matching_prefix(
        joined,
        "_cuts",
        sliced_order.most_cuts,
        lambda boundary: boundary["at"] < sort_key,
        SLICE_COLUMN,
    )
    if not extra_slices:
        return assigned.select(*rows.columns, SLICE_COLUMN)
    slices = F.posexplode(F.array(SLICE_COLUMN, *extra_slices)).alias(
        "_copy", SLICE_COLUMN
    )
    return assigned.select(*rows.columns, slices).filter(F.isnotnull(SLICE_COLUMN))
