"""Test that sliced windows match plain windows and split skewed groups evenly."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapehouse.operators.ordering import (
    SLICE_COLUMN,
    SlicedOrder,
    MergeableAggregate,
    add_global_row_number,
    with_bounded_window,
)
from tapehouse.sources.sequences import write_sequence
from tests.builders import list_data_files, values


@pytest.fixture(scope="module")
def rows(crowded):
    """Return one large group and several small ones, with long runs of null values."""
    return crowded.range(400).selectExpr(
        "if(id % 3 > 0, 'hot', string(id % 60)) AS name",
        "id * 37 % 401 AS position",
        "if(position % 100 < 40, NULL, hash(id) % 3) AS value",
    )


@pytest.fixture(scope="module")
def order(rows):
    return SlicedOrder.of(rows, ["name"], ["position"])


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_plain_window(rows, order, inclusive, backwards):
    aggregates = {
        name: getattr(MergeableAggregate, name)("value")
        for name in ("sum", "product", "min", "max")
    }
    frame = (
        Window.partitionBy("name")
        .orderBy(F.desc("position") if backwards else "position")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    expected = rows.withColumns(
        {name: agg.aggregate("value").over(frame) for name, agg in aggregates.items()}
    )
    actual = order.running(rows, inclusive=inclusive, backwards=backwards, **aggregates)
    assert order.is_cut and values(actual, *expected.columns) == values(expected)


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (20, 9)])
def test_bounded_window_spans_slice_boundaries(rows, before, after):
    def collect_neighbours(df, window):
        frame = window.rowsBetween(-before, after)
        return df.withColumn("around", F.collect_list("position").over(frame))

    sparse_df = rows.filter("value != 0")
    expected = collect_neighbours(
        sparse_df, Window.partitionBy("name").orderBy("position")
    )
    actual = with_bounded_window(
        sparse_df,
        ["name"],
        ["position"],
        collect_neighbours,
        before=before,
        after=after,
        sized_like=rows,
    )
    assert values(actual, *expected.columns) == values(expected)


def test_duplicate_timestamps_are_distributed_across_slices(spark):
    ticks = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS name", "7 AS time", "id"
    )
    order = SlicedOrder.of(
        ticks, ["name"], ["time", "id"], slice_rows=lambda total: 50_000
    )
    slice_sizes = order.assign(ticks).groupBy("name", SLICE_COLUMN).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 100_000
    assert slice_sizes.filter(f"name != 0 AND {SLICE_COLUMN} != 0").isEmpty()


def test_global_row_numbers_are_consecutive_across_thousands_of_slices(crowded):
    numbered_df = add_global_row_number(
        crowded.range(30_000).repartition(5), ["id"], "seq_no"
    )
    assert values(numbered_df) == [(number, number + 1) for number in range(30_000)]


def test_sequence_files_sorted_by_name_preserve_row_order(spark, tmp_path):
    write_sequence(
        spark.range(300_000).repartition(5), ["id"], str(tmp_path / "sequence")
    )
    parts = [pq.ParquetFile(file).read() for file in sorted(list_data_files(tmp_path))]
    records = [record for part in parts for record in part.to_pylist()]
    assert len(parts) > 1
    assert records == [
        {"id": number, "seq_no": number + 1} for number in range(300_000)
    ]
