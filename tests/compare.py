"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from tapehouse.sources.inputs import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, with a small tolerance for 64-bit floats only."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-10, abs_tol=1e-13)
    return value == other
