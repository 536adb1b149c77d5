"""Compare each deterministic built-in job with its reference SQL on sample and edge-case tables.

The edge-case tables run in the ``crowded`` session, so they also cover the code paths used at scale.
"""

from __future__ import annotations

import pytest

from tapehouse.plans.catalog import JOBS
from tapehouse.plans.expected import job_names, supporting_sql
from tests.builders import values
from tests.compare import assert_same_rows, run_sql

JOBS_TESTED_SEPARATELY = {
    "compact_tables",
    "create_tables",
    "estimate_store_growth",
    "latency_quantiles",
    "predict_next_move",
    "score_bad_ticks",
}


@pytest.mark.job_comparison
@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("job", job_names())
def test_job_matches_reference_sql(request, job_outcomes, job, tables):
    request.getfixturevalue(f"{tables}_dir")
    actual, expected = job_outcomes[job, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def test_create_tables_adds_empty_tables_and_preserves_existing_data(
    spark, awkward_dir
):
    tables_by_name = {
        row.table_name: row
        for row in JOBS["create_tables"](spark, awkward_dir).collect()
    }
    bar_count = run_sql("FROM bars", awkward_dir).num_rows
    counts = {name: row.row_count for name, row in tables_by_name.items()}
    assert counts == {
        "bars": bar_count,
        "ticks": 0,
        "bar_overview": 0,
        "tick_overview": 0,
    }
    assert tables_by_name["ticks"].column_list.endswith(
        "ask_volume_5 float, local_time timestamp_ntz"
    )


def test_compaction_preserves_all_rows_in_one_file_per_series(spark, awkward_dir):
    counts = run_sql(supporting_sql("saved_row_counts"), awkward_dir).to_pylist()
    expected = sorted((*series.values(), 1) for series in counts)
    assert values(JOBS["compact_tables"](spark, awkward_dir)) == expected
