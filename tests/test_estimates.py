"""Test that approximate jobs stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest

from tapehouse.operators import quality
from tapehouse.plans.data_checks import latency_quantiles
from tapehouse.plans.expected import supporting_sql
from tapehouse.plans.feed_checks import estimate_store_growth
from tests.compare import run_sql

EXACT_DELAYS_SQL = supporting_sql("recording_delays")
EXACT_KEY_COUNTS_SQL = supporting_sql("exact_key_counts")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_latency_quantiles_are_within_rank_error(spark, data_dir):
    groups = (
        latency_quantiles(spark, data_dir).orderBy("exchange", "tick_date").collect()
    )
    for actual, exact in zip(
        groups, run_sql(EXACT_DELAYS_SQL, data_dir).to_pylist(), strict=True
    ):
        delays = exact["delays"]
        counts = len(delays), sum(delay < 0 for delay in delays)
        assert actual[:4] == (exact["exchange"], exact["day"], *counts)
        assert actual.max_us == max(delays)
        for quantile, estimate in (
            (0.5, actual.p50_us),
            (0.9, actual.p90_us),
            (0.99, actual.p99_us),
        ):
            assert estimate in delays
            assert sum(delay < estimate for delay in delays) <= (
                quantile + 0.002
            ) * len(delays)
            assert sum(delay <= estimate for delay in delays) >= (
                quantile - 0.002
            ) * len(delays)


def test_latency_quantiles_handle_large_group_with_extreme_clock_skew(spark):
    ticks = spark.range(1_000_000).selectExpr(
        "'EAST' AS exchange",
        "TIMESTAMP_NTZ '2024-11-04 09:00:00' AS datetime",
        "TIMESTAMP_NTZ '9999-01-01 00:00:00' + INTERVAL '0.001001' SECOND * id AS local_time",
    )
    (actual,) = quality.latency_quantiles(ticks).collect()
    for quantile, estimate in (
        (0.5, actual.p50_us),
        (0.9, actual.p90_us),
        (0.99, actual.p99_us),
    ):
        count_above, remainder = divmod(actual.max_us - estimate, 1_001)
        assert remainder == 0 and count_above / 1_000_000 == pytest.approx(
            1 - quantile, abs=0.002
        )


def test_key_estimates_are_within_five_percent(spark, data_dir):
    groups = (
        estimate_store_growth(spark, data_dir).orderBy("kind", "exchange").collect()
    )
    for actual, exact in zip(
        groups, run_sql(EXACT_KEY_COUNTS_SQL, data_dir).to_pylist(), strict=True
    ):
        for name, value in exact.items():
            is_estimate = name.endswith("_keys") and value > 0
            assert actual[name] == (
                pytest.approx(value, rel=0.05, abs=3) if is_estimate else value
            )
