from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapehouse import MarketStore, build_session
from tapehouse.operators.keyed import BROADCAST_BYTES_KEY
from tapehouse.operators.ordering import SLICE_ROWS_KEY
from tapehouse.plans.catalog import JOBS
from tapehouse.plans.expected import expected_sql
from tests.awkward_tables import write_edge_case_tables
from tests.compare import run_sql

SAMPLE_DATA_ENV_VAR = "TEST_DATA_DIR"


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_is_job_comparison)


def _is_job_comparison(item: pytest.Item) -> bool:
    return item.get_closest_marker("job_comparison") is not None


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A session in a daylight saving time zone, to expose any reliance on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded(spark) -> SparkSession:
    """A session that forces large-data code paths: groups are sliced and broadcast joins are off."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_KEY, "7")
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "crowded"])
def any_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if SAMPLE_DATA_ENV_VAR not in os.environ:
        pytest.skip(f"{SAMPLE_DATA_ENV_VAR} is not set")
    return str(Path(os.environ[SAMPLE_DATA_ENV_VAR]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> MarketStore:
    return MarketStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session", autouse=True)
def job_outcomes(request):
    """Start the selected job comparisons early, since one small Spark job leaves most cores idle.

    Other tests run concurrently, so they must not patch shared objects.
    """
    cases = [
        item.callspec.params
        for item in filter(_is_job_comparison, request.session.items)
    ]
    get_fixture, setups = request.getfixturevalue, {}
    if cases:
        setups["awkward"] = get_fixture("crowded"), get_fixture("awkward_dir")
        if SAMPLE_DATA_ENV_VAR in os.environ:
            setups["sample"] = get_fixture("spark").newSession(), get_fixture(
                "sample_dir"
            )

    def run_case(job: str, tables: str):
        session, data_dir = setups[tables]
        return JOBS[job](session, data_dir).toArrow(), run_sql(
            expected_sql(job), data_dir
        )

    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["tables"]): pool.submit(run_case, **case)
        for case in cases
        if case["tables"] in setups
    }
    pool.shutdown(cancel_futures=True)
