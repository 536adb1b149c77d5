"""Spark session setup, shared scratch space and checkpoints that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning does not affect results."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A save runs about fifteen short jobs, so per-job planning and codegen overhead matters.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("tapehouse").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which all executors must be able to access.

    Uses the session's ``spark.checkpoint.dir``, or else the SparkContext's checkpoint directory.
    Only a local session may leave both unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tapehouse-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that the result no longer depends on its source."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and return it with numeric aggregates observed in the same job."""
    observation_name = uuid.uuid4().hex
    observed_df = df.observe(observation_name, *aggregates)
    materialized_df = materialize(observed_df)
    # Read metrics from the QueryExecution; an Observation would wait on Spark's event queue.
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return materialized_df, [metrics.get(index) for index in range(len(aggregates))]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        # Each action needs its own copy of the local properties, which hold the SQL execution ID.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
