"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapehouse.plans import (
    data_checks,
    feed_checks,
    live,
    maintenance,
    retrieval,
    steps,
    storing,
    studies,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        storing,
        retrieval,
        live,
        feed_checks,
        maintenance,
        data_checks,
        studies,
        steps,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
