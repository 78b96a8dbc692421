"""Spark session setup for the CLI, and concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Results never depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "pricelens", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that they share the cluster, and return their results.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
