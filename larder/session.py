"""A Spark session tuned for the warehouse, and concurrent submission of independent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings don't affect results: every job returns the same rows on a default session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Incremental runs repeat a few hundred plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark sends listeners a plan description after every AQE update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}

_MAX_CONCURRENT_STEPS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("larder").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def concurrently(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits steps to a thread pool, so small ones don't idle the cluster.

    On exit, wait for all steps, then re-raise the first failure in submission order.
    """
    futures: list[Future] = []

    def submit(step: Callable[[], Any]) -> Future:
        futures.append(
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
        )
        return futures[-1]

    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        yield submit
    for future in futures:
        future.result()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    with concurrently(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
