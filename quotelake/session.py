"""Helpers for creating a Spark session and running independent job steps concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep write and file-listing parallelism reasonable for small tables with many date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "quotelake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults; ``spark-submit`` sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run steps in threads that share the caller's job group, and return their results in order.

    All steps finish before the first exception is re-raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
