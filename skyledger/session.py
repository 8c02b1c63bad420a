"""Create a Spark session and run independent jobs in it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; they improve performance and display timestamps in UTC.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Opening a daily file costs more than writing it, so even small writes benefit from all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "skyledger") -> SparkSession:
    """Return the active session, or create one with the recommended settings."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently, so straggler tasks don't leave the cluster idle.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
