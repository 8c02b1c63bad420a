"""Size-based heuristics for broadcasting and partitioning. None of them triggers a Spark job."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

BROADCAST_LIMIT_SETTING = "spark.skyledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024**2
# Sorting or grouping this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 500_000

# A task reading less compressed text than this finishes too quickly to benefit from a shuffle.
_SLOW_TASK_BYTES = 1024**2


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate, which tends to be high after filters and joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame, known_bytes: int | None = None) -> bool:
    """Return whether a table's known or estimated size is within the broadcast limit."""
    limit_bytes = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return (known_bytes or estimate_size_bytes(rows)) <= int(limit_bytes)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores, with at most ``ROWS_PER_TASK`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))


def is_lopsided_scan(num_cores: int, total_bytes: int, largest_bytes: int) -> bool:
    """Return whether a scan is skewed: an unsplittable file exceeds twice the bytes per core."""
    return largest_bytes > max(_SLOW_TASK_BYTES, 2 * total_bytes / num_cores)
