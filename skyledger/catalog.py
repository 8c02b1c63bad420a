"""Registry of queries by name. Each query takes a SparkSession and a snapshot directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import queries as analytics
from skyledger.audits import queries as audits
from skyledger.jobs import queries as jobs
from skyledger.learning import queries as learning
from skyledger.staging import queries as staging
from skyledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (staging, jobs, audits, analytics, streaming, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
