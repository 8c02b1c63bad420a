"""Helpers to inspect the executed plans of jobs that write output instead of returning it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_sql_executions(spark: SparkSession):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore().executionsList()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans executed in the block."""
    prior_executions = _get_sql_executions(spark)
    last_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    plans: list[str] = []
    yield plans
    newest_first = _get_sql_executions(spark).reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_id
    ):
        plans.insert(0, execution.physicalPlanDescription())


def find_operator_details(plans: list[str], operator: str) -> list[str]:
    """Return the details, including input columns and arguments, of each ``operator`` node."""
    nodes = (node.strip() for plan in plans for node in plan.split("\n\n"))
    return [
        node for node in nodes if node[:1] == "(" and node.split()[1:2] == [operator]
    ]
