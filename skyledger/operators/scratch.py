"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count
from tempfile import TemporaryDirectory
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession

from skyledger.functions.expressions import named_columns
from skyledger.sources.filesystem import WorkFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


@cache
def _local_shared_folder() -> TemporaryDirectory:
    """Return a temporary folder that is deleted when the process exits."""
    return TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary folder in local mode only."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_shared_folder().name


def create_scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """Create an empty scratch folder inside the shared folder."""
    return WorkFolder(spark, get_shared_folder(spark), label)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a write finishes, without waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def write_with_metrics(rows: DataFrame, path: str, /, **metrics: str) -> dict[str, Any]:
    """Write Parquet to a new path and return the metrics observed during the write."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        if not metrics:
            rows.write.parquet(path)
            return {}
        observation = Observation()
        rows.observe(observation, *named_columns(**metrics)).write.parquet(path)
        return observation.get


class ScratchSpace:
    """Storage for one computation's intermediate tables, deleted on exit from a ``with`` block."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = create_scratch_folder(spark, label)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def store_measuring(
        self, rows: DataFrame, /, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``store``, but also return aggregate metrics computed in the same pass."""
        path = self._folder / f"table_{next(self._numbers)}"
        observed_metrics = write_with_metrics(rows, path, **metrics)
        return (
            rows.sparkSession.read.schema(rows.schema).parquet(path),
            observed_metrics,
        )

    def store_counting(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like ``store``, but also return the row count."""
        stored_df, observed_metrics = self.store_measuring(rows, rows="count(*)")
        return stored_df, observed_metrics["rows"]

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame, truncating its lineage and giving Spark its size statistics."""
        return self.store_measuring(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics computed in the same pass."""
    return ScratchSpace(rows.sparkSession, label).store_measuring(rows, **metrics)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, keeping the files for later use."""
    return ScratchSpace(rows.sparkSession, label).store(rows)
