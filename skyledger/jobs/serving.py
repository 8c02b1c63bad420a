"""Publish the marts to an external database, where dashboards query them through stable views.

Each view points to one of two tables (blue-green deployment). A release loads the inactive table,
validates its row count, and swaps the view in one transaction, so dashboards never see a partially
written mart.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import JobFailed
from skyledger.operators.scratch import is_local_mode

URL_CONFIG_KEY = "spark.skyledger.serving.url"
_RELEASES_TABLE = "served_releases"
_MAX_COPY_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database. ``properties`` holds credentials; ``connections`` caps parallel tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(
        cls, spark: SparkSession, allow_embedded: bool = False
    ) -> JdbcDatabase:
        """The database named in ``spark.skyledger.serving.url``.

        For a rehearsal, ``allow_embedded`` gives a local session without that setting an in-memory
        Derby database. It opens no port, and only the session's own process sees it.
        """
        if url := spark.conf.get(URL_CONFIG_KEY, None):
            return cls(spark, url)
        if not (allow_embedded and is_local_mode(spark)):
            raise ValueError(
                f"set {URL_CONFIG_KEY} to a database that all executors can reach"
            )
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def read(self, table: str, partition_column: str, bounds: range) -> DataFrame:
        """Read a table or view in parallel, range-partitioned on an integer column."""
        return self.spark.read.jdbc(
            self.url,
            table,
            column=partition_column,
            lowerBound=bounds.start,
            upperBound=bounds.stop,
            numPartitions=self.connections,
            properties=dict(self.properties),
        )

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _value(self, query: str) -> str | None:
        with self._transaction() as statement:
            result = statement.executeQuery(query)
            return result.getString(1) if result.next() else None

    def _live_table(self, view_name: str) -> str | None:
        with self._transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            stored_name = (
                _RELEASES_TABLE.upper()
                if metadata.storesUpperCaseIdentifiers()
                else _RELEASES_TABLE
            )
            if not metadata.getTables(None, None, stored_name, None).next():
                columns = "view_name VARCHAR(128) PRIMARY KEY, table_name VARCHAR(128)"
                statement.execute(f"CREATE TABLE {_RELEASES_TABLE} ({columns})")
        return self._value(
            f"SELECT table_name FROM {_RELEASES_TABLE} WHERE view_name = '{view_name}'"
        )

    def _copy(self, df: DataFrame, table: str) -> None:
        """Overwrite ``table`` with ``df``, retrying on a row count mismatch.

        The check is needed because a task retried after committing inserts duplicate rows.
        """
        expected_count = df.count()
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        for _ in range(_MAX_COPY_ATTEMPTS):
            writer.jdbc(
                self.url, table, mode="overwrite", properties=dict(self.properties)
            )
            if int(self._value(f"SELECT count(*) FROM {table}")) == expected_count:
                return
        raise JobFailed(f"{table} did not receive exactly {expected_count} rows")

    def release(self, view_name: str, df: DataFrame) -> None:
        """Atomically publish ``df`` as ``view_name``, keeping the previous release on failure."""
        live_table = self._live_table(view_name)
        inactive_table = (
            f"{view_name}_b" if live_table == f"{view_name}_a" else f"{view_name}_a"
        )
        self._copy(df, inactive_table)
        with self._transaction() as statement:
            if live_table:
                statement.execute(f"DROP VIEW {view_name}")
                statement.execute(
                    f"DELETE FROM {_RELEASES_TABLE} WHERE view_name = '{view_name}'"
                )
            statement.execute(
                f"CREATE VIEW {view_name} AS SELECT * FROM {inactive_table}"
            )
            statement.execute(
                f"INSERT INTO {_RELEASES_TABLE} VALUES ('{view_name}', '{inactive_table}')"
            )
