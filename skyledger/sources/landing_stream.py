"""Streaming source for the landing zone, using the same file listing logic as batch loads.

Spark's built-in file stream source skips empty files and paths with a component that starts
with ``_`` or ``.``. It also keeps every path that it has seen in driver memory.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from skyledger.sources.file_tasks import LISTING_SCHEMA, list_folder_dates, list_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class _LandingZoneStreamReader(DataSourceStreamReader):
    """Produces one micro-batch per poll, with one partition per date folder."""

    root: str
    leading_part: str

    def initialOffset(self) -> dict[str, int]:
        return {"polled_at": 0}

    def latestOffset(self) -> dict[str, int]:
        return {"polled_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(day)
            for day in list_folder_dates(self.root, self.leading_part)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield list_folder(self.root, self.leading_part, partition.value)


class LandingZoneSource(DataSource):
    """File listing source. Options: ``root`` and ``leading_part`` (the date folders' prefix)."""

    @classmethod
    def name(cls) -> str:
        return "landing_zone"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: object) -> _LandingZoneStreamReader:
        return _LandingZoneStreamReader(
            self.options["root"], self.options["leading_part"]
        )
