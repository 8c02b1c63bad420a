"""Replay stored rows through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack, closing

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.expressions import named_columns
from skyledger.operators.scratch import write_with_metrics, create_scratch_folder
from skyledger.session import run_concurrently

WAVES = 3
ARRIVAL_ORDER = "unix_seconds(loaded_at)"


class ReplaySource:
    """A file stream source that replays a table in waves, one ``loaded_at`` range at a time."""

    def __init__(self, rows: DataFrame, waves: int = WAVES) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = create_scratch_folder(self._spark, "feed")
        min_ts, max_ts = rows.selectExpr(
            f"min({ARRIVAL_ORDER})", f"max({ARRIVAL_ORDER})"
        ).first()
        wave_expr = f"width_bucket({ARRIVAL_ORDER}, {min_ts or 0}, {(max_ts or 0) + 1}, {waves}) - 1"
        bucketed_df = rows.select("*", *named_columns(wave=wave_expr))

        # One write per wave: a partitioned write would make each task sort all the rows it reads.
        def write_wave(wave: int) -> int:
            wave_df = bucketed_df.where(f"wave = {wave}").drop("wave")
            return write_with_metrics(
                wave_df, self._folder / f"held/{wave}", rows="count(*)"
            )["rows"]

        self._sizes = dict(
            enumerate(run_concurrently(self._spark, write_wave, range(waves)))
        )
        self._folder.make("arrived")

    def stream(self) -> DataFrame:
        """Return the released rows as a streaming DataFrame with the table's schema."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._folder / "arrived")

    def release(self, wave: int) -> None:
        """Move a wave into the stream's input directory with a single rename."""
        if self._sizes.pop(wave, 0):
            self._folder.rename(f"held/{wave}", f"arrived/{wave}")

    def close(self) -> None:
        """Delete this source's temporary copy of the rows."""
        self._folder.discard()


def drain(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    job: Callable[..., DataStreamWriter], *tables: DataFrame, waves: int = WAVES
) -> None:
    """Run ``job(*streams)`` over entire tables, restarting it between waves."""
    with ExitStack() as stack:
        sources = [
            stack.enter_context(closing(ReplaySource(table, waves))) for table in tables
        ]
        for wave in range(waves):
            for source in sources:
                source.release(wave)
            drain(job(*(source.stream() for source in sources)))
