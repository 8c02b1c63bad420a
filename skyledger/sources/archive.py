"""Restore source files from their archived lines so that loads can be run on them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from skyledger.functions.expressions import literal
from skyledger.sources import file_tasks
from skyledger.sources.filesystem import Folder
from skyledger.sources.landing import LandingZone, folder_date_expr

LINES_PER_CHUNK = 4096
_HAS_PATH_TRAVERSAL = (
    r"contains(source_file, '..') AND source_file RLIKE r'(?:\A|/)\.\.(?:/|\z)'"
)


def restore_files(lines_df: DataFrame, root: Folder) -> None:
    """Write ``(source_file, line_no, line_text)`` as files under ``root``, gzipping ``.gz`` files.

    Gzip members can be concatenated, so a large file is sorted and compressed in parallel chunks
    and only its compressed bytes pass through the task that writes it. A Python worker holds the
    text of one chunk at a time.
    """
    error_expr = "raise_error('path leaves the landing zone: ' || source_file)"
    chunks_df = (
        lines_df.selectExpr(
            f"if({_HAS_PATH_TRAVERSAL}, {error_expr}, source_file) AS source_file",
            f"line_no div {LINES_PER_CHUNK} AS chunk_no",
            "line_no",
            "binary(line_text) AS line",
        )
        .groupBy("source_file", "chunk_no")
        .applyInArrow(
            file_tasks.pack_chunk, "source_file string, chunk_no bigint, content binary"
        )
    )
    (
        chunks_df.repartition("source_file")
        .sortWithinPartitions("source_file", "chunk_no")
        .mapInArrow(
            partial(file_tasks.write_chunks, root=root.location), "source_file string"
        )
        .write.format("noop")
        .mode("append")
        .save()
    )


def restore_flight_files(lines_df: DataFrame, landing: LandingZone) -> None:
    """Restore only flight files, so that unrelated paths cannot interfere with the restore."""
    is_flight_file = f"{folder_date_expr('source_file', landing.prefix)} IS NOT NULL"
    restore_files(lines_df.where(is_flight_file), landing.root)


def restore_file(lines_df: DataFrame, root: Folder, name: str) -> str:
    """Write ``(line_no, line_text)`` as one file, empty if there are no lines; return its path."""
    restore_files(lines_df.selectExpr(f"{literal(name)} AS source_file", "*"), root)
    root.touch(name)
    return root / name


def restore_csv(df: DataFrame, root: Folder, name: str) -> str:
    """Write rows as CSV with a header, preserving values exactly; return the path."""
    df.write.csv(
        root / name,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return root / name
