"""File operations that Spark's built-in readers and writers do not support.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and fail the whole
scan on a single corrupt file. These functions run in tasks, on Arrow batches. The module is pickled
by value, so executors do not need the library installed.
"""

from __future__ import annotations

import gzip
import re
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import date
from itertools import groupby
from operator import itemgetter
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from skyledger.sources.storage import (
    create_file,
    open_file,
    list_subfolders,
    walk_files,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED_TEXT = '"[^"]*+(?:""[^"]*+)*+'
# Matches a comma and the next field, including quotes. Behaves the same in Python and Java.
FIELD_PATTERN = f',({_QUOTED_TEXT}"[^,]*+|[^,]*+)'
_ENDS_INSIDE_QUOTES = f'(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}'.encode()
# Variant for Arrow, which lacks possessive quantifiers. Matches a field and its trailing comma.
_FIELD_AND_COMMA = '("(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,]*),'
# Safe as a delimiter because this byte never occurs in valid UTF-8.
_FIELD_END = b"\xff"

FOLDER_NAME = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
FLIGHT_FILE_SUFFIX = ".csv.gz"
LISTING_SCHEMA = "source_file string, folder_date date, size bigint"
RECORD_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "folder_date": pa.date32(),
        "record_no": pa.int64(),
        "line": pa.string(),
        "header_columns": pa.int32(),
        "missing_columns": pa.string(),
        "positions": pa.list_(pa.int32()),
        "damage": pa.string(),
    }
)

# Start with small reads, so that sampling a file's first records decompresses little extra data.
_FIRST_READ_BYTES = 16 * 1024
_LARGEST_READ_BYTES = 4 * 1024**2
# A quoted field still open after this many bytes is treated as malformed and ends with its line.
LONGEST_QUOTE_BYTES = 64 * 1024**2
_SPLIT_BATCH_ROWS = 8192


def list_folder_dates(root: str, leading_part: str) -> list[date]:
    """Return the landing zone's folder dates in ascending order, skipping invalid names."""
    folder_dates = []
    for name in list_subfolders(f"{root}/{leading_part}"):
        with suppress(ValueError):
            if re.fullmatch(FOLDER_NAME, name):
                folder_dates.append(date.fromisoformat(name))
    return sorted(folder_dates)


def list_folder(root: str, leading_part: str, folder_date: date) -> pa.RecordBatch:
    """Recursively list the flight files in one date folder."""
    folder = f"{leading_part}{folder_date}"
    size_by_path = {
        f"{folder}/{name}": size
        for name, size in walk_files(f"{root}/{folder}")
        if name.endswith(FLIGHT_FILE_SUFFIX)
    }
    return pa.record_batch(
        {
            "source_file": pa.array(size_by_path, pa.string()),
            "folder_date": pa.repeat(folder_date, len(size_by_path)),
            "size": pa.array(size_by_path.values(), pa.int64()),
        }
    )


def list_folders(
    batches: Iterable[pa.RecordBatch], root: str, leading_part: str
) -> Iterator[pa.RecordBatch]:
    """Yield the file listing for each ``folder_date``."""
    for batch in batches:
        yield from (
            list_folder(root, leading_part, day) for day in batch[0].to_pylist()
        )


def parse_header_names(line: str) -> list[str]:
    """Parse a header line into unquoted, trimmed, lowercase column names."""
    fields = re.findall(FIELD_PATTERN, f",{line}") if line else []
    unquoted = (
        (
            field[1:-1].replace('""', '"')
            if re.fullmatch('".*"', field, re.DOTALL)
            else field
        )
        for field in fields
    )
    return [name.strip().lower() for name in unquoted]


def _lines(stream: BinaryIO) -> Iterator[pa.Array]:
    """Yield a stream's lines in chunks. Raise ``UnicodeDecodeError`` on invalid UTF-8."""

    def decode_lines(parts: list[bytes]) -> pa.Array:
        return pc.split_pattern(b"".join(parts).decode(), "\n").values

    buffer, read_size = [], _FIRST_READ_BYTES
    while chunk := stream.read(read_size):
        complete_lines, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            yield decode_lines([*buffer, complete_lines])
            buffer = []
        buffer.append(remainder)
        read_size = min(16 * read_size, _LARGEST_READ_BYTES)
    if any(buffer):
        yield decode_lines(buffer)


def _find_odd_quote_lines(lines: pa.Array) -> np.ndarray:
    return np.flatnonzero(pc.count_substring(lines, '"').to_numpy() % 2)


def _line_ends_record(lines: pa.Array) -> np.ndarray:
    """Flag lines that end outside quotes. Only an odd quote count can change the quote state."""
    ends_record = np.ones(len(lines), dtype=bool)
    open_quote_index = None
    for index in _find_odd_quote_lines(lines):
        if open_quote_index is not None:
            ends_record[open_quote_index:index] = False
            open_quote_index = None
        elif re.fullmatch(_ENDS_INSIDE_QUOTES, lines[index].as_buffer()):
            open_quote_index = index
    if open_quote_index is not None:
        ends_record[open_quote_index:] = False
    return ends_record


def merge_multiline_rows(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Reassemble one file's CSV rows that span multiple lines because of quoted line breaks."""
    pending_chunks: list[pa.Array] = []
    for chunk in chunks:
        if pending_chunks and not len(_find_odd_quote_lines(chunk)):
            pending_chunks.append(chunk)
            if sum(pending.nbytes for pending in pending_chunks) > LONGEST_QUOTE_BYTES:
                yield from pending_chunks
                pending_chunks = []
            continue
        lines = pa.concat_arrays([*pending_chunks, chunk])
        offsets = np.append(0, np.flatnonzero(_line_ends_record(lines)) + 1)
        yield pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        pending_chunks = [lines[offsets[-1] :]] if offsets[-1] < len(lines) else []
    yield from pending_chunks


def _bind_header(header: str, required: Sequence[str]) -> dict[str, Any]:
    names = parse_header_names(header)
    position_by_name = {name: index for index, name in enumerate(names)}
    return {
        "header_columns": len(names),
        "missing_columns": ",".join(sorted(set(required) - set(names))) or None,
        "positions": [position_by_name.get(name) for name in required],
    }


def _build_record_batch(
    size: int, constants: Mapping[str, Any], **columns: Any
) -> pa.RecordBatch:
    """Build a batch from ``columns``, filling the other columns from ``constants`` or with null."""
    for field in RECORD_SCHEMA:
        if field.name not in columns:
            columns[field.name] = pa.repeat(
                pa.scalar(constants.get(field.name), field.type), size
            )
    return pa.record_batch(columns, schema=RECORD_SCHEMA)


def number_records(
    chunks: Iterable[pa.Array], file_info: Mapping[str, Any], required: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Convert a file's lines to numbered CSV rows with header metadata. The header is row 0.

    ``positions`` holds the header index of each ``required`` column.
    """
    next_record_no = 0
    for rows in merge_multiline_rows(chunks):
        rows = pc.ascii_rtrim(rows, "\r")
        rows = rows.filter(pc.not_equal(rows, ""))
        if len(rows):
            if next_record_no == 0:
                header = rows[0].as_py().removeprefix("\N{BYTE ORDER MARK}")
                rows = pa.concat_arrays([pa.array([header]), rows[1:]])
                file_info = {**file_info, **_bind_header(header, required)}
            record_numbers = np.arange(next_record_no, next_record_no + len(rows))
            yield _build_record_batch(
                len(rows), file_info, record_no=record_numbers, line=rows
            )
            next_record_no += len(rows)


def _limit_rows(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch[:count]
        if (count := count - len(batch)) <= 0:
            return


def _read_file(
    file_info: Mapping[str, Any],
    root: str,
    required: Sequence[str],
    records: int | None,
) -> Iterator[pa.RecordBatch]:
    with open_file(f"{root}/{file_info['source_file']}") as gz_file, gzip.open(
        gz_file
    ) as stream:
        batches = number_records(_lines(stream), file_info, required)
        try:
            yield from batches if records is None else _limit_rows(batches, records + 1)
        except UnicodeDecodeError:
            # A decode error may be caused by gzip corruption, which only the checksum reveals.
            while records is None and stream.read(_LARGEST_READ_BYTES):
                continue
            yield _build_record_batch(1, {**file_info, "damage": "bad_encoding"})


def read_files(
    batches: Iterable[pa.RecordBatch],
    root: str,
    required: Sequence[str],
    records: int | None,
) -> Iterator[pa.RecordBatch]:
    """Read each listed file in full, or only its header and first ``records`` rows.

    The output for a corrupt file ends with a row that has ``damage`` set and a null ``record_no``.
    Storage errors are propagated.
    """
    for file_info in (entry for batch in batches for entry in batch.to_pylist()):
        try:
            yield from _read_file(file_info, root, required, records)
        except (gzip.BadGzipFile, zlib.error, EOFError):
            yield _build_record_batch(1, {**file_info, "damage": "bad_gzip"})


def split_fields(lines: pa.Array) -> pa.ListArray:
    """Split CSV rows into variable-length lists of unquoted fields."""
    has_quotes = pc.match_substring(lines, '"').fill_null(False)
    if not has_quotes.true_count:
        return pc.split_pattern(lines, ",")
    terminated = pc.binary_join_element_wise(lines.filter(has_quotes), "", ",").cast(
        pa.binary()
    )
    quoted_rows = pc.replace_substring_regex(
        terminated, _FIELD_AND_COMMA, rb"\1" + _FIELD_END
    )
    plain_rows = pc.replace_substring(lines.cast(pa.binary()), ",", _FIELD_END)
    delimited = pc.replace_with_mask(
        plain_rows, has_quotes, pc.binary_slice(quoted_rows, 0, -1)
    )
    fields = pc.split_pattern(delimited, _FIELD_END)
    raw_values = fields.values
    is_quoted = pc.and_(pc.starts_with(raw_values, '"'), pc.ends_with(raw_values, '"'))
    is_quoted = pc.and_(is_quoted, pc.not_equal(raw_values, b'"'))
    unquoted = pc.replace_substring(pc.binary_slice(raw_values, 1, -1), '""', '"')
    values = pc.if_else(is_quoted, unquoted, raw_values).cast(pa.string())
    return pa.ListArray.from_arrays(fields.offsets, values, mask=lines.is_null())


def bound_schema(required: Sequence[str]) -> pa.Schema:
    """Return the output schema of ``bind_fields``."""
    base_fields = [field for field in RECORD_SCHEMA if field.name != "positions"]
    raw_fields = [(f"raw_{header}", pa.string()) for header in required]
    return pa.schema([*base_fields, ("has_extra_fields", pa.bool_()), *raw_fields])


def _extract_bound_columns(
    rows: pa.RecordBatch, num_columns: int
) -> Iterator[pa.Array]:
    fields = split_fields(rows["line"])
    yield from rows.drop_columns("positions").columns
    yield pc.greater(pc.list_value_length(fields), rows["header_columns"])
    offsets = fields.offsets.to_numpy()
    is_empty = np.append(pc.binary_length(fields.values).to_numpy() == 0, True)
    positions = (
        rows["positions"]
        .fill_null([None] * num_columns)
        .flatten()
        .fill_null(-1)
        .to_numpy()
    )
    for position in positions.reshape(-1, num_columns).T:
        index = offsets[:-1] + position
        is_missing = (
            (position < 0) | (index >= offsets[1:]) | is_empty.take(index, mode="clip")
        )
        yield fields.values.take(pa.array(index, mask=is_missing))


def bind_fields(
    batches: Iterable[pa.RecordBatch], required: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace ``positions`` with the fields at those indices. Empty or missing fields are null."""
    schema = bound_schema(required)
    for batch in batches:
        for start in range(0, len(batch), _SPLIT_BATCH_ROWS):
            columns = _extract_bound_columns(
                batch.slice(start, _SPLIT_BATCH_ROWS), len(required)
            )
            yield pa.record_batch(list(columns), schema=schema)


def pack_chunk(lines: pa.Table) -> pa.Table:
    """Concatenate a chunk's lines in order into ``content``, gzipped for ``.gz`` files."""
    sorted_lines = lines.sort_by([("line_no", "ascending"), ("line", "ascending")])[
        "line"
    ]
    content = b"\n".join(sorted_lines.drop_null().to_numpy()) + b"\n"
    if lines["source_file"][0].as_py().endswith(".gz"):
        content = gzip.compress(content, compresslevel=1, mtime=0)
    chunk = lines.select(["source_file", "chunk_no"]).take([0])
    return chunk.append_column("content", pa.array([content], pa.binary()))


def write_chunks(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write each file's chunks and yield its name. Input must be sorted by file and chunk."""
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["source_file"].to_pylist(), batch["content"])
    )
    for source_file, file_chunks in groupby(chunks, key=itemgetter(0)):
        with create_file(f"{root}/{source_file}") as stream:
            for _, content in file_chunks:
                stream.write(content.as_buffer())
        yield pa.record_batch({"source_file": [source_file]})
