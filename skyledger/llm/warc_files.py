"""Reading and writing WARC files (ISO 28500) in tasks, as streams.

Every file appears whole or not at all, under a name that a retried task chooses again.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark import TaskContext

from skyledger.llm.batches import Record
from skyledger.sources.storage import BUFFER_BYTES, create_file, open_file

SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINES = (b"\r\n", b"\n")
_RECORD_END = b"\r\n\r\n"
# Anything with a longer head than this is taken for a file of another kind.
_MAX_HEADER_BYTES = 16 * 1024**2


class MalformedArchiveError(ValueError):
    """A file is not a sequence of whole WARC records."""


def _read_header(stream: BinaryIO) -> bytes:
    """The next record's version line, fields and closing blank line; empty at the stream's end."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in _BLANK_LINES:
        continue
    if not line:
        return b""
    if not line.startswith(b"WARC/"):
        raise MalformedArchiveError("a record does not start with a version line")
    head = bytearray(line)
    while line not in _BLANK_LINES:
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(head))):
            raise MalformedArchiveError("a record's head does not end")
        head += line
    return bytes(head)


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """The fields after the first line of a WARC or HTTP head, by their lower-cased names."""
    text = head.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")
    pairs = (line.partition(":") for line in lines[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in pairs
        if colon
    }


def _read_block_chunks(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise MalformedArchiveError("a record has no valid Content-Length")
    remaining = int(length)
    while remaining:
        if not (chunk := stream.read(min(remaining, BUFFER_BYTES))):
            raise MalformedArchiveError("a record is shorter than its Content-Length")
        remaining -= len(chunk)
        yield chunk


def _write_member(target: BinaryIO, chunks: Iterable[bytes], level: int) -> int:
    """Write chunks as one gzip member, and return its length."""
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    written = sum(target.write(compressor.compress(chunk)) for chunk in chunks)
    return written + target.write(compressor.flush())


def write_as_one_stream(
    rows: Iterator[Record], folder: str, level: int
) -> Iterator[Record]:
    """Write a task's ``record`` values, if it has any, as one file of a single gzip member."""
    first = next(rows, None)
    if first is not None:
        archive = f"{folder}/part-{TaskContext.get().partitionId():05d}{SUFFIX}"
        with create_file(archive) as target:
            _write_member(
                target, (row["record"] for row in chain([first], rows)), level
            )
        yield {"archive": archive}


def _rewrite_archive(source: str, archive: str, level: int) -> int:
    """Inflate a file once, copying each record into a member; return the number of records."""
    records = offset = 0
    with (
        open_file(source) as compressed,
        gzip.open(compressed) as inflated,
        create_file(archive + INDEX_SUFFIX) as index,
        create_file(archive) as target,
    ):
        stream = io.BufferedReader(inflated, BUFFER_BYTES)
        while head := _read_header(stream):
            fields = _parse_header_fields(head)
            chunks = chain([head], _read_block_chunks(stream, fields), [_RECORD_END])
            entry = {
                "offset": offset,
                "length": _write_member(target, chunks, level),
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            records, offset = records + 1, offset + entry["length"]
    return records


def normalize(rows: Iterable[Record], folder: str, level: int) -> Iterator[Record]:
    """Rewrite each ``source`` into the folder. Damage is its ``fault``; other errors are raised."""
    for source in map(itemgetter("source"), rows):
        stem = posixpath.basename(source).removesuffix(SUFFIX)
        archive = f"{folder}/{stem}-{sha256(source.encode()).hexdigest()[:16]}{SUFFIX}"
        try:
            records = _rewrite_archive(source, archive, level)
        except (
            MalformedArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as damage:
            yield {"source": source, "fault": str(damage)}
        else:
            yield {"source": source, "archive": archive, "records": records}


def read_indexes(rows: Iterable[Record]) -> Iterator[Record]:
    """The entries of each ``archive``'s sidecar."""
    for row in rows:
        with open_file(row["archive"] + INDEX_SUFFIX) as index:
            yield from (row | json.loads(line) for line in index)


def _parse_member(member: bytes) -> Record:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_FORMAT))
    fields = _parse_header_fields(_read_header(stream))
    http_head = b""
    payload = b"".join(_read_block_chunks(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
    return {
        "fields": fields,
        "http_fields": _parse_header_fields(http_head),
        "payload": payload,
    }


def read_members(entries: Iterable[Record]) -> Iterator[Record]:
    """Seek to each entry's ``offset`` in its ``archive``, and inflate that record alone."""
    for archive, own in groupby(entries, itemgetter("archive")):
        with open_file(archive) as stream:
            for entry in own:
                stream.seek(entry["offset"])
                yield entry | _parse_member(stream.read(entry["length"]))
