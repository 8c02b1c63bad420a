"""Shared storage access for tasks that need to control file names or stream file contents.

The module is pickled by value, so executors do not need the library installed.
"""

from __future__ import annotations

import io
import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1024**2


def resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (with a scheme, unescaped) to an Arrow file system and path."""
    scheme, _, rest = (
        ("file", "", location) if location[:1] == "/" else location.partition(":")
    )
    arrow_scheme = "s3" if scheme.startswith("s3") else scheme
    return FileSystem.from_uri(f"{arrow_scheme}:{quote(rest, safe='/:@')}")


def list_subfolders(location: str) -> list[str]:
    """Return the names of a folder's immediate subfolders, or ``[]`` if it does not exist."""
    fs, path = resolve_location(location)
    entries = fs.get_file_info(FileSelector(path, allow_not_found=True))
    return [entry.base_name for entry in entries if not entry.is_file]


def walk_files(location: str) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's relative path and size. A missing folder yields nothing."""
    fs, path = resolve_location(location)
    if not fs.get_file_info(path).is_file:
        selector = FileSelector(path, allow_not_found=True, recursive=True)
        for entry in fs.get_file_info(selector):
            if entry.is_file:
                yield entry.path[len(path) + 1 :], entry.size


def open_file(location: str) -> io.BufferedReader:
    """Open a file for buffered reading and seeking."""
    fs, path = resolve_location(location)
    return io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically so that task retries are safe."""
    fs, path = resolve_location(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    fs.create_dir(folder)
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
