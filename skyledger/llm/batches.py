"""Helpers for the steps that run in tasks, on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

Record = dict[str, Any]

_BATCH_BYTES = 4 * 1024**2
_RECORD_OVERHEAD_BYTES = 256


class TokenizedBatch(NamedTuple):
    """The words of some texts, end to end, as ``codes`` into the hashes of the distinct ones."""

    codes: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


def map_records(
    rows: DataFrame,
    step: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition's rows through a generator, whose rows leave in bounded batches."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for record in step(record for batch in batches for record in batch.to_pylist()):
            waiting.append(record)
            size += _RECORD_OVERHEAD_BYTES
            size += sum(
                len(value)
                for value in record.values()
                if isinstance(value, str | bytes)
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(waiting, arrow_schema)
                waiting, size = [], 0
        yield pa.RecordBatch.from_pylist(waiting, arrow_schema)

    return rows.mapInArrow(in_batches, struct)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounded_slices(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Cut a batch into runs of rows whose sizes add up to ``limit`` at most, or single rows."""
    offsets = lengths_to_offsets(sizes.to_numpy())
    start = 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        )
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pieces.flatten(), "")
    words = pieces.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    return TokenizedBatch(
        codes=words.indices.to_numpy(),
        hashes=np.fromiter(
            map(xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
        ),
        per_text=np.bincount(owners, minlength=len(texts)),
    )


def mix64(hashes: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that mixes all bits: the finaliser of SplitMix64."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive ones."""
    windows = hashes
    for offset in range(1, width):
        windows = mix64(windows[:-1]) + hashes[offset:]
    return windows
