"""Score a corpus with a distributed n-gram language model trained on that corpus.

Texts are tokenised once, into blocks of bounded size. For each n-gram length, every block sends
its distinct n-grams and their training counts to the shards that own them, and each shard responds
with the corpus-wide counts. Each block then builds and traverses the part of the backoff automaton
reachable from its texts. Counts are never pruned and the model is never broadcast. A block sends
each n-gram only once, however frequent it is, which avoids skew across shards.

N-grams are identified by 64-bit hashes, so colliding n-grams are counted as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skyledger.llm.backoff_automaton import (
    END,
    FIRST_WORD,
    START,
    BackoffAutomaton,
    NGrams,
    Smoothing,
)
from skyledger.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    mix64,
    split_words,
    rolling_hashes,
)
from skyledger.llm.columns import pack_columns, text_or_empty, unpack_columns
from skyledger.operators.frames import union_by_name
from skyledger.operators.scratch import ScratchSpace, materialize
from skyledger.operators.sizing import get_shuffle_partitions

BLOCK_BYTES = 4 * 1024**2
SHARD_GRAMS = 1024**2
SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")

_BLOCK_FIELDS = "tokens binary, hashes binary, learns array<boolean>, n_tokens bigint"
_REQUEST_FIELDS = "block bigint, shard int, keys array<bigint>, counts array<int>"
_RESPONSE_FIELDS = (
    "block bigint, shard int, counts array<bigint>, total bigint, kinds bigint"
)
_SCORE_FIELDS = "n_tokens bigint, n_known bigint, base_score double, score double"
_BOUNDARY_TOKEN_HASHES = mix64(np.array([START + 1, END + 1], np.uint64))


class _TextBlock(NamedTuple):
    """Texts encoded as one stream of token IDs indexing ``hashes``, with a training flag per text."""

    tokens: np.ndarray
    hashes: np.ndarray
    learns: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, train_mask: pa.Array) -> _TextBlock:
        words = split_words(pc.ascii_lower(texts))
        boundaries = np.repeat(lengths_to_offsets(words.per_text), 2)[1:-1]
        tokens = np.insert(
            words.codes + FIRST_WORD, boundaries, np.tile([START, END], len(texts))
        )
        return cls(
            tokens,
            np.concatenate([_BOUNDARY_TOKEN_HASHES, words.hashes]),
            train_mask.to_numpy(False),
        )

    @classmethod
    def of_row(cls, batch: pa.RecordBatch | pa.Table, index: int) -> _TextBlock:
        byte_planes = np.frombuffer(
            zstandard.decompress(batch["tokens"][index].as_py()), np.uint8
        )
        return cls(
            tokens=byte_planes.reshape(4, -1).T.ravel().view("<i4"),
            hashes=np.frombuffer(batch["hashes"][index].as_py(), "<u8"),
            learns=batch["learns"][index].values.to_numpy(False),
        )

    def as_row(self) -> dict[str, list]:
        """Serialise to one row, storing token IDs by byte plane since high bytes compress well."""
        byte_planes = self.tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T
        return {
            "tokens": [zstandard.compress(byte_planes.tobytes(), 1)],
            "hashes": [self.hashes.astype("<u8").tobytes()],
            "learns": [self.learns],
            "n_tokens": [len(self.tokens)],
        }

    @property
    def starts(self) -> np.ndarray:
        return np.flatnonzero(self.tokens == START)

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, end position and text index of each n-gram within a single text."""
        text_indices = np.cumsum(self.tokens == START) - 1
        ends = np.flatnonzero(
            np.arange(len(text_indices)) - self.starts[text_indices] >= length - 1
        )
        hashes = rolling_hashes(self.hashes[self.tokens], length)
        return hashes[ends - (length - 1)], ends, text_indices[ends]


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(pc.binary_length(batch["text"]), limit):
            chunk = batch[row_slice]
            block = _TextBlock.of_texts(chunk["text"], chunk["learns"])
            passthrough = pa.ListArray.from_arrays([0, len(chunk)], chunk["given"])
            yield pa.record_batch(block.as_row() | {"given": passthrough})


def _build_ngram_requests(
    batches: Iterable[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and training counts, sorted by hash and split by shard."""
    shard_bounds = np.arange(shards, dtype=np.uint64) * ((2**64 - 1) // shards)
    for batch in batches:
        for index in range(len(batch)):
            block = _TextBlock.of_row(batch, index)
            hashes, _, text_indices = block.grams(length)
            keys, ngram_ids = np.unique(hashes, return_inverse=True)
            counts = np.bincount(
                ngram_ids[block.learns[text_indices]], minlength=len(keys)
            )
            split_points = np.append(np.searchsorted(keys, shard_bounds), len(keys))
            target_shards = np.flatnonzero(np.diff(split_points))
            offsets = np.append(split_points[target_shards], len(keys)).astype(np.int32)
            yield pa.record_batch(
                {
                    "block": pa.repeat(batch["block"][index], len(target_shards)),
                    "shard": target_shards.astype(np.int32),
                    "keys": pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
                    "counts": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int32)
                    ),
                }
            )


def _lookup_ngram_counts(requests: pa.Table) -> pa.Table:
    """Return corpus-wide n-gram counts for each request, with shard totals on the first row only."""
    keys, ngram_ids = np.unique(pc.list_flatten(requests["keys"]), return_inverse=True)
    totals = np.bincount(ngram_ids, pc.list_flatten(requests["counts"])).astype(
        np.int64
    )
    offsets = lengths_to_offsets(
        pc.list_value_length(requests["keys"]).to_numpy()
    ).astype(np.int32)
    non_start_totals = totals[keys.view(np.uint64) != _BOUNDARY_TOKEN_HASHES[START]]
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": pa.ListArray.from_arrays(offsets, totals[ngram_ids]),
            "total": is_first * non_start_totals.sum(),
            "kinds": is_first * np.count_nonzero(non_start_totals),
        }
    )


def _assemble_ngram_counts(
    block: _TextBlock, length: int, responses: pa.Table
) -> NGrams:
    """Build a block's ``NGrams``. Responses concatenated by shard match the requests' hash order."""
    hashes, ends, _ = block.grams(length)
    keys, ngram_ids = np.unique(hashes, return_inverse=True)
    ending_at = np.zeros(len(block.tokens), np.int32)
    position = np.zeros(len(keys), np.int32)
    ending_at[ends], position[ngram_ids] = ngram_ids, ends
    matching_responses = responses.filter(
        pc.equal(responses["length"], length)
    ).sort_by("shard")
    return NGrams(
        ending_at, position, pc.list_flatten(matching_responses["counts"]).to_numpy()
    )


def _score_block(
    blocks: pa.Table,
    responses: pa.Table,
    unigram_denominator: int,
    smoothing: Smoothing,
) -> pa.Table:
    block = _TextBlock.of_row(blocks, 0)
    ngrams = [
        _assemble_ngram_counts(block, length + 1, responses)
        for length in range(smoothing.order)
    ]
    # Words with colliding hashes must share a token ID, or one would lack an arc and back off forever.
    tokens = block.tokens[ngrams[0].position][ngrams[0].ending_at]
    automaton = BackoffAutomaton(tokens, ngrams, unigram_denominator, smoothing)
    unigram_counts = ngrams[0].counts[ngrams[0].ending_at]
    is_scored = block.tokens != START
    token_metrics = {
        "n_tokens": is_scored,
        "n_known": is_scored & (unigram_counts > 0),
        "base_score": is_scored * np.log10((unigram_counts + 1) / unigram_denominator),
        "score": automaton.traverse(tokens),
    }
    text_metrics = {
        name: np.add.reduceat(values, block.starts)
        for name, values in token_metrics.items()
    }
    return pa.table(text_metrics | {"given": blocks["given"][0].values})


def score_texts(
    documents: DataFrame,
    smoothing: Smoothing = Smoothing(),
    *,
    learn_from: Column | None = None,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return every row with the ``keep`` columns and ``score``, the log10 probability of its text.

    The model is trained on the rows where ``learn_from`` is true (all rows by default). Each text
    is tokenised into ASCII-lowercased words followed by an end token. The output also includes
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score`` (the
    unigram score). Results do not depend on ``block_bytes``.

    Null or empty text consists of just the end token. A text larger than ``block_bytes`` gets its
    own block. Duplicate rows each contribute to the training counts. Without training data, every
    token maps to the single unknown word and scores are 0. Empty input produces empty output.
    """
    spark = documents.sparkSession
    is_training = F.lit(True) if learn_from is None else learn_from.eqNullSafe(True)
    packed = pack_columns(
        documents, keep, text=text_or_empty(text_column), learns=is_training
    )
    passthrough_type = packed.schema.toNullable()["given"].dataType
    block_schema = StructType.fromDDL(_BLOCK_FIELDS).add(
        "given", ArrayType(passthrough_type)
    )
    with ScratchSpace(spark, "gram_counts") as scratch:
        blocks, corpus_metrics = scratch.store_measuring(
            packed.mapInArrow(
                partial(_split_into_blocks, limit=block_bytes), block_schema
            ).withColumn("block", F.monotonically_increasing_id()),
            tokens="coalesce(sum(n_tokens), 0)",
        )
        shards = max(
            get_shuffle_partitions(spark), ceil(corpus_metrics["tokens"] / SHARD_GRAMS)
        )
        response_dfs = []
        # Run the largest shuffle first, before stored responses take up disk space.
        for length in range(smoothing.order, 0, -1):
            requests = blocks.drop("given").mapInArrow(
                partial(_build_ngram_requests, length=length, shards=shards),
                _REQUEST_FIELDS,
            )
            responses, metrics = scratch.store_measuring(
                requests.groupBy("shard").applyInArrow(
                    _lookup_ngram_counts, _RESPONSE_FIELDS
                ),
                total="coalesce(sum(total), 0)",
                kinds="coalesce(sum(kinds), 0)",
            )
            response_dfs.append(
                responses.selectExpr("block", "shard", "counts", f"{length} AS length")
            )
        train_tokens = metrics["total"]
        unigram_denominator = metrics["total"] + metrics["kinds"] + 1
        scores = (
            blocks.groupBy("block")
            .cogroup(union_by_name(response_dfs).groupBy("block"))
            .applyInArrow(
                lambda block, counts: _score_block(
                    block, counts, unigram_denominator, smoothing
                ),
                StructType.fromDDL(_SCORE_FIELDS).add("given", passthrough_type),
            )
        )
        scores = materialize(
            scores.selectExpr("*", f"{train_tokens}L AS train_tokens"), "scores"
        )
    return unpack_columns(scores, *SCORE_COLUMNS)
