"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Texts are processed independently, so there is no shuffle; only the tokenizer file is broadcast.
Each worker keeps a bounded cache of encoded pieces, so most pieces are merged only once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import bounded_slices, lengths_to_offsets
from skyledger.llm.columns import column, pack_columns, text_or_empty, unpack_columns
from skyledger.llm.pieces import CHAR_TO_BYTE, PreTokenizer, spelled_bytes

_MAX_CACHED_PIECES = 650_000
_MAX_CACHED_PIECE_LENGTH = 32
_SLICE_SIZE = 1024**2
_TOMBSTONE = -1
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


def merge_symbols(
    symbols: Sequence[int],
    ranks: Mapping[tuple[int, int], int],
    merged_ids: Sequence[int],
) -> list[int]:
    """Apply BPE merges until none remain, lowest rank first and leftmost first on ties.

    ``merged_ids`` maps each merge rank to the symbol it produces. Symbols form a doubly linked
    list, and a heap holds each candidate's rank and position packed into one integer. An entry is
    skipped as stale if either of its symbols has since been merged. Runs in O(n log n) time.
    """
    get_rank, end = ranks.get, len(symbols)
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [
        rank << _POSITION_BITS | left for left, rank in pair_ranks if rank is not None
    ]
    heapify(heap)
    symbols = [*symbols, _TOMBSTONE]
    next_index = [*range(1, end + 1), end]
    prev_index = [end, *range(end)]
    while heap:
        entry = heappop(heap)
        rank, left = entry >> _POSITION_BITS, entry & _POSITION_MASK
        right = next_index[left]
        if (
            symbols[left] == _TOMBSTONE
            or get_rank((symbols[left], symbols[right])) != rank
        ):
            continue
        merged = merged_ids[rank]
        before = prev_index[left]
        after = next_index[right]
        symbols[left], symbols[right] = merged, _TOMBSTONE
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, rank << _POSITION_BITS | before)
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, rank << _POSITION_BITS | left)
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _validate_tokenizer_config(definition: Mapping) -> None:
    model = definition["model"]
    decoder = definition["decoder"] or {"type": None}
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {option: model.get(option) for option in options} | {
        "model": model["type"] != "BPE",
        "decoder": decoder["type"] not in (None, "ByteLevel"),
        **{
            name: any(t[name] for t in definition["added_tokens"])
            for name in token_options
        },
    }
    if names := [name for name, is_set in unsupported.items() if is_set]:
        raise ValueError(f"the tokenizer has unsupported settings: {', '.join(names)}")


class Codec:
    """Batch BPE encoder and decoder. *Packed* ids are little-endian unsigned 32-bit integers.

    ``definition`` is the JSON content of a tokenizer file. Raises ``ValueError`` if it contains
    unsupported settings.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _validate_tokenizer_config(config)
        self._cutter = PreTokenizer(definition)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._results = [vocab[left + right] for left, right in pairs]
        byte_chars = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        self._byte_ids = [vocab[char] for char in byte_chars]
        self._last_byte_ids = [vocab[char + word_suffix] for char in byte_chars]
        self._known: dict[str, bytes] = {}

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._is_byte_level = config["decoder"] is not None
        to_bytes = spelled_bytes if self._is_byte_level else str.encode
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def _encode_piece(self, piece: str) -> bytes:
        *leading, last = piece.encode()
        symbols = [*map(self._byte_ids.__getitem__, leading), self._last_byte_ids[last]]
        ids = merge_symbols(symbols, self._ranks, self._results)
        packed_ids = pack(f"<{len(ids)}I", *ids)
        if len(self._known) >= _MAX_CACHED_PIECES:
            self._known.clear()
        if len(symbols) <= _MAX_CACHED_PIECE_LENGTH:
            self._known[piece] = packed_ids
        return packed_ids

    def _encode_text(self, text: str) -> bytes:
        get_cached = self._known.get
        parts = self._added_pattern.split(text)
        parts[::2] = [
            b"".join(
                [get_cached(piece) or self._encode_piece(piece) for piece in pieces]
            )
            for pieces in map(self._cutter.cut, parts[::2])
        ]
        parts[1::2] = [pack("<I", self._added[token]) for token in parts[1::2]]
        return b"".join(parts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Added tokens in the text map directly to their ids."""
        encoded = [self._encode_text(text) for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in encoded]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), "<i4")
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids by concatenating token bytes, or joining with spaces if no decoder is set.

        Null and out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        token_bytes = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        row_indices = pc.list_parent_indices(ids).filter(token_bytes.is_valid())
        offsets = lengths_to_offsets(
            np.bincount(row_indices, minlength=len(ids))
        ).astype(np.int32)
        tokens = pa.ListArray.from_arrays(offsets, token_bytes.drop_null())
        joined = pc.binary_join(tokens, b"" if self._is_byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's packed ids and the text decoded from them."""
        ids = self.encode(texts)
        packed_ids = [
            row_ids.values.to_numpy().astype("<u4").tobytes() for row_ids in ids
        ]
        return pa.StructArray.from_arrays(
            [pa.array(packed_ids, pa.binary()), self.decode(ids)],
            ["packed_ids", "decoded"],
        )


def _make_codec_udf(
    df: DataFrame,
    path: str | Path,
    method: Callable[[Codec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    """Wrap a ``Codec`` method in an Arrow UDF that processes batches in size-limited slices."""
    definition = Path(path).read_text(encoding="utf-8")
    Codec(definition)
    # Workers reuse broadcast values across tasks, so a codec cached in this dict is reused too.
    broadcast = df.sparkSession.sparkContext.broadcast({"definition": definition})

    @F.arrow_udf(return_type)
    def byte_pair_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["definition"])
        for batch in batches:
            get_sizes = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            for row_slice in bounded_slices(get_sizes(batch), _SLICE_SIZE):
                yield method(broadcast.value["codec"], batch[row_slice])

    return byte_pair_codec


def encode_texts(
    documents_df: DataFrame, tokenizer_path: str | Path, *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` for each text, without inserting special tokens, truncating or padding.

    Null or empty text produces an empty array. Rows are encoded independently, so duplicates get
    the same ids and an empty input returns an empty DataFrame.
    """
    encode_udf = _make_codec_udf(
        documents_df, tokenizer_path, Codec.encode, "array<int>"
    )
    return documents_df.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8(text_or_empty(text_column)))
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str | Path, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text for each id array. Null or empty arrays produce an empty string."""
    decode_udf = _make_codec_udf(df, tokenizer_path, Codec.decode, "string")
    ids = F.coalesce(column(ids_column).cast("array<int>"), F.array())
    return df.withColumn("decoded", decode_udf(ids))


def encode_and_decode(
    documents_df: DataFrame, tokenizer_path: str | Path, *, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    Packed ids are little-endian unsigned 32-bit integers, the format training data loaders expect.
    """
    schema = "packed_ids binary, decoded string"
    codec_udf = _make_codec_udf(
        documents_df, tokenizer_path, Codec.encode_and_decode, schema
    )
    return unpack_columns(
        pack_columns(
            documents_df, coded=codec_udf(F.make_valid_utf8(text_or_empty(text_column)))
        ),
        n_tokens="length(coded.packed_ids) div 4",
        packed_ids="coded.packed_ids",
        decoded="coded.decoded",
    )
