"""Format conversations for training, with a loss mask, and parse the output for auditing.

Each conversation normally produces one row. Very long ones are split at turn boundaries into
*parts*, which are formatted in parallel with bounded memory. Concatenating the parts in order
gives the full conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.expressions import named_columns
from skyledger.llm.batches import Record, map_records
from skyledger.llm.chat_template import Turn, parse, render, unescape
from skyledger.llm.columns import column, text_or_empty
from skyledger.operators.lookups import join_large_lookup
from skyledger.operators.scratch import materialize

TRAINED_ROLE = "assistant"
MAX_PART_TURNS = 4096
MAX_PART_CHARS = 1024**2

_PART_FIELDS = (
    "part struct<turn_range: bigint, number: int>, is_whole boolean, formatted string,"
    " loss_spans array<struct<start: int, end: int>>"
)
_SUMMARY_FIELDS = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)
_END_RANGE_SENTINEL = 2**63 - 1


def _keyed_schema(rows: DataFrame, fields_ddl: str) -> StructType:
    return StructType(
        [rows.schema["conv_id"], *StructType.fromDDL(fields_ddl)]
    ).toNullable()


def _chunk_turns(
    rows: Iterable[Record], max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Group turns into size-limited chunks, yielding ``(turns, is_last)`` for each."""
    turns, n_chars = [], 0
    for row in rows:
        turn = Turn(row["role"], row["text"])
        size = len(turn.role) + len(turn.text) + 1
        if turns and n_chars + size > max_chars:
            yield turns, False
            turns, n_chars = [], 0
        turns.append(turn)
        n_chars += size
    yield turns, True


def _format_parts(rows: Iterable[Record], max_chars: int) -> Iterator[Record]:
    by_range = groupby(rows, itemgetter("conv_id", "turn_range", "has_several_ranges"))
    for (conv_id, turn_range, has_several_ranges), group in by_range:
        for index, (turns, is_last) in enumerate(_chunk_turns(group, max_chars)):
            formatted = render(turns)
            loss_turns = (
                parsed
                for parsed in parse(formatted)
                if parsed.turn.role == TRAINED_ROLE
            )
            yield {
                "conv_id": conv_id,
                "part": (turn_range, index),
                "is_whole": index == 0 and is_last and not has_several_ranges,
                "formatted": formatted,
                "loss_spans": [(parsed.start, parsed.end) for parsed in loss_turns],
            }


def _flag_long_conversations(rows: DataFrame) -> DataFrame:
    """Add ``has_several_ranges``. The join key is wrapped in a struct to make it null-safe."""
    long_conversations_df = materialize(
        rows.groupBy("conv_id")
        .agg(
            *named_columns(
                uses="count(*)", has_several_ranges="min(turn_range) < max(turn_range)"
            )
        )
        .where("has_several_ranges")
        .selectExpr("struct(conv_id) AS conversation", "uses", "has_several_ranges"),
        "long_conversations",
    )
    keyed_df = rows.selectExpr("*", "struct(conv_id) AS conversation")
    flagged_df = join_large_lookup(
        keyed_df,
        long_conversations_df,
        "conversation",
        uses=long_conversations_df,
        spread_by="turn",
    )
    return flagged_df.drop("conversation", "uses")


def format_conversations(
    turns_df: DataFrame,
    *,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_turns: int = MAX_PART_TURNS,
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Apply the chat template to a DataFrame with one row per turn.

    Returns ``conv_id``, ``part`` (a sort key), ``is_whole``, ``formatted`` and ``loss_spans``.
    Loss spans are code point offsets that cover only assistant text. A new part starts at each
    multiple of ``part_turns`` in the turn numbers, and before a turn that would make the part
    exceed ``part_chars``; a turn is never split. ``is_whole`` marks single-part conversations.

    A null role or text is treated as empty, and rows with a null id form one conversation. Null
    turn numbers sort last, and ties are broken by role and text. Rows are not deduplicated. Other
    columns are ignored, and an empty input returns an empty DataFrame.
    """
    normalized_df = turns_df.select(
        column(id_column).alias("conv_id"),
        column(order_column).cast("bigint").alias("turn"),
        F.make_valid_utf8(text_or_empty(role_column)).alias("role"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
    ).selectExpr(
        "*", f"coalesce(turn div {part_turns}, {_END_RANGE_SENTINEL}) AS turn_range"
    )
    sorted_df = (
        _flag_long_conversations(normalized_df)
        .repartition("conv_id", "turn_range")
        .sortWithinPartitions(
            "conv_id", "turn_range", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    formatter = partial(_format_parts, max_chars=part_chars)
    return map_records(sorted_df, formatter, _keyed_schema(normalized_df, _PART_FIELDS))


def _build_summary(conv_id: object, parts: Iterable[Record]) -> Record:
    turns_digest, loss_digest = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for parsed in parse(formatted):
            n_turns += 1
            turns_digest.update(f"{parsed.turn.role}\n{parsed.turn.text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _summarize_single_part(parts: Iterable[Record]) -> Iterator[Record]:
    return (
        _build_summary(part["conv_id"], [part]) if part["is_whole"] else part
        for part in parts
    )


def _summarize_multipart(rows: Iterable[Record]) -> Iterator[Record]:
    for (conv_id, is_summary), group in groupby(
        rows, lambda row: (row["conv_id"], not row["part"])
    ):
        yield from group if is_summary else [_build_summary(conv_id, group)]


def summarize_conversations(parts_df: DataFrame) -> DataFrame:
    """Parse formatted conversations into counts and digests for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Single-part conversations are
    summarized before the shuffle. Hashing is sequential, so all parts of a multipart conversation
    are streamed through one task.
    """
    combined_schema = _keyed_schema(parts_df, f"{_PART_FIELDS}, {_SUMMARY_FIELDS}")
    sorted_df = (
        map_records(parts_df, _summarize_single_part, combined_schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_records(
        sorted_df, _summarize_multipart, _keyed_schema(parts_df, _SUMMARY_FIELDS)
    )
