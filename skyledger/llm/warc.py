"""Web archives: writing pages, making whole-file gzip archives seekable, and reading records.

A single-stream ``.warc.gz`` is not splittable: one task must read it from the start. Normalization
decompresses it once, rewrites each record as a separate gzip member, and adds a sidecar index of
offsets. The result is still a valid gzip file, but supports random access to records, so many
tasks can read a large archive in parallel.

Folders must be on storage shared by all executors.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from skyledger.functions.expressions import literal, named_columns
from skyledger.llm import warc_files
from skyledger.llm.batches import map_records
from skyledger.llm.columns import column, text_or_empty, with_columns_evaluated_once
from skyledger.operators.lookups import join_large_lookup
from skyledger.operators.scratch import ScratchSpace, materialize
from skyledger.operators.sizing import get_shuffle_partitions
from skyledger.sources.filesystem import Folder

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 1024**2

# The WARC 1.1 profile for a record whose payload duplicates that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"
_INDEX_FIELDS = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
_RECORD_FIELDS = (
    "archive string, offset bigint, fields map<string, string>, http_fields map<string, string>,"
    " payload binary"
)


def _header_expr(first_line: str, fields: dict[str, str]) -> str:
    """Build SQL for a WARC or HTTP header from field expressions, omitting null fields."""
    lines = ", ".join(f"'{name}: ' || {value}" for name, value in fields.items())
    return rf"binary(concat_ws('\r\n', '{first_line}', {lines}, '', ''))"


def _record_id_expr(page: str) -> str:
    """Build SQL for a name-based UUID, so a revisit can reference its response without a join."""
    name_hash = f"md5(concat_ws(' ', {page}.page_id, {page}.url, digest))"
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return (
        f"regexp_replace({name_hash}, '{uuid_pattern}', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
    )


def _build_captures(
    pages: DataFrame, id_column: str, url_column: str, html_column: str
) -> DataFrame:
    url_expr = "coalesce(url, 'about:blank')"
    for whitespace in " \t\r\n":
        url_expr = (
            f"replace({url_expr}, {literal(whitespace)}, '%{ord(whitespace):02X}')"
        )
    df = pages.select(
        column(id_column).cast("bigint").alias("page_id"),
        column(url_column).cast("string").alias("url"),
        text_or_empty(html_column).cast("binary").alias("payload"),
    )
    return with_columns_evaluated_once(df, digest="sha2(payload, 256)").selectExpr(
        f"struct(page_id IS NULL AS lacks_id, page_id, {url_expr} AS url) AS page",
        "payload",
        "digest",
    )


def _serialize_records(captures: DataFrame, captured_at: datetime) -> DataFrame:
    """Serialize each capture as a WARC record. Captures with an ``original`` become revisits."""
    http_header = _header_expr(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "'text/html; charset=utf-8'",
            "Content-Length": "length(payload)",
        },
    )
    date = literal(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    revisit_fields = {
        "WARC-Profile": literal(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id_expr("original"),
        "WARC-Refers-To-Target-URI": "original.url",
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": "original.page_id",
    }
    fields = {
        "WARC-Type": "if(original IS NULL, 'response', 'revisit')",
        "WARC-Record-ID": _record_id_expr("page"),
        "WARC-Date": date,
        "WARC-Target-URI": "page.url",
        "WARC-Page-ID": "page.page_id",
        "WARC-Payload-Digest": f"'{_DIGEST_LABEL}' || digest",
        **{
            name: f"if(original IS NULL, NULL, {value})"
            for name, value in revisit_fields.items()
        },
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "length(block)",
    }
    return captures.selectExpr(
        "*",
        f"concat({http_header}, if(original IS NULL, payload, binary(''))) AS block",
    ).selectExpr(
        rf"concat({_header_expr('WARC/1.1', fields)}, block, binary('\r\n\r\n')) AS record"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write one record per page and one single-stream gzip file per task; return each ``archive``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a
    response, and the others are revisits that reference it and omit the payload. Rows that tie on
    that id are all responses, and null ids sort last. Null HTML becomes an empty payload, a null
    URL becomes ``about:blank``, and other columns are ignored. Empty input produces no archives.
    """
    spark = pages.sparkSession
    captures = _build_captures(pages, id_column, url_column, html_column)
    with ScratchSpace(spark, "repeated_payloads") as scratch:
        duplicates_df = scratch.store(
            captures.where(f"length(payload) >= {min_revisit_bytes}")
            .groupBy("digest")
            .agg(*named_columns(uses="count(*)", first="min(page)"))
            .where("uses > 1")
        )
        marked_df = join_large_lookup(
            captures, duplicates_df, "digest", uses=duplicates_df, spread_by="page"
        ).selectExpr("*", "if(first.page_id <=> page.page_id, NULL, first) AS original")
        location = Folder(spark, folder).location
        writer = partial(warc_files.write_as_one_stream, folder=location, level=level)
        archives = map_records(
            _serialize_records(marked_df, captured_at), writer, "archive string"
        )
        return materialize(archives, "archives")


def normalize_archives(
    archives: DataFrame, folder: str, *, level: int = 3
) -> DataFrame:
    """Rewrite each ``archive`` into a folder with one gzip member per record and a sidecar index.

    Returns one row per distinct ``source``, with its new ``archive`` and number of ``records``. A
    corrupt source writes no files and reports its error in ``fault``. Any gzip member layout is
    accepted. Records are streamed byte for byte and never fully loaded into memory.
    """
    sources_df = (
        archives.selectExpr("archive AS source").where("source IS NOT NULL").distinct()
    )
    location = Folder(archives.sparkSession, folder).location
    normalized_df = map_records(
        sources_df.repartitionByRange(max(sources_df.count(), 1), "source"),
        partial(warc_files.normalize, folder=location, level=level),
        "source string, archive string, records bigint, fault string",
    )
    return materialize(normalized_df, "archives")


def read_index(normalized_df: DataFrame) -> DataFrame:
    """Read the sidecar indexes, returning each record's location, id, type and URL.

    A row of ``normalized_df`` with a ``fault`` raises, so corruption is never silently skipped.
    """
    archive_or_error = (
        "coalesce(archive, raise_error(source || ' is damaged: ' || fault)) AS archive"
    )
    return map_records(
        normalized_df.selectExpr(archive_or_error),
        warc_files.read_indexes,
        _INDEX_FIELDS,
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the WARC fields, HTTP fields and ``payload`` for any subset of index rows.

    Field names are lowercased. Each archive is partitioned across tasks by byte range.
    """
    entries_df = (
        index_df.selectExpr(
            "archive", "offset", "length", f"offset div {RANGE_BYTES} AS range_no"
        )
        .repartition(
            get_shuffle_partitions(index_df.sparkSession), "archive", "range_no"
        )
        .sortWithinPartitions("archive", "offset")
    )
    return map_records(entries_df, warc_files.read_members, _RECORD_FIELDS)


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the page id and full payload size and digest for each record from ``write_archives``.

    Size and digest are computed from the payload for responses and read from headers for revisits.
    """
    is_response = "fields['warc-type'] = 'response'"
    declared_bytes = "bigint(http_fields['content-length'])"
    declared_digest = (
        f"substring(fields['warc-payload-digest'], {len(_DIGEST_LABEL) + 1})"
    )
    return records.select(
        *named_columns(
            page_id="bigint(fields['warc-page-id'])",
            payload_bytes=f"if({is_response}, length(payload), {declared_bytes})",
            payload_digest=f"if({is_response}, sha2(payload, 256), {declared_digest})",
            record_type="fields['warc-type']",
            refers_to="bigint(fields['warc-refers-to-page-id'])",
        )
    )
