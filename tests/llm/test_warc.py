"""Tests for WARC processing. All pages and archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path

import pytest

from skyledger.llm import queries, warc
from skyledger.operators.frames import create_local_df
from skyledger.specifications import get_query_sql
from tests.comparison import assert_same_rows, collect_row_counts, run_sql
from tests.llm.corpus import with_clashing_columns


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
        f"X-Folded: a\r\n b\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record(0, b""),
    make_warc_record(1, make_warc_record(9, b"inner")),
    make_warc_record(2, bytes(range(256)) * 20_000),
]


def run_normalization(spark, folder: Path, **contents: bytes):
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    rows = [{"archive": str(folder / name)} for name in contents] * 2 + [
        {"archive": None}
    ]
    archives_df = create_local_df(spark, rows, "archive string")
    return warc.normalize_archives(archives_df, str(folder / "out"))


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    uncompressed = b"".join(RECORDS)
    split_mid_record = gzip.compress(uncompressed[:150]) + gzip.compress(
        uncompressed[150:]
    )
    archives_df = run_normalization(
        spark, tmp_path, one_stream=gzip.compress(uncompressed), two=split_mid_record
    )
    index_df = warc.read_index(archives_df)
    for (archive,) in archives_df.select("archive").collect():
        content = Path(archive.removeprefix("file:")).read_bytes()
        entries = (
            index_df.where(index_df.archive == archive).orderBy("offset").collect()
        )
        members = [
            content[entry.offset : entry.offset + entry.length] for entry in entries
        ]
        assert list(map(gzip.decompress, members)) == RECORDS
        assert b"".join(members) == content

    records = warc.read_records(index_df.where("record_id = '<urn:x:1>'")).collect()
    assert [row.payload for row in records] == [make_warc_record(9, b"inner")] * 2
    assert records[0].fields["x-folded"] == "a b"


def test_corrupt_archive_is_reported_and_leaves_no_output_file(spark, tmp_path):
    archives_df = run_normalization(
        spark,
        tmp_path,
        empty=b"",
        plain=RECORDS[0],
        cut_gzip=gzip.compress(RECORDS[2])[:-50],
        cut_record=gzip.compress(RECORDS[0] + RECORDS[2][:-50]),
        other_format=gzip.compress(b"hello"),
    )
    assert collect_row_counts(archives_df.selectExpr("records", "fault IS NULL")) == {
        (0, True): 1,
        (None, False): 4,
    }
    assert len(list((tmp_path / "out").iterdir())) == 2
    with pytest.raises(Exception, match="is damaged"):
        warc.read_index(archives_df).collect()


def test_deduplicates_identical_payloads(shuffling_spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\n" * 200_000
    pages = [(n, f"http://a.example/{n}", duplicate_html) for n in range(90, 0, -1)]
    pages += [
        (1, "a b\r\nInjected: 1", duplicate_html),
        (None, None, duplicate_html),
        (-5, "é", warc_like_html),
    ]
    pages += [
        (100, None, short_html),
        (101, None, short_html),
        (102, "", None),
        (103, "", ""),
    ]
    rows = (dict(zip(("page_id", "url", "html"), row)) for row in pages)
    pages_df = create_local_df(
        shuffling_spark, rows, "page_id bigint, url string, html string"
    )
    archives_df = warc.write_archives(
        with_clashing_columns(pages_df), str(tmp_path), datetime.now(UTC)
    )
    index_df = warc.read_index(
        warc.normalize_archives(archives_df, str(tmp_path / "out"))
    )
    records_df = warc.read_records(index_df)

    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 1)
            if html == duplicate_html and page_id != 1
            else ("response", None)
        )
        expected[page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref] += 1
    assert collect_row_counts(warc.describe_pages(records_df)) == expected

    records_by_id = {row.fields["warc-record-id"]: row for row in records_df.collect()}
    for row in records_by_id.values():
        assert "injected" not in row.fields
        if row.fields["warc-type"] == "revisit":
            response = records_by_id[row.fields["warc-refers-to"]]
            assert (row.payload, response.payload) == (b"", duplicate_html.encode())


def test_empty_input_returns_no_records(spark, tmp_path):
    pages_df = create_local_df(spark, [], "page_id bigint, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    query = queries.archived_pages
    assert_same_rows(
        query(spark, corpus_dir).toArrow(), run_sql(get_query_sql(query), corpus_dir)
    )
