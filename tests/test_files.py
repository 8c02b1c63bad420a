"""Tests for listing, reading and restoring source files. Malformed content is synthetic."""

from __future__ import annotations

import gzip
from datetime import date
from itertools import batched, chain, islice, product, repeat

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger import schemas
from skyledger.errors import NoFlightFilesFound
from skyledger.operators.frames import create_local_df
from skyledger.sources import archive, file_tasks, landing
from skyledger.sources.filesystem import Folder
from skyledger.sources.landing import LandingZone
from skyledger.sources.lookup_files import read_zone_file
from tests.builders import (
    csv_line,
    make_csv_lines,
    make_flight_csv_lines,
    make_flight_record,
)
from tests.comparison import collect_row_counts

DAY = date(2026, 3, 1)


def read_numbered_lines(files: dict[str, str], batch_size: int) -> list[tuple]:
    rows = []
    for name, text in files.items():
        chunks = map(pa.array, batched(text.split("\n"), batch_size))
        for batch in file_tasks.number_records(chunks, {"source_file": name}, ["a"]):
            rows += batch.to_pylist()
    return [(row["source_file"], row["record_no"], row["line"]) for row in rows]


@settings(deadline=None, database=None)
@given(
    files=st.lists(
        st.lists(st.lists(st.text('a,"\n\r é'), min_size=1), min_size=1), min_size=1
    ),
    line_end=st.sampled_from(["\n", "\r\n", "\n\n"]),
    batch_size=st.integers(1, 9),
)
def test_records_round_trip_across_line_and_batch_boundaries(
    files, line_end, batch_size
):
    lines_by_file = {
        f"f{n}": [csv_line(fields) for fields in file] for n, file in enumerate(files)
    }
    file_contents = {
        name: line_end.join(lines) for name, lines in lines_by_file.items()
    }
    assert read_numbered_lines(file_contents, batch_size) == [
        (name, record_no, line)
        for name, lines in lines_by_file.items()
        for record_no, line in enumerate(lines)
    ]


def test_unbalanced_quotes_do_not_merge_rows():
    lines = ["a,b", '5" nail,x', '6" nail,y', '"never closed,z', "last,row"]
    assert [
        line for *_, line in read_numbered_lines({"f": "\n".join(lines)}, 2)
    ] == lines


def test_buffering_is_bounded_for_unclosed_quote(monkeypatch):
    monkeypatch.setattr(file_tasks, "LONGEST_QUOTE_BYTES", 1000)
    infinite_chunks = map(pa.array, chain([['"never closed']], repeat(["a,b"] * 10)))
    rows = chain.from_iterable(
        chunk.to_pylist() for chunk in file_tasks.merge_multiline_rows(infinite_chunks)
    )
    assert list(islice(rows, 3)) == ['"never closed', "a,b", "a,b"]


def test_record_limit_stops_decompression_early(sender):
    sender.flights(
        f"{DAY}/a", *(make_flight_record(dest=str(n)) for n in range(100_000))
    )
    file = sender.root / f"flights/{DAY}/a.csv.gz"
    file.write_bytes(file.read_bytes()[:-100])
    files = sender.landing.files(DAY)
    preview_df = sender.landing.read_lines(files, records=2).select(
        "record_no", "damage"
    )
    assert collect_row_counts(preview_df) == {(0, None): 1, (1, None): 1, (2, None): 1}
    assert sender.landing.read_lines(files).where("damage = 'bad_gzip'").count() == 1


def test_csv_fields_round_trip(spark):
    rows = [
        ["", ""],
        ['"'],
        ['a,"b"', "", "c\n\\"],
        ["x" * 200_000 + '"' * 20_000, ","],
        [" ", "é"],
    ]
    lines_df = create_local_df(
        spark, [{"line": csv_line(row)} for row in rows], "line string"
    )
    assert [
        row[0] for row in lines_df.selectExpr(landing.csv_fields_expr("line")).collect()
    ] == rows


def test_only_flight_files_are_listed(spark, sender):
    flight_files = ["in/2026-03-01/B.csv.gz", "in/2026-03-01/a/deep/_c.csv.gz"]
    other_files = ["in/2026-03-01/d.csv", "in/2026-03-02/e.txt", "in/20260303/f.csv.gz"]
    for path in flight_files + other_files:
        sender.send(path, ["x"])
    zone = LandingZone(spark, str(sender.root), prefix="/in/")
    assert (
        sorted(file.source_file for file in zone.files(DAY).rows.collect())
        == flight_files
    )
    assert zone.folder_dates() == [DAY]
    with pytest.raises(NoFlightFilesFound):
        zone.files("2026-03-02")
    for bad_date in ("20260303", "2026-02-30"):
        with pytest.raises(ValueError):
            zone.files(bad_date)


@pytest.mark.parametrize("is_lopsided", [False, True])
def test_read_maps_columns_by_file_header_and_preserves_record_numbers(
    sender, monkeypatch, is_lopsided
):
    monkeypatch.setattr(landing, "is_lopsided_scan", lambda *_: is_lopsided)
    records = [
        make_flight_record(tail_number=f"N\r\n{n}", dest=str(n))
        for n in range(1, 12_001)
    ]
    reordered_lines = make_csv_lines([" Dest", "TAIL_NUMBER "], records)
    sender.send("flights/2026-03-01/a.csv.gz", make_flight_csv_lines(*records))
    sender.send("flights/2026-03-01/b.csv.gz", reordered_lines, line_end="\r\n")
    raw_df = sender.landing.read(sender.landing.files(DAY))
    intact_df = raw_df.where(
        r"raw_dest = string(record_no) AND raw_tail_number = 'N\r\n' || record_no"
    )
    assert (raw_df.count(), intact_df.count()) == (24_002, 24_000)


def test_restore_preserves_line_order(spark, tmp_path):
    texts = [f'line {n}, "é"' for n in range(3 * archive.LINES_PER_CHUNK)]
    rows = [
        {"source_file": name, "line_no": line_no, "line_text": text}
        for name in ("a b/c%41.csv.gz", "plain.txt")
        for line_no, text in enumerate(texts, -5000)
    ]
    root = tmp_path / "odd %20 root"
    lines_df = create_local_df(spark, reversed(rows), schemas.DELIVERED_LINES_SCHEMA)
    archive.restore_files(lines_df, Folder(spark, str(root)))
    content = ("\n".join(texts) + "\n").encode()
    assert gzip.decompress((root / "a b/c%41.csv.gz").read_bytes()) == content
    assert (root / "plain.txt").read_bytes() == content


def test_restore_rejects_path_traversal(spark, tmp_path):
    line = {"source_file": "a/../../escape.txt", "line_no": 1, "line_text": "x"}
    lines_df = create_local_df(spark, [line], schemas.DELIVERED_LINES_SCHEMA)
    with pytest.raises(Exception, match="leaves the landing zone"):
        archive.restore_files(lines_df, Folder(spark, str(tmp_path / "root")))
    assert not list(tmp_path.rglob("escape.txt"))


def test_restore_flight_files_ignores_non_flight_paths(spark, sender):
    paths = ["notes/../readme.txt", "flights", f"flights/{DAY}/a.csv.gz"]
    lines = [{"source_file": path, "line_no": 1, "line_text": "x"} for path in paths]
    archive.restore_flight_files(
        create_local_df(spark, lines, schemas.DELIVERED_LINES_SCHEMA), sender.landing
    )
    assert [path.name for path in sender.root.rglob("*") if path.is_file()] == [
        "a.csv.gz"
    ]


def test_timezone_file_maps_columns_by_position(spark, sender):
    path = sender.send(
        "zones.csv", ["timezone,iata_code", "AAA,UTC", "NA,N/A", " b ,nowhere"]
    )
    assert set(collect_row_counts(read_zone_file(spark, path))) == {
        ("AAA", "UTC"),
        (None, None),
        (" b ", "nowhere"),
    }


def test_restore_worker_receives_one_chunk_at_a_time(spark, tmp_path, monkeypatch):
    pack_chunk = file_tasks.pack_chunk

    def pack_chunk_size(chunk):
        size = pa.array([f"{len(chunk)} ".encode()])
        return pack_chunk(chunk).drop_columns("content").append_column("content", size)

    monkeypatch.setattr(file_tasks, "pack_chunk", pack_chunk_size)
    lines_df = spark.range(2 * archive.LINES_PER_CHUNK + 1).selectExpr(
        "id line_no", "'a' line_text"
    )
    archive.restore_file(lines_df, Folder(spark, str(tmp_path)), "sizes.txt")
    sizes = map(int, (tmp_path / "sizes.txt").read_text().split())
    assert list(sizes) == [archive.LINES_PER_CHUNK, archive.LINES_PER_CHUNK, 1]


def test_split_fields_matches_sql_on_short_rows_including_malformed_quotes(spark):
    texts = [
        None,
        *("".join(row) for size in range(8) for row in product('é,"\n', repeat=size)),
    ]
    for inputs in (texts, [text for text in texts if '"' not in (text or "")]):
        lines_df = create_local_df(
            spark, [{"line": text} for text in inputs], "line string"
        )
        expected = (
            lines_df.selectExpr(landing.csv_fields_expr("line"))
            .toArrow()[0]
            .to_pylist()
        )
        assert file_tasks.split_fields(pa.array(inputs)).to_pylist() == expected


@pytest.mark.parametrize("is_lopsided", [False, True])
def test_ragged_and_corrupt_records_do_not_shift_fields_between_rows(
    sender, monkeypatch, is_lopsided
):
    monkeypatch.setattr(landing, "is_lopsided_scan", lambda *_: is_lopsided)
    sender.send(
        f"flights/{DAY}/a.csv.gz",
        ["dest,origin", "a", '"","b,""c"', "d,e,f", ",g", "h"],
    )
    (sender.root / f"flights/{DAY}/b.csv.gz").write_text("not gzip at all")
    raw_df = sender.landing.read(sender.landing.files(DAY))
    actual_df = raw_df.select(
        "record_no", "raw_dest", "raw_origin", "raw_distance", "has_extra_fields"
    )
    assert collect_row_counts(actual_df) == {
        (0, "dest", "origin", None, False): 1,
        (1, "a", None, None, False): 1,
        (2, None, 'b,"c', None, False): 1,
        (3, "d", "e", None, True): 1,
        (4, None, "g", None, False): 1,
        (5, "h", None, None, False): 1,
        (None, None, None, None, None): 1,
    }
    assert sender.landing.read_lines(sender.landing.files(DAY)).count() == 7
