"""Tests for WARC archives: lossless round trips and error handling for deliberately corrupted archives."""

from __future__ import annotations

import base64
import hashlib
import struct

import pyarrow.parquet as pq
import pytest
import zstandard

from clicktide.llm import queries
from clicktide.llm.warc import read_warc, write_warc
from clicktide.llm.warc_format import dictionary_frame, format_record, read_records
from tests.llm.odd_rows import EDGE_CASE_TEXTS
from tests.support import to_multiset, create_dataframe, write_parquet

PAGES_SCHEMA = "page_id bigint, url string, html string, payload int, refers_to int"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
RECORD = format_record(HEADERS, b"hello")


def expected_listing(pages):
    max_page_id_by_html = {
        html or "": page_id for page_id, html in sorted(pages, key=lambda page: page[0])
    }
    for page_id, html in pages:
        payload = (html or "").encode()
        response_id = max_page_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref, None


def read_error_types(archive: bytes, max_bytes: int = 1 << 20) -> list[str | None]:
    return [
        record.error and record.error.partition(":")[0]
        for record in read_records(archive, max_bytes)
    ]


def test_archived_pages_lists_every_page(spark, corpus):
    pages = [
        (row["page_id"], row["html"])
        for row in pq.read_table(f"{corpus}/pages.parquet").to_pylist()
    ]
    assert to_multiset(queries.archived_pages(spark, corpus)) == to_multiset(
        expected_listing(pages)
    )


def test_duplicate_payloads_refer_to_highest_page_id_on_edge_case_rows(spark, tmp_path):
    pages = [
        *enumerate([*EDGE_CASE_TEXTS, "WARC/1.1\r\n\r\n", *["hot"] * 3000], start=-3),
        (2, EDGE_CASE_TEXTS[5]),
    ]
    urls = [None, "http://é.example/a b\r\nWARC-Type: x"]
    rows = [(page_id, urls[page_id % 2], html, 0, 0) for page_id, html in pages]
    write_parquet(tmp_path / "pages.parquet", PAGES_SCHEMA, rows)
    assert to_multiset(queries.archived_pages(spark, str(tmp_path))) == to_multiset(
        expected_listing(pages)
    )


def test_files_roll_over_and_decompress_with_standard_zstd_reader(
    spark, corpus, tmp_path
):
    pages_df = queries.read_table(spark, corpus, "pages").selectExpr(
        "page_id", "url", "repeat(html, 3) AS html"
    )
    write_warc(
        pages_df.coalesce(1),
        str(tmp_path / "out"),
        min_revisit_bytes=1 << 30,
        archive_bytes=200_000,
    )
    files = sorted((tmp_path / "out").glob("*.warc.zst"))
    record_count = 0
    for archive in (path.read_bytes() for path in files[:-1]):
        magic, size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
            archive, read_across_frames=True
        )
        record_count += reader.read().count(b"WARC/1.1\r\n")
    records = read_warc(spark, str(tmp_path / "out")).collect()
    assert (
        0
        < record_count
        == sum(not record.path.endswith(files[-1].name) for record in records)
    )
    assert sorted(record.payload.decode() for record in records) == sorted(
        page.html for page in pages_df.collect()
    )


def test_small_payloads_and_null_page_ids_are_written_as_responses(spark, tmp_path):
    rows = [
        (page_id, "u", html, 0, 0)
        for page_id, html in {1: "a", 2: "a", 3: "bb", 4: "bb", None: "bb"}.items()
    ]
    write_warc(
        create_dataframe(spark, PAGES_SCHEMA, rows),
        str(tmp_path / "out"),
        min_revisit_bytes=2,
    )
    types_df = read_warc(spark, str(tmp_path / "out")).selectExpr(
        "headers['warc-type']", "headers['warc-refers-to']"
    )
    assert to_multiset(types_df) == to_multiset(
        [("response", None)] * 4 + [("revisit", "<urn:page:4>")]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_parquet(tmp_path / "pages.parquet", PAGES_SCHEMA, [])
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("compressed", [True, False])
def test_reader_uses_leading_dictionary_frame(compressed):
    dict_frame = (
        dictionary_frame(RECORD)
        if compressed
        else struct.pack("<II", 0x184D2A5D, len(RECORD)) + RECORD
    )
    dictionary = zstandard.ZstdCompressionDict(RECORD)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    assert [
        record.payload
        for record in read_records(dict_frame + compress(RECORD) * 2, 1000)
    ] == [b"hello"] * 2
    assert read_error_types(compress(RECORD)) == ["unreadable frame"]


@pytest.mark.parametrize(
    ("record", "error"),
    [
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "no WARC version line"),
        (RECORD.replace(b"WARC-Date", b"Date"), "missing header warc-date"),
        (RECORD.replace(b"Length: 5", b"Length: 6"), "wrong content length"),
        (RECORD * 2, "wrong content length"),
        (RECORD.replace(b"hello", b"jello"), "wrong block digest"),
        (
            format_record({**HEADERS, "WARC-Payload-Digest": "sha1:AAAA"}, b"hello"),
            "wrong payload digest",
        ),
    ],
)
def test_reader_reports_malformed_record_and_continues(record, error):
    assert read_error_types(
        zstandard.compress(record) + zstandard.compress(RECORD)
    ) == [error, None]


def test_reader_reports_corrupt_truncated_and_oversized_frames():
    frame = zstandard.compress(RECORD)
    assert read_error_types(frame + b"junk in between" + frame) == [
        None,
        "unreadable frame",
        None,
    ]
    assert all(
        read_error_types(frame + frame[:size]) == [None, "unreadable frame"]
        for size in range(1, len(frame))
    )
    assert read_error_types(zstandard.compress(bytes(1 << 22)) + frame) == [
        "unreadable frame",
        None,
    ]
