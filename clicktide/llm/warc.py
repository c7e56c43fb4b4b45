"""Read and write Zstandard-compressed web archives (WARC).

I/O goes through Spark's built-in reader and writer, so files may be on any file system that Spark supports, and task
retries leave no duplicate output.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.llm import warc_format
from clicktide.llm.batches import BLOCK_BYTES, blocks
from clicktide.operators.joins import salted_lookup_join
from clicktide.session import ScratchSpace
from clicktide.sources.files import SharedPath

SUFFIX = ".warc.zst"

T = TypeVar("T")

_RECORD_SCHEMA = """
    path string, offset bigint, frame_bytes bigint,
    headers map<string, string>, http_headers map<string, string>, payload binary, error string
"""
_DICTIONARY_BYTES = 64 << 10
_HEADER_BYTES = 512
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to the new directory ``path``, one WARC record per row.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records. Files roll over at about ``archive_bytes``, and each has a
    compression dictionary trained on its first records. Records are timestamped with ``captured_at`` (default: now).

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a page with a null id is
    always a response. Duplicate rows produce duplicate records, empty input produces no records, and other columns are
    ignored.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.selectExpr(
        "CAST(page_id AS bigint)",
        "url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in blocks(batch)
            for row in block.to_pylist()
        )
        for archive in _pack_archives(
            (_format_page_record(date, **row) for row in rows), archive_bytes
        ):
            # The text writer appends a line feed to each row, so wrap it in a trailing skippable frame.
            yield pa.record_batch(
                [[archive + warc_format.skippable_frame_header(1)]], ["archive"]
            )

    with ScratchSpace(spark) as scratch:
        eligible = pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        content_hashes = scratch.store(
            eligible.select("page_id", "content"), "page-contents"
        )
        revisits = scratch.store(_find_revisits(content_hashes), "revisits")
        pages_with_refs = pages.join(revisits, ["page_id", "content"], "left").drop(
            "content"
        )
        files = pages_with_refs.mapInArrow(build_archives, "archive binary").select(
            F.col("archive").cast("string")
        )
        files.write.option("maxRecordsPerFile", 1).text(
            path, compression="none", lineSep="\n"
        )
    output_dir = SharedPath(spark, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            output_dir.rename(name, name.removesuffix(".txt") + SUFFIX)


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` into one row per record.

    The columns are the file's ``path``, the frame's ``offset`` and ``frame_bytes``, the WARC ``headers`` and any
    ``http_headers`` keyed by lowercase name, the ``payload``, and ``error``. A record with an invalid frame, version,
    mandatory header, length or digest, or that decompresses to more than ``max_record_bytes``, produces a row with
    ``error`` set; subsequent records are still read. A task holds one file in memory at a time, and Spark limits a
    file to 2 GB.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                records = warc_format.read_records(content.as_py(), max_record_bytes)
                sized_records = (
                    (record, _HEADER_BYTES + len(record.payload or b""))
                    for record in records
                )
                while block := _take_until_budget(sized_records, BLOCK_BYTES):
                    columns = [
                        [file_path] * len(block),
                        *map(list, zip(*block, strict=True)),
                    ]
                    yield pa.record_batch(columns, schema=arrow_schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return files.select("path", "content").mapInArrow(parse_archives, schema)


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`write_warc`. Return null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def _find_revisits(content_hashes: DataFrame) -> DataFrame:
    """Return pages that duplicate the content of a page with a larger id, with the largest such id as ``refers_to``."""
    id_ranges = content_hashes.groupBy("content").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("earliest")
    )
    duplicates = id_ranges.where("earliest < refers_to").drop("earliest")
    return (
        salted_lookup_join(content_hashes, duplicates, ["content"])
        .where("page_id < refers_to")
        .distinct()
    )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'unknown' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(payload)
    if refers_to is None:
        return warc_format.format_record(headers, http_head + payload)
    headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    headers["WARC-Profile"] = (
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    return warc_format.format_record(headers, http_head)


def _pack_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    while samples := _take_until_budget(
        _with_sizes(records), min(BLOCK_BYTES, archive_bytes)
    ):
        try:
            dictionary = zstandard.train_dictionary(
                _DICTIONARY_BYTES, samples, k=256, d=8
            )
        except zstandard.ZstdError:
            # Training fails with too few records, and the format makes the dictionary optional.
            dictionary = None
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, write_checksum=True
        ).compress
        frames = (
            [warc_format.dictionary_frame(dictionary.as_bytes())] if dictionary else []
        )
        frames += map(compress, samples)
        yield b"".join(
            chain(
                frames,
                _take_until_budget(
                    _with_sizes(map(compress, records)),
                    archive_bytes - sum(map(len, frames)),
                ),
            )
        )


def _with_sizes(parts: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    return ((part, len(part)) for part in parts)


def _take_until_budget(sized_items: Iterator[tuple[T, int]], budget: int) -> list[T]:
    """Consume and return the next items, up to and including the one that exhausts the size budget."""
    items = []
    while budget > 0 and (entry := next(sized_items, None)):
        items.append(entry[0])
        budget -= entry[1]
    return items
