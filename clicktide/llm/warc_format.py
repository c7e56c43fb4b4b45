"""WARC 1.1 records in Zstandard files, following the IIPC's "Zstandard Compression for WARC Files 1.0".

A file may begin with a skippable frame that holds the dictionary, optionally compressed. Each regular frame holds one
record. Any other skippable frames are extensions, which readers ignore.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

_FRAME_MAGIC = zstandard.FRAME_HEADER
_SKIPPABLE_HEADER = "<II"
_EXTENSION_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")


class CorruptArchiveError(ValueError):
    """Raised when part of an archive is malformed."""


class Record(NamedTuple):
    """A parsed frame. Header names are lowercase; a corrupt record has only its offset, size and ``error``."""

    offset: int
    frame_bytes: int
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content, usedforsecurity=False).digest()).decode()}"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest to the given headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([head.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores an archive's compression dictionary."""
    content = zstandard.compress(dictionary)
    return struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(content)) + content


def skippable_frame_header(size: int) -> bytes:
    """Build a frame header that tells readers to skip the next ``size`` bytes."""
    return struct.pack(_SKIPPABLE_HEADER, _EXTENSION_MAGIC, size)


def read_records(archive: bytes, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in an archive. If a frame cannot be decoded, yield an error record and resume at the next."""
    view = memoryview(archive)
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            magic, size = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
            if magic & ~0xF != _EXTENSION_MAGIC:
                end = _find_frame_end(view, offset)
                yield _parse_record(
                    _decompress(decompressor, view[offset:end], max_record_bytes),
                    offset,
                    end - offset,
                )
            elif (end := offset + struct.calcsize(_SKIPPABLE_HEADER) + size) > len(
                archive
            ):
                raise CorruptArchiveError("truncated skippable frame")
            elif magic == _DICTIONARY_MAGIC:
                decompressor = _dictionary_decompressor(
                    archive[end - size : end], max_record_bytes
                )
        except (CorruptArchiveError, zstandard.ZstdError, struct.error) as exc:
            next_frame_offset = archive.find(_FRAME_MAGIC, offset + 1)
            end = next_frame_offset if next_frame_offset > 0 else len(archive)
            yield Record(offset, end - offset, error=f"unreadable frame: {exc}")
        offset = end


def _dictionary_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _find_frame_end(archive: memoryview, start: int) -> int:
    """Find a frame's end offset by scanning its block headers (1 last-block bit, 2 type bits and 21 size bits)."""
    checksum_bytes = 4 * zstandard.get_frame_parameters(archive[start:]).has_checksum
    end = start + zstandard.frame_header_size(archive[start:])
    is_last = False
    while not is_last and end < len(archive):
        header = int.from_bytes(archive[end : end + 3], "little")
        is_last = header & 1
        end = end + 3 + (1 if header >> 1 & 3 == _RUN_LENGTH_BLOCK else header >> 3)
    if not is_last or end + checksum_bytes > len(archive):
        raise CorruptArchiveError("truncated frame")
    return end + checksum_bytes


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes | memoryview, max_bytes: int
) -> bytes:
    """Decompress a frame, with or without a declared size, never buffering much more than ``max_bytes``."""
    chunks, size = [], 0
    for chunk in decompressor.read_to_iter(frame):
        if (size := size + len(chunk)) > max_bytes:
            raise CorruptArchiveError(f"more than {max_bytes} bytes")
        chunks.append(chunk)
    return b"".join(chunks)


def _parse_record(content: bytes, offset: int, frame_bytes: int) -> Record:
    version, headers, body = _parse_message(content)
    block = body[: -len(_HEADER_TERMINATOR)]
    http_headers = None
    payload = block
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_message(block)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    is_complete = headers.get("warc-type") != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }

    if version not in _VERSIONS:
        error = "no WARC version line"
    elif missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        error = f"missing header {missing[0]}"
    elif not body.endswith(_HEADER_TERMINATOR) or headers["content-length"].lstrip(
        "0"
    ) != str(len(block)).lstrip("0"):
        error = "wrong content length"
    elif not _digest_matches(headers.get("warc-block-digest", ""), block):
        error = "wrong block digest"
    elif is_complete and not _digest_matches(
        headers.get("warc-payload-digest", ""), payload
    ):
        error = "wrong payload digest"
    else:
        return Record(offset, frame_bytes, headers, http_headers, payload)
    return Record(offset, frame_bytes, error=error)


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into start line, header fields and body. Repeated fields are joined by commas."""
    head, _, body = message.partition(_HEADER_TERMINATOR)
    start_line, *lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields: dict[str, str] = {}
    for name, _, value in (line.partition(":") for line in lines):
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields, body


def _digest_matches(expected_digest: str, content: bytes) -> bool:
    """Check content against a base32 or hexadecimal SHA-1 digest. Other algorithms are accepted unverified."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm != "sha1":
        return True
    digest = hashlib.sha1(content, usedforsecurity=False).digest()
    return value == (
        digest.hex()
        if len(value) == 2 * len(digest)
        else base64.b32encode(digest).decode().lower()
    )
