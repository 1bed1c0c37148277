"""WARC 1.1 (ISO 28500) record format: header serialization and streaming reads that don't buffer whole payloads."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_MAX_HEADER_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when an archive is malformed or truncated."""


def build_record_header(
    fields: Mapping[str, object], http_fields: Mapping[str, object], stored_bytes: int
) -> bytes:
    """Serialize the WARC and HTTP headers that precede a response payload, omitting fields set to None."""
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    content_fields = {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_header) + stored_bytes,
    }
    return _format_header("WARC/1.1", {**fields, **content_fields}) + http_header


def read_record_headers(stream: BinaryIO) -> Iterator[tuple[dict[str, str], int]]:
    """Yield each record's fields (names lowercased) and payload size. Consume the payload before advancing."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.startswith(b"WARC/"):
            raise WarcError(f"expected the start of a record, found {line[:40]!r}")
        parsed_lines = (
            entry.decode(errors="replace").partition(":")
            for entry in _read_header_lines(stream, _MAX_HEADER_BYTES)
        )
        fields = {
            name.lower(): value.strip(" \t\r\n") for name, _, value in parsed_lines
        }
        if not fields.get("content-length", "").isdecimal():
            raise WarcError("a record has no Content-Length")
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size -= sum(
                map(len, _read_header_lines(stream, min(size, _MAX_HEADER_BYTES)))
            )
        yield fields, size
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise WarcError("a record doesn't end where its Content-Length says")


def read_payload_chunks(
    stream: BinaryIO, size: int, chunk_bytes: int
) -> Iterator[tuple[int, bytes, int, str, bool]]:
    """Yield a payload as one or more tuples of (chunk_no, data, cumulative size, cumulative digest, is_last)."""
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, size)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise WarcError("a record is cut off")
        digest.update(data)
        yield chunk_no, data, stop, base64.b32encode(
            digest.digest()
        ).decode(), stop == size


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_header_lines(stream: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield lines up to and including the first empty line, reading at most ``limit`` bytes."""
    while line := stream.readline(limit):
        yield line
        limit = limit - len(line) if line.strip(b"\r\n") else 0
