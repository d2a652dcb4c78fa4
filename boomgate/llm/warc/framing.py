"""Serialize and parse WARC records and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_READ_BYTES = 1 << 20


class MalformedRecordError(ValueError):
    """Raised when a record has invalid framing or its content doesn't match its headers."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    return b"".join(
        [
            f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            CRLF,
            CRLF,
        ]
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().rstrip(CRLF).decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes incrementally, so that a corrupt length can't cause an oversized allocation."""
    parts = []
    while length > 0:
        parts.append(stream.read(min(length, _READ_BYTES)))
        if not parts[-1]:
            raise MalformedRecordError("the archive ends inside a record")
        length -= len(parts[-1])
    return b"".join(parts)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in an uncompressed stream. Header names are lowercased."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("a record doesn't start with a WARC version")
        headers = _read_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise MalformedRecordError("a record has no length")
        yield headers, _read_block(stream, int(headers["content-length"]))


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            head,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_response_payload(response: bytes) -> bytes:
    """Return an HTTP response body, decoding chunked transfer encoding but not content encodings such as gzip."""
    header_separator = _BLANK_LINE.search(response)
    if not response.startswith(b"HTTP/") or not header_separator:
        raise MalformedRecordError("the block is no HTTP response")
    if not _CHUNKED.search(response, 0, header_separator.end()):
        return response[header_separator.end() :]
    chunks, delimiter = [], header_separator
    while delimiter and (size_match := _CHUNK_SIZE.match(response, delimiter.end())):
        end = min(size_match.end() + int(size_match[1], 16), len(response))
        if int(size_match[1], 16) == 0:
            return b"".join(chunks)
        chunks.append(response[size_match.end() : end])
        delimiter = _LINE_END.match(response, end)
    raise MalformedRecordError("the chunked framing is broken")
