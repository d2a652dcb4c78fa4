"""Read WARC archives and reassemble segmented records, including those that span multiple files.

Unsegmented records are decoded without a shuffle. Only segments are shuffled, keyed by their origin record, so no
group is larger than one record. Each file is held in memory in compressed form while it is read, which suits files
of up to a few hundred megabytes.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boomgate.llm.tasks import Columns, rows_to_column_batches, map_batches, map_groups
from boomgate.llm.warc.framing import (
    MalformedRecordError,
    read_records,
    extract_response_payload,
)
from boomgate.operators.skew import salted_join
from boomgate.storage.files import escape_glob
from boomgate.storage.scratch import materialize

_RECORD_SCHEMA = """record_id string, record_type string, page_id long, url string, date string, refers_to string,
              payload binary, n_segments int, error string"""
_SEGMENT_SCHEMA = (
    "origin string, number long, total_length long, headers array<string>, block binary"
)


def _parse_int64(value: str | None) -> int | None:
    return (
        int(value)
        if value
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
        else None
    )


def _extract_verified_payload(headers: dict[str, str], block: bytes) -> bytes | None:
    if headers.get("warc-type") == "revisit":
        return None
    is_http = headers.get("warc-type") == "response" and headers.get(
        "content-type", ""
    ).startswith("application/http")
    payload = extract_response_payload(block) if is_http else block
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, payload).digest()
        if expected_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise MalformedRecordError("the payload doesn't match its digest")
    return payload


def _build_record_row(
    headers: dict[str, str], block: bytes, n_segments: int = 1, error: str | None = None
) -> dict:
    payload = None
    try:
        payload = None if error else _extract_verified_payload(headers, block)
    except MalformedRecordError as exc:
        error = str(exc)
    return {
        "record_id": headers.get("warc-segment-origin-id")
        or headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": _parse_int64(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "payload": payload,
        "n_segments": n_segments,
        "error": error,
    }


def _build_segment_row(headers: dict[str, str], block: bytes) -> dict:
    return {
        "origin": headers.get("warc-segment-origin-id") or headers["warc-record-id"],
        "number": _parse_int64(headers["warc-segment-number"]) or 0,
        "total_length": _parse_int64(headers.get("warc-segment-total-length")),
        "headers": [text for header in headers.items() for text in header],
        "block": block,
    }


def _parse_file(path: str, content: pa.Buffer, segmented: bool) -> Iterator[dict]:
    stream = pa.BufferReader(content)
    try:
        for headers, block in read_records(
            gzip.GzipFile(fileobj=stream)
            if content[:2].to_pybytes() == b"\x1f\x8b"
            else io.BufferedReader(stream)
        ):
            if (
                "warc-segment-number" in headers and "warc-record-id" in headers
            ) == segmented:
                yield (
                    _build_segment_row(headers, block)
                    if segmented
                    else _build_record_row(headers, block)
                )
    except (MalformedRecordError, gzip.BadGzipFile, zlib.error, EOFError) as exc:
        if not segmented:
            yield _build_record_row(
                {}, b"", 0, f"{path} is unreadable from here on: {exc}"
            )


def _parse_batches(
    segmented: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield from rows_to_column_batches(
                _parse_file(path, content.as_buffer(), segmented)
            )


def _reassemble_segments(segments: list[tuple]) -> Iterator[dict]:
    """Reassemble a record from its deduplicated segments, emitting one row per copy of the first segment."""
    segments.sort(key=lambda segment: segment.number)
    first = segments[0]
    block = b"".join(segment.block for segment in segments)
    error = None
    if [segment.number for segment in segments] != list(range(1, len(segments) + 1)):
        error = "segments are missing or contradict each other"
    elif segments[-1].total_length is None:
        error = "the last segment is missing"
    elif segments[-1].total_length != len(block):
        error = "the segments don't add up to the stated length"
    row = _build_record_row(
        dict(zip(first.headers[0::2], first.headers[1::2])), block, len(segments), error
    )
    return (row for _ in range(first.copies))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files under ``folder``, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``refers_to`` (a record id),
    ``payload`` (null for revisits), ``n_segments`` and ``error``. Corrupt data doesn't fail the job: a record with
    missing segments, a length or digest mismatch, or malformed chunks gets an ``error`` and a null payload. If the
    remainder of a file is unreadable, it is reported as a single error row.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(escape_glob(folder)).select("path", "content")
    segments = (
        map_batches(files, partial(_parse_batches, True), _SEGMENT_SCHEMA)
        .groupBy("origin", "number", "total_length", "block")
        .agg(F.min("headers").alias("headers"), F.count("*").alias("copies"))
    )
    unsegmented = map_batches(files, partial(_parse_batches, False), _RECORD_SCHEMA)
    return unsegmented.union(
        map_groups(segments, ["origin"], _reassemble_segments, _RECORD_SCHEMA)
    )


def build_archive_index(records: DataFrame) -> DataFrame:
    """Build an index from ``read_warc`` output, dropping payloads and resolving revisit records.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) describe the payload as read. For a revisit, they come from the
    referenced response, and ``refers_to`` becomes that response's ``page_id``. An unresolved revisit gets an ``error``.
    """
    metadata = records.withColumns(
        {"size": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)}
    )
    metadata = materialize(metadata.drop("payload"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = metadata.filter("digest IS NOT NULL").groupBy(
        F.col("record_id").alias("refers_to")
    )
    responses = responses.agg(
        F.expr("min(struct(page_id, size, digest))").alias("response")
    )
    revisits = salted_join(
        metadata.filter(is_revisit),
        responses,
        ["refers_to"],
        "left",
        spread_by="record_id",
    )
    return revisits.unionByName(
        metadata.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        F.coalesce("size", "response.size").alias("payload_bytes"),
        F.coalesce("digest", "response.digest").alias("payload_digest"),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
        "url",
        "n_segments",
        F.coalesce(
            "error",
            F.when(is_revisit & F.isnull("response"), "the response is missing"),
        ).alias("error"),
    )
