"""Write pages to WARC archives, deduplicating payloads with revisit records and segmenting large records."""

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.llm.tasks import (
    Columns,
    iter_rows,
    rows_to_column_batches,
    map_batches,
    slice_text_batches,
    to_utf8_bytes,
)
from boomgate.llm.warc.framing import build_chunked_response, serialize_record
from boomgate.operators.skew import with_group_aggregates
from boomgate.storage.files import Location
from boomgate.storage.scratch import Scratch

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
# Uncompressed block bytes per file. Segmentation caps record size, so limiting the record count caps file size.
FILE_BYTES = 128 << 20
COMPRESSION_LEVEL = 1

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _with_record_ids(pages: DataFrame) -> DataFrame:
    """Add deterministic, content-based record ids so that task retries write the same ids."""
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        to_utf8_bytes("html").alias("text"),
    )
    hashed_pages = hashed_pages.withColumn("digest", F.sha2("text", 256))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return hashed_pages.withColumn("record_id", record_id)


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Find pages that duplicate the payload of a page with a smaller id.

    Returns each duplicate's ``record_id``, with the original's record id as ``refers_to``.
    """
    original = F.expr("min(struct(page_id IS NULL, page_id, record_id))")
    matched = with_group_aggregates(
        digests, ["digest"], {"original": original}, spread_by="record_id"
    )
    duplicates = matched.filter("NOT page_id <=> original.page_id")
    return duplicates.selectExpr(
        "record_id", "original.record_id AS refers_to"
    ).distinct()


def _serialize_page_records(
    page: tuple, date: str, segment_bytes: int
) -> Iterator[bytes]:
    url = page.url and _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page.url
    )
    common_headers = {
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
    }
    page_headers = common_headers | {
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Page-ID": page.page_id,
    }
    if page.refers_to:
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page.refers_to,
        }
        yield serialize_record(revisit_headers | page_headers, b"")
        return
    block = build_chunked_response(page.text, CHUNK_BYTES)
    first_segment, *continuations = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    response_headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http;msgtype=response",
    }
    yield serialize_record(
        response_headers
        | page_headers
        | {"WARC-Segment-Number": 1 if continuations else None},
        first_segment,
    )
    for number, segment in enumerate(continuations, start=2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{page.record_id[:-1]}#{number}>",
            "WARC-Segment-Origin-ID": page.record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number == len(continuations) + 1 else None
            ),
        }
        yield serialize_record(common_headers | continuation_headers, segment)


def _to_gzip_member(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the final byte, which the text writer's NUL separator restores.

    That byte is the most significant byte of the uncompressed length, so it is zero for records under 16 MiB. Larger
    records get an empty member appended so that the output still ends in a zero byte.
    """
    member = gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _encode_gzip_members(
    date: str, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = iter_rows(slice_text_batches(batches))
    return rows_to_column_batches(
        {"member": _to_gzip_member(record)}
        for page in pages
        for record in _serialize_page_records(page, date, segment_bytes)
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``*.warc.gz`` files into a new folder. Other columns are ignored.

    Payloads of 100 bytes or more are deduplicated: pages with the smallest id (nulls last) are written as responses,
    and the rest as revisit records referring to one of them. Null html becomes an empty payload, a null id or URL omits
    that header, and control characters and spaces in URLs are percent-encoded. Duplicate rows produce duplicate records.
    Spark's built-in writer commits the files, so failed tasks leave no partial output. ``captured_at`` defaults to now.
    """
    spark = pages.sparkSession
    pages_with_ids = _with_record_ids(pages)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Scratch(spark) as scratch:
        digests = pages_with_ids.filter(F.length("text") >= MIN_REVISIT_BYTES).select(
            "page_id", "record_id", "digest"
        )
        revisits = scratch.materialize(_find_revisits(scratch.materialize(digests)))
        pages_with_revisits = pages_with_ids.join(revisits, "record_id", "left")
        members = map_batches(
            pages_with_revisits,
            partial(_encode_gzip_members, date, segment_bytes),
            "member binary",
        )
        writer = members.select(F.col("member").cast("string")).write
        writer.option("maxRecordsPerFile", max(FILE_BYTES // segment_bytes, 1)).text(
            folder, "none", lineSep="\0"
        )
    for name in Location(spark, folder).names():
        if name.endswith(".txt"):
            Location(spark, f"{folder}/{name}").move_to(
                f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            )
