"""Round-trip tests for the WARC writer and reader. The corrupt records are synthetic."""

import gzip
import io
import random
import zlib

import pytest

from boomgate.llm import queries
from boomgate.llm.warc.framing import (
    MalformedRecordError,
    build_chunked_response,
    read_records,
    serialize_record,
    extract_response_payload,
)
from boomgate.llm.warc.reader import build_archive_index, read_warc
from boomgate.llm.warc.writer import write_warc
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    random_prose,
    sha256,
    write_corpus,
)

CHUNKED_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: gzip, Chunked\r\n\r\n"
)


def segments(record_id, payload, total=None):
    block = build_chunked_response(payload, 7)
    parts = [block[start : start + 30] for start in range(0, len(block), 30)]
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    records = [
        serialize_record(response_headers | {"WARC-Segment-Number": 1}, parts[0])
    ]
    for segment_number, part in enumerate(parts[1:], 2):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{record_id}{segment_number}",
            "WARC-Segment-Origin-ID": record_id,
        }
        headers["WARC-Segment-Total-Length"] = (
            (total or len(block)) if segment_number == len(parts) else None
        )
        records.append(
            serialize_record(headers | {"WARC-Segment-Number": segment_number}, part)
        )
    return records


def test_archive_round_trip_returns_all_payloads_and_resolves_revisits(spark, tmp_path):
    embedded_framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 600
    htmls = [*EDGE_CASE_TEXTS, embedded_framing, "é" * 50, "x" * 99] * 3
    pages = [
        (100 - i, None if i % 2 else "http://a/\r\nb c", html)
        for i, html in enumerate(htmls)
    ]
    pages += [pages[-3], pages[7], (None, "u", "é" * 50), (None, "u", "z" * 200)]
    expected = []
    for page_id, _, html in pages:
        payload_size = len((html or "").encode())
        original_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        type_and_reference = (
            ("revisit", original_id)
            if payload_size >= 100 and original_id != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, payload_size, sha256(html or ""), *type_and_reference, None)
        )
    actual_df = queries.archive_round_trip(
        spark, write_corpus(tmp_path, pages=pages)
    ).drop("url", "n_segments")
    assert sorted(map(repr, map(tuple, actual_df.collect()))) == sorted(
        map(repr, expected)
    )


def test_writes_one_gzip_member_per_record_and_preserves_payloads(spark, tmp_path):
    pages = [
        (
            page_id,
            f"http://example.org/{page_id}",
            random_prose(random.Random(page_id), 40 * page_id),
        )
        for page_id in range(9)
    ]
    write_warc(
        make_df(spark, TABLE_SCHEMAS["pages"], pages),
        str(tmp_path / "out"),
        segment_bytes=100,
    )

    record_types = []
    for path in (tmp_path / "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            [(headers, block)] = read_records(
                io.BytesIO(decompressor.decompress(remaining))
            )
            assert decompressor.eof and len(block) <= 100
            record_types.append(headers["warc-type"])
            remaining = decompressor.unused_data
    assert (
        record_types.count("response") == len(pages)
        and record_types.count("continuation") > 100
    )
    actual = collect_sorted_tuples(
        read_warc(spark, str(tmp_path / "out")), "page_id", "url", "payload"
    )
    assert actual == [(page_id, url, html.encode()) for page_id, url, html in pages]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    payload = bytes(range(256))
    records = [
        *segments("whole", payload),
        segments("whole", payload)[3],
        *segments("no start", payload)[1:],
        *segments("no end", payload)[:-1],
        *segments("gap", payload)[:2],
        *segments("gap", payload)[3:],
        *segments("wrong length", payload, total=5),
        serialize_record(
            {
                "WARC-Type": "resource",
                "WARC-Record-ID": "altered",
                "WARC-Payload-Digest": "sha1:AAAA",
            },
            b"x",
        ),
        serialize_record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "orphan",
                "WARC-Refers-To": "gone",
            },
            b"",
        ),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[0::2]))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + gzip.compress(records[0])[:-40]
    )

    rows_by_id = {
        row.record_id: row for row in read_warc(spark, str(tmp_path)).collect()
    }
    assert rows_by_id.pop("whole").payload == payload and not any(
        row.payload for row in rows_by_id.values()
    )
    assert "b.warc.gz is unreadable" in rows_by_id.pop(None).error
    assert {record_id: row.error for record_id, row in rows_by_id.items()} == {
        "no start": "segments are missing or contradict each other",
        "gap": "segments are missing or contradict each other",
        "no end": "the last segment is missing",
        "wrong length": "the segments don't add up to the stated length",
        "altered": "the payload doesn't match its digest",
        "orphan": None,
    }
    revisits_df = build_archive_index(read_warc(spark, str(tmp_path))).filter(
        "record_type = 'revisit'"
    )
    assert collect_sorted_tuples(revisits_df, "error") == [("the response is missing",)]


def test_payload_extraction_handles_chunk_extensions_trailers_and_plain_bodies():
    assert (
        extract_response_payload(
            CHUNKED_RESPONSE_HEADERS
            + b"A;x=1\r\n0123\r\n6789\r\n1\nz\n0\r\nExpires: 0\r\n\r\n"
        )
        == b"0123\r\n6789z"
    )
    assert extract_response_payload(b"HTTP/1.0 200 OK\n\n3\r\nabc") == b"3\r\nabc"


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nabc\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"x\r\n", b"f" * 40 + b"\r\nabc"],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(MalformedRecordError):
        extract_response_payload(CHUNKED_RESPONSE_HEADERS + body)
