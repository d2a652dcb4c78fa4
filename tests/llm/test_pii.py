"""Test PII detection and redaction against reference regexes. All addresses and numbers are synthetic."""

import random
import re

import pytest

from boomgate.llm import pii, queries
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    read_sample_texts,
    sha256,
    write_corpus,
)

CARD_NUMBER = "4111111111111111"
FUZZ_FRAGMENTS = [
    *"ab.@@+-() \n0019_%é😀",
    "255",
    "256",
    "1.2.",
    "x.org",
    CARD_NUMBER,
    "5500 0000 0000 0004",
    "+49 30 ",
    "1234",
]


def _is_luhn_valid(digits):
    return (
        sum(
            sum(map(int, str(int(d) * (1 + i % 2))))
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def expected_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and _is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(
            pattern, text if kind != "email" or "@" in text else ""
        )
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]


def test_base_spans_match_reference_regexes():
    for text in generate_fuzz_texts(random.Random(1), FUZZ_FRAGMENTS, 20_000, 25):
        assert [
            span for span in pii.find_spans(text) if span.kind in pii.BASE_KINDS
        ] == expected_spans(text), text


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("international_email", "an ", "jürgen@bücher.example", ", bitte"),
        ("spelled_email", "write to ", "ann [at] example [dot] org", " today"),
        ("url_login", "ftp://", "ann:hunter2", "@example.org/"),
        ("ipv6", "host ", "2001:db8::8a2e:370:7334", ": down"),
        ("ipv6", "node:", "2001:db8::7", "."),
        ("mac", "(", "00:00:5E:00:53:AF", ")"),
        ("street_address", "at ", "12B Old Example Street", ", Springfield"),
        ("embedded_card", "10.0.0.1 ", CARD_NUMBER, " paid"),
        ("embedded_card", "amex ", "3782 822463 10005", ""),
        ("iban", "to ", "DE89 3704 0044 0532 0130 00", " NOW"),
        ("iban", "", "GB82WEST12345698765432", "."),
        ("account", "Account no. ", "12-345678", "."),
        ("ssn", "SSN: ", "078-05-1120", ""),
        ("passport", "passport number ", "X1234567", " expired"),
        ("local_phone", "Tel: ", "(555) 010-0199", ""),
    ],
)
def test_detects_extended_pii_kinds_with_exact_boundaries(kind, before, value, after):
    assert (kind, len(before), len(before + value)) in pii.find_spans(
        before + value + after
    )


@pytest.mark.parametrize(
    "text",
    [
        "std::vector and a::b at 12:30:45, version 1.2.3, 300.1.1.1",
        "a hotel 5550100199 discount 12345678, account of 1999",
        "DE88 3704 0044 0532 0130 00, 4111111111111112, +1 555, @home, me@localhost",
    ],
)
def test_redaction_avoids_false_positives(text):
    assert pii.redact(text) == text


def test_redaction_removes_all_base_spans():
    for text in generate_fuzz_texts(random.Random(2), FUZZ_FRAGMENTS, 3000, 25):
        assert not expected_spans(pii.redact(text))


@pytest.mark.parametrize(
    "piece",
    ["1", "1.", "@", "a@", "+1", "::", "a:", "tel ", "://", "(at)", "AA11 ", " Street"],
)
def test_repeated_anchors_are_scanned_in_linear_time(piece):
    assert len(pii.find_spans(piece * 60_000)) <= 15_000


def test_personal_data_query_reports_every_base_span(spark, tmp_path, data_dir):
    texts = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(random.Random(3), FUZZ_FRAGMENTS, 300, 25)
        + read_sample_texts(data_dir)
    )
    result_df = queries.personal_data(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    for text, row in zip(
        texts, collect_sorted_tuples(result_df, *result_df.columns), strict=True
    ):
        spans = expected_spans(text or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row[1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in pii.BASE_KINDS),
            sha256(serialized),
        )
        assert row[6].startswith(serialized)


def test_redaction_preserves_rows_and_null_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 a@b.org +49 30 1234567!"),
        (3, "😀 a@b.org +49 30 1234567!"),
    ]
    redacted_rows = collect_sorted_tuples(
        pii.redact_pii(documents(spark, rows)), "doc_id", "text"
    )
    assert redacted_rows == [*rows[:2], *[(3, "😀 [EMAIL] [PHONE]!")] * 2]
