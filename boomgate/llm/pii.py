"""Detect and redact personally identifiable information (PII) using anchor expansion.

One Aho-Corasick pass finds the anchors: at-signs, digits, plus signs, URL schemes and keywords that precede an
identifier. A small deterministic parser then expands each anchor to the boundaries of its value and validates it.
Text without anchors is never rescanned, and no parser reads the same range twice, so detection runs in linear time.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from itertools import product
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.llm.tasks import Columns, with_computed_columns

# PII kinds with a fixed grammar. Matches of each kind are leftmost and non-overlapping; invalid ones aren't retried.
BASE_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# A parser takes the text, an anchor's start and end, and ``floor``, the offset up to which it has already scanned.
# It returns the updated scan offset and the start and end of every valid value.
ParseResult = tuple[int, list[tuple[int, int]]]
Parser = Callable[[str, int, int, int], ParseResult]

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_OR_COLON = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_UNICODE_DOMAIN = re.compile(r"[\w-]++(?:\.[\w-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[\w-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[\w-]++)++", re.IGNORECASE
)
_IPV4_CANDIDATE = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD_LAYOUT = re.compile(
    r"\b(?:\d{15,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})\b",
    re.ASCII,
)
_COLON_RUN = re.compile(r"[0-9A-Fa-f:]*+(?:\.[0-9]++)*+")
_MAC = re.compile(r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}")
_IBAN = re.compile(
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?)\b"
)
_HOUSE_NUMBER_AND_STREET = re.compile(r"\b[0-9]{1,5}[A-Z]?(?: [A-Z][a-z]{1,19}){1,3}\Z")
# The text allowed between a keyword such as "account" and its value.
_KEYWORD_SEPARATOR = r"\b(?i:\.? ?(?:number|num|no|nr|id)\b)?(?i: is)?[ .:#=]{1,4}"


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    """Check for an IPv6 address with at least three groups. Shorter ones, such as ``a::b``, are usually source code."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall(r"\w+", value)) >= 3


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _find_run_start(
    text: str, pos: int, floor: int, predicate: Callable[[str], bool]
) -> int:
    while pos > floor and predicate(text[pos - 1]):
        pos -= 1
    return pos


def _is_unicode_local_part_char(sign: str) -> bool:
    return sign in _LOCAL_PART_CHARS or sign.isalnum()


def _make_anchored_parser(
    pattern: re.Pattern, validator: Callable[[str], bool]
) -> Parser:
    """Build a parser for values that begin with their anchor."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = pattern.match(text, start)
        return (
            (match.end(), [match.span()] if validator(match[0]) else [])
            if match
            else (end, [])
        )

    return parse


def _make_after_anchor_parser(
    separator: str, value: str, validator: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for values that follow a keyword or URL scheme. Keywords must start at a word boundary."""
    pattern = re.compile(f"{separator}({value})")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        inside_word = start > 0 and text[start].isalpha() and text[start - 1].isalnum()
        match = None if inside_word else pattern.match(text, end)
        return (
            (match.end(), [match.span(1)])
            if match and validator(match[1])
            else (floor, [])
        )

    return parse


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_start = _find_run_start(text, start, floor, _LOCAL_PART_CHARS.__contains__)
    domain = _DOMAIN.match(text, end)
    return (
        (domain.end(), [(local_start, domain.end())])
        if domain and local_start < start
        else (end, [])
    )


def _parse_international_email(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    local_start = _find_run_start(text, start, floor, _is_unicode_local_part_char)
    domain = _UNICODE_DOMAIN.match(text, end)
    # The email standard's length limits prevent matching a whole paragraph in languages written without spaces.
    is_valid = (
        domain
        and 0 < start - local_start <= 64
        and len(domain[0]) <= 255
        and not text[local_start : domain.end()].isascii()
    )
    return (domain.end(), [(local_start, domain.end())]) if is_valid else (end, [])


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_end = start - 1 if start > floor and text[start - 1] == " " else start
    local_start = _find_run_start(text, local_end, floor, _is_unicode_local_part_char)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (domain.end(), [(local_start, domain.end())])
        if domain and local_start < local_end
        else (end, [])
    )


def _parse_embedded_cards(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse card numbers that the base detector misses: those with 15 digits and those adjacent to another number."""
    digit_run = _DIGIT_RUN.match(text, start)
    if len(digit_run[0]) < 15 or _is_card(digit_run[0]):
        return digit_run.end(), []
    spans = []
    for match in _CARD_LAYOUT.finditer(text, start, digit_run.end() + 1):
        digits = _extract_digits(match[0])
        if passes_luhn(digits) and (
            len(digits) > 15 or digits.startswith(("34", "37"))
        ):
            spans.append(match.span())
    return digit_run.end(), spans


def _make_colon_address_parser(validator: Callable[[str], object]) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        run_start = _find_run_start(text, start, floor, _HEX_OR_COLON.__contains__)
        run_end = _COLON_RUN.match(text, end).end()
        if run_start > 0 and text[run_start - 1].isalnum():
            run_start = text.index(":", run_start) + 1
        value = text[run_start:run_end]
        if value.endswith(":") and not value.endswith("::"):
            value = value[:-1]
        is_valid = (
            2 <= value.count(":") <= 8
            and not text[run_end : run_end + 1].isalnum()
            and validator(value)
        )
        return run_end, [(run_start, run_start + len(value))] if is_valid else []

    return parse


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN anchored at its check digits, dropping trailing groups until the checksum is valid."""
    match = _IBAN.match(text, start - 2) if start >= 2 else None
    value = match[0] if match else ""
    while value and not _is_iban(value):
        value = value.rpartition(" ")[0]
    if not value:
        return _DIGIT_RUN.match(text, start).end(), []
    return start - 2 + len(value), [(start - 2, start - 2 + len(value))]


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a house number and one to three capitalised words before an anchor such as " Street"."""
    match = _HOUSE_NUMBER_AND_STREET.search(text, max(floor, start - 70), start)
    return (
        (end, [(match.start(), end)])
        if match and not text[end : end + 1].isalnum()
        else (floor, [])
    )


def _case_variants(*keywords: str) -> set[str]:
    return {
        variant
        for keyword in keywords
        for variant in (keyword, keyword.upper(), keyword.title(), keyword.capitalize())
    }


_COLON_ANCHORS = [
    "::",
    *(f"{left}:{right}" for left, right in product(string.hexdigits, repeat=2)),
]

# The anchors and parser for each PII kind, in the order in which spans are returned.
DETECTORS: dict[str, tuple[Iterable[str], Parser]] = {
    "email": ("@", _parse_email),
    "ip": (string.digits, _make_anchored_parser(_IPV4_CANDIDATE, _is_ipv4)),
    "card": (string.digits, _make_anchored_parser(_DIGIT_RUN, _is_card)),
    "phone": ("+", _make_anchored_parser(_PHONE, _make_digit_count_validator(8, 15))),
    "international_email": ("@", _parse_international_email),
    "spelled_email": (_case_variants("[at]", "(at)", "{at}"), _parse_obfuscated_email),
    "url_login": (
        ["://"],
        _make_after_anchor_parser("", r"[^\s/?#@:]++:[^\s/?#@]++(?=@)"),
    ),
    "ipv6": (_COLON_ANCHORS, _make_colon_address_parser(_is_ipv6)),
    "mac": (_COLON_ANCHORS, _make_colon_address_parser(_MAC.fullmatch)),
    "street_address": (
        [" Street", " Avenue", " Road", " Boulevard", " Lane", " Drive"],
        _parse_street_address,
    ),
    "embedded_card": (string.digits, _parse_embedded_cards),
    "iban": (string.digits, _parse_iban),
    "account": (
        _case_variants(
            "account", "acct", "konto", "kontonummer", "compte", "cuenta", "clabe"
        ),
        _make_after_anchor_parser(
            _KEYWORD_SEPARATOR,
            r"[0-9](?:[ -]?[0-9])*+\b",
            _make_digit_count_validator(6, 20),
        ),
    ),
    "ssn": (
        _case_variants("ssn", "social security"),
        _make_after_anchor_parser(
            _KEYWORD_SEPARATOR,
            r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}\b",
        ),
    ),
    "passport": (
        _case_variants("passport", "reisepass", "passeport", "pasaporte"),
        _make_after_anchor_parser(
            _KEYWORD_SEPARATOR, r"[A-Z0-9]{6,9}\b", _make_digit_count_validator(5, 9)
        ),
    ),
    "local_phone": (
        _case_variants(
            "tel",
            "tél",
            "phone",
            "telephone",
            "telefon",
            "téléphone",
            "teléfono",
            "mobile",
            "fax",
        ),
        _make_after_anchor_parser(
            _KEYWORD_SEPARATOR,
            r"\(?[0-9](?:[ ()./-]{0,2}[0-9])*+\b",
            _make_digit_count_validator(7, 15),
        ),
    ),
}
KINDS = tuple(DETECTORS)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind_index, (anchors, parser) in enumerate(DETECTORS.values()):
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind_index, parser))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """Return all PII spans, sorted by kind in ``KINDS`` order and then by start. Different kinds may overlap."""
    scan_offsets, matches = [0] * len(KINDS), []
    for last_index, (length, parsers) in _build_anchor_automaton().iter(text):
        start = last_index + 1 - length
        for kind_index, parse in parsers:
            if start >= scan_offsets[kind_index]:
                scan_offsets[kind_index], spans = parse(
                    text, start, last_index + 1, scan_offsets[kind_index]
                )
                matches.extend((kind_index, *span) for span in spans)
    return [
        Span(KINDS[kind_index], start, end)
        for kind_index, start, end in sorted(matches)
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += text[offset : span.start], f"[{span.kind.upper()}]"
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def redact(text: str) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans merge and use the first one's kind.

    Masking one number can expose an adjacent match, so this repeats until no spans remain.
    """
    while spans := find_spans(text):
        text = _mask_spans(text, spans)
    return text


def _find_spans_batch(texts: list[bytes]) -> Columns:
    return {"pii": [find_spans(text.decode(errors="replace")) for text in texts]}


def with_pii(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add a ``pii`` array of (kind, start, end) structs from ``find_spans``. Null texts get an empty array."""
    return with_computed_columns(
        docs,
        text,
        _find_spans_batch,
        "pii array<struct<kind string, start long, end long>>",
    )


def _redact_batch(texts: list[bytes]) -> Columns:
    originals = [text.decode(errors="replace") for text in texts]
    return {
        "redacted": [
            redacted if (redacted := redact(original)) != original else None
            for original in originals
        ]
    }


def redact_pii(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Redact the text column, preserving all rows, columns and nulls. Only changed texts are sent back to the JVM."""
    wrapped_df = docs.selectExpr(f"`{text}` AS text", "struct(*) AS document")
    redacted_df = with_computed_columns(
        wrapped_df, "text", _redact_batch, "redacted string"
    )
    redacted_document = redacted_df["document"].withField(
        f"`{text}`", F.coalesce("redacted", "text")
    )
    return redacted_df.select(redacted_document.alias("document")).select("document.*")
