"""Apply the signature rules: prefilter by keyword, run the candidate patterns and resolve overlapping matches.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Word offsets are zero-based.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from boomgate.llm.licenses.signatures import NO_LICENSE, SIGNATURES
from boomgate.llm.tasks import Columns, with_computed_columns
from boomgate.llm.words import ALPHANUMERIC_LOWER_TABLE, SPACE


class Detection(NamedTuple):
    """A licence match spanning word offsets ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: int
    stop: int
    label: str
    confidence: float
    is_base: bool
    suppressed: bool


@cache
def _build_keyword_automaton() -> ahocorasick.Automaton:
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, signature in enumerate(SIGNATURES):
        rule_ids_by_keyword[f" {signature.keyword}"].append(rule_id)
    automaton = ahocorasick.Automaton()
    for keyword, rule_ids in rule_ids_by_keyword.items():
        automaton.add_word(keyword, tuple(rule_ids))
    automaton.make_automaton()
    return automaton


def normalized(text: bytes) -> str:
    """Return the words of ``text`` joined by single spaces, with one leading and one trailing space."""
    byte_values = np.frombuffer(
        b" %b " % text.translate(ALPHANUMERIC_LOWER_TABLE), np.uint8
    )
    keep_mask = byte_values != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    return byte_values[keep_mask].tobytes().decode(errors="replace")


def _find_rule_matches(normalized_text: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(rule_id, start, stop)`` for each match, running only the rules whose keyword occurs in the text."""
    for rule_id in set().union(
        *{rule_ids for _, rule_ids in _build_keyword_automaton().iter(normalized_text)}
    ):
        char_offset = start = 0
        for match in SIGNATURES[rule_id].pattern.finditer(normalized_text):
            start += normalized_text.count(" ", char_offset, match.start())
            char_offset = match.start()
            yield rule_id, start, start + match[0].count(" ")


def detect_licenses(normalized_text: str) -> list[Detection]:
    """Return the licence detections in a ``normalized`` text, sorted by start offset.

    Overlaps are resolved by priority, then length, then rule order. A match that overlaps an accepted span is
    suppressed: base phrases are kept and flagged, and all other matches are dropped.
    """
    matches = sorted(
        _find_rule_matches(normalized_text),
        key=lambda m: (-SIGNATURES[m[0]].confidence, m[1] - m[2], m),
    )
    covered = bytearray(max((stop for *_, stop in matches), default=0))
    detections = []
    for rule_id, start, stop in matches:
        rule = SIGNATURES[rule_id]
        suppressed = any(covered[start:stop])
        if not suppressed:
            covered[start:stop] = b"\1" * (stop - start)
        if rule.is_base or not suppressed and rule.label != NO_LICENSE:
            detections.append(
                Detection(
                    start, stop, rule.label, rule.confidence, rule.is_base, suppressed
                )
            )
    return sorted(detections)


def _scan(texts: list[bytes]) -> Columns:
    normalized_texts = [normalized(text) for text in texts]
    return {
        "n_words": [text.count(" ") - 1 for text in normalized_texts],
        "licenses": [detect_licenses(text) for text in normalized_texts],
    }


def with_licenses(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of ``Detection``, without a shuffle. Null texts have zero words."""
    detection_schema = "start long, stop long, label string, confidence double, is_base boolean, suppressed boolean"
    return with_computed_columns(
        docs, text, _scan, f"n_words long, licenses array<struct<{detection_schema}>>"
    )
