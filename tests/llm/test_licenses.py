"""Test license detection: base phrases against a naive search, and precedence among overlapping rules."""

import random
import re

import pytest

from boomgate.llm import queries
from boomgate.llm.licenses.scan import detect_licenses, normalized
from boomgate.llm.licenses.signatures import SIGNATURES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    extract_alphanumeric_words,
    generate_fuzz_texts,
    read_sample_texts,
    write_corpus,
)

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
FUZZ_FRAGMENTS = [
    *"  -\né😀",
    *(
        "MIT ",
        "License",
        "license ",
        "CC-BY",
        "cc ",
        "GNU General\nPublic ",
        "Apache ",
        "not licensed under ",
    ),
]


def labels(text):
    return [
        match.label
        for match in detect_licenses(normalized(text.encode()))
        if not match.suppressed
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("CC BY-NC-SA 3.0 or CC-BY", ["cc-by-nc-sa", "cc-by"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("GNU Lesser General Public License version 3", ["lgpl-3.0"]),
        ("GNU Affero General Public License v3.0 (AGPLv3)", ["agpl-3.0", "agpl-3.0"]),
        (
            "GNU General Public License as published by the Free Software Foundation; either version 2 of the "
            "License, or (at your option) any later version.",
            ["gpl-2.0-or-later"],
        ),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0-or-later"]),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software",
            ["mit"],
        ),
        (
            "Released under the MIT License. All rights reserved.",
            ["mit", "all-rights-reserved"],
        ),
        ("Tous droits réservés.", ["all-rights-reserved"]),
        ("This file is not licensed under the MIT License.", []),
        ("Sie kam mit Lizenz, mit licht und summit license.", []),
    ],
)
def test_strongest_and_longest_match_takes_precedence(text, expected):
    assert labels(text) == expected


def test_every_rule_compiles_and_requires_its_keyword():
    assert len(SIGNATURES) > 250
    for rule in SIGNATURES:
        required_pattern, num_replaced = rule.source, 1
        while num_replaced:
            required_pattern, num_replaced = re.subn(
                r"\([^()]*\)", "#", required_pattern
            )
        assert rule.pattern and "|" not in required_pattern
        assert re.search(re.escape(rule.keyword) + r"(?![?*{])", required_pattern), rule


def test_license_labels_query_reports_every_base_phrase(spark, tmp_path, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by " * 20_000,
        *generate_fuzz_texts(random.Random(1), FUZZ_FRAGMENTS, 1000, 20),
        *read_sample_texts(data_dir),
    ]
    result_df = queries.license_labels(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    for text, row in zip(texts, sorted(result_df.collect()), strict=True):
        words = extract_alphanumeric_words(text)
        label_by_offset = {
            start: LICENSE_PHRASES[phrase]
            for start in range(len(words))
            for phrase in (
                " ".join(words[start : start + 2]),
                " ".join(words[start : start + 4]),
            )
            if phrase in LICENSE_PHRASES
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(label_by_offset),
            *offset_bounds,
            ",".join(sorted(set(label_by_offset.values()))),
        )
        assert (
            set(label_by_offset.values()) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )
