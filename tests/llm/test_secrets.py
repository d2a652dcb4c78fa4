"""Test secret detection against reference regexes. All keys and passwords are synthetic."""

import random
import re
import string
from collections import defaultdict
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from boomgate.llm import queries
from boomgate.llm.secrets import randomness, scan
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    read_sample_texts,
    sha256,
    write_corpus,
)

FUZZ_FRAGMENTS = [
    *"= :\"'é😀\n.",
    *("token", "PassWord", "api_key", "apikey=", "secret: "),
    *("abcde", "x", "AKIA", "ABCDEFGH", "0123456789ab", "ſecret="),
]
NON_RANDOM_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "usr/local/Share/applications/defaults",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "XXXXXXXXXXXXXXXXXXXX1234",
    "a1a1a1a1a1a1a1a1a1a1a1",
    "Donaudampfschifffahrtsgesellschaft",
    "this_is_a_long_variable_name_2",
]


def expected_spans(text):
    rules = [
        (
            "assign",
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def random_keys(count):
    rng = random.Random(1)
    alphabets = [alphabet for _, alphabet in randomness.ENCODINGS[1:]]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 64)))
        for _ in range(count)
    ]


def compute_p_values(spark, tokens):
    token = F.col("token")
    tokens_df = make_df(spark, {"token": "string"}, zip(tokens)).withColumn(
        "encoding", randomness.encoding_of(token)
    )
    candidates_df = (
        tokens_df.filter("encoding IS NOT NULL")
        .select("token", "encoding.*")
        .repartition(2)
    )
    return candidates_df.select(
        "token", "name", randomness.randomness_p(token, F.col("alphabet"))
    ).collect()


def test_secret_spans_query_reports_every_base_span_without_python_udfs_or_shuffles(
    spark, tmp_path, data_dir, capsys
):
    dense_text = "😀 token=abcdef0123456789abcdef0123 " * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        dense_text,
        *generate_fuzz_texts(random.Random(1), FUZZ_FRAGMENTS, 3000, 20),
        *read_sample_texts(data_dir),
    ]
    result_df = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    for text, row in zip(texts, sorted(result_df.collect()), strict=True):
        spans = expected_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in scan.BASE_KINDS
        ]
        assert row[1:5] == (*counts, sha256(",".join(spans)))
        assert [
            span for span in row.spans.split(",") if span.startswith(scan.BASE_KINDS)
        ] == spans
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_normal_tail_matches_reference(spark):
    z_scores_df = spark.range(-12, 13).selectExpr("id / 3 AS z")
    for z, tail in z_scores_df.select(
        "z", randomness.normal_tail(F.col("z"))
    ).collect():
        assert tail == pytest.approx(1 - NormalDist().cdf(z), abs=1e-7)


def test_p_values_are_calibrated_for_random_keys_and_small_for_structured_tokens(spark):
    p_values = [p for *_, p in compute_p_values(spark, random_keys(2000))]
    for alpha in (0.01, 0.05, 0.2):
        assert (
            alpha / 3 < sum(p <= alpha for p in p_values) / len(p_values) < alpha * 1.5
        )
    assert [p < 0.005 for *_, p in compute_p_values(spark, NON_RANDOM_TOKENS)] == [
        True
    ] * len(NON_RANDOM_TOKENS)


def test_detects_random_keys_and_ignores_structured_tokens(spark):
    keys = random_keys(400)
    docs_df = documents(
        spark, enumerate(f"see {token}." for token in keys + NON_RANDOM_TOKENS)
    )
    spans_by_token = {
        row.text[4:-1]: row.secrets
        for row in scan.with_secrets(docs_df).collect()
        if row.secrets
    }
    assert set(spans_by_token) <= set(keys) and len(spans_by_token) > 0.97 * len(keys)
    assert all(
        spans == [("random", 4, 4 + len(key))] for key, spans in spans_by_token.items()
    )


def test_cutoffs_follow_benjamini_hochberg_and_ignore_duplicates(spark):
    rng = random.Random(2)
    biased_tokens = [
        "".join(rng.choices(string.ascii_lowercase * 2 + "ABCDEFGH0123", k=24))
        for _ in range(200)
    ]
    tokens = random_keys(300) + biased_tokens
    scores_by_band = defaultdict(list)
    scored_df = make_df(spark, {"token": "string"}, zip(tokens)).select(
        scan.score_token(F.col("token")).alias("test")
    )
    for ((band, score),) in scored_df.dropna().collect():
        scores_by_band[band].append(score)
    expected = {}
    for band, scores in scores_by_band.items():
        for rank, score in enumerate(sorted(scores, reverse=True), 1):
            if 10 ** (-score / scan.STEPS_PER_DECADE) <= 0.05 * rank / len(scores):
                expected[band] = score
    assert (
        expected
        and scan.fit_cutoffs(
            documents(spark, enumerate(tokens + biased_tokens[:1] * 500)), rate=0.05
        )
        == expected
    )
