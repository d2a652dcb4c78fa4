"""Test text statistics against plain Python, and boosted trees on held-out rows. Low-quality texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from boomgate.llm import quality, queries
from boomgate.llm.boosting import FALLING, FREE, RISING, BoostingConfig, fit_ensemble
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    documents,
    generate_fuzz_texts,
    random_prose,
    read_sample_texts,
    split_on_whitespace,
    write_corpus,
)


def expected_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (4000, 3))
    signal = (
        features[:, 0]
        + 0.3 * np.sin(9 * features[:, 0])
        - features[:, 1]
        + np.abs(features[:, 2])
        - 0.5
    )
    return features, (signal + rng.normal(0, 0.1, 4000) > 0).astype(float)


def test_quality_query_statistics_match_reference(spark, tmp_path, data_dir):
    fragments = [
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "é#",
        "\xa0",
        "\x00",
        "longer-than-eight ",
        "longer-than-eighT ",
        "\x1c",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(random.Random(1), fragments, 500, 120)
        + read_sample_texts(data_dir)
    )
    result_df = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    for text, row in zip(texts, sorted(result_df.collect()), strict=True):
        assert row[1:7] == expected_counts(text) and row.kept != row.base_failed


def test_ensemble_generalizes_and_respects_monotonic_constraints(examples):
    features, labels = examples
    ensemble = fit_ensemble(features[:3000], labels[:3000], [RISING, FALLING, FREE])
    assert (
        np.mean((ensemble.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.9
    )
    for feature, direction in enumerate((RISING, FALLING)):
        for row in features[:40]:
            sweep = np.tile(row, (200, 1))
            sweep[:, feature] = np.linspace(-2, 2, 200)
            assert np.all(direction * np.diff(ensemble.probabilities(sweep)) >= -1e-12)


def test_vectorized_scoring_matches_tree_traversal(examples):
    features, labels = examples
    ensemble = fit_ensemble(
        features,
        labels,
        [FREE] * 3,
        BoostingConfig(trees=5, depth=6, min_leaf_rows=200),
    )

    def get_leaf_value(node, row):
        while ensemble.left[node] != node:
            node = ensemble.left[node] + (
                row[ensemble.feature[node]] > ensemble.threshold[node]
            )
        return ensemble.value[node]

    margins = np.array(
        [
            ensemble.bias + sum(get_leaf_value(root, row) for root in ensemble.roots)
            for row in features[:50]
        ]
    )
    assert ensemble.probabilities(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_predictions_match_labels_on_held_out_documents(spark, large_data_dir):
    docs_df, labels_df = (
        queries.table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_rows=1000
    )
    scored_df = quality.with_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rate_by_label = dict(
        scored_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0)], [(1, 0), (2, None), (None, 1), (9, 1)], [(1, 0), (2, 0), (2, 1)]],
)
def test_falls_back_to_fixed_thresholds_without_both_label_classes(spark, labels):
    docs_df = documents(
        spark,
        [
            (1, random_prose(random.Random(1), 50)),
            (2, random_prose(random.Random(2), 49)),
        ],
    )
    model = quality.train_quality_model(
        docs_df, make_df(spark, TABLE_SCHEMAS["labels"], labels)
    )
    assert collect_sorted_tuples(
        quality.drop_low_quality(docs_df, model), "doc_id"
    ) == [(1,)]
