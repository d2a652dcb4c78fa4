"""Test the prefix-filtered containment join against a brute-force sliding-window search."""

import random
from collections import defaultdict

import pytest

from boomgate.llm import bitfilter, queries
from boomgate.llm.decontamination import (
    containment_join,
    drop_contaminated,
    item_passages,
)
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    extract_alphanumeric_words,
    documents,
    generate_fuzz_texts,
    random_prose,
    read_sample_rows,
    sha256,
    write_corpus,
)


def expected_rows(docs, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = extract_alphanumeric_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_window[tuple(words[start : start + 13])] |= {str(item_id)} - {
                "None"
            }
    for doc_id, text in docs:
        words = extract_alphanumeric_words(text)
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if (
                    window := tuple(words[start : start + length])
                ) in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_window[window]
        digest = sha256(",".join(sorted(item_ids)))
        yield doc_id, len(words), len(matched_positions), len(item_ids), digest, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def assert_matches_reference(result_df, docs, items):
    assert sorted(map(repr, map(tuple, result_df.collect()))) == sorted(
        map(repr, expected_rows(docs, items))
    )


def test_benchmark_overlap_matches_reference_on_sample_corpus(spark, data_dir):
    docs = read_sample_rows(data_dir, "documents", "doc_id", "text")
    items = read_sample_rows(data_dir, "benchmark", "item_id", "text")
    assert_matches_reference(queries.benchmark_overlap(spark, data_dir), docs, items)


@pytest.mark.parametrize(
    "filter_cells", [1, bitfilter.MAX_CELLS], ids=["overfull filter", "roomy filter"]
)
def test_benchmark_overlap_handles_short_repetitive_and_edge_case_rows(
    spark, tmp_path, monkeypatch, filter_cells
):
    monkeypatch.setattr(bitfilter, "MAX_CELLS", filter_cells)
    rng = random.Random(1)
    texts = generate_fuzz_texts(
        rng, ["a ", "a ", "A, ", "b\n", "b-", "É ", "é "], 150, 70
    )
    excerpts = [" ".join(text.split()[2 : rng.randint(8, 25)]) for text in texts[:25]]
    items = [
        *enumerate([*excerpts, excerpts[0], None, "?!", "x", "É É", "word " * 14]),
        (None, "wörd"),
        (3, "b é b é"),
    ]
    docs = [
        *enumerate(texts + EDGE_CASE_TEXTS[:5]),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (-1, "word " * 300),
    ]
    result_df = queries.benchmark_overlap(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert_matches_reference(result_df, docs, items)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_containment_join_finds_all_matches_at_lower_thresholds(spark, threshold):
    rng = random.Random(2)
    texts = generate_fuzz_texts(rng, list("abcd"), 60, 30)
    items = generate_fuzz_texts(rng, list("abcd"), 12, 12)

    def get_shingles(words, width):
        return {words[start : start + width] for start in range(len(words) - width + 1)}

    expected = set()
    for item in filter(None, items):
        item_shingles = get_shingles(item, min(3, len(item)))
        for doc_id, text in enumerate(texts):
            for start in range(max(len(text) - len(item), 0) + 1):
                containment = len(
                    item_shingles
                    & get_shingles(text[start : start + len(item)], min(3, len(item)))
                ) / len(item_shingles)
                if containment >= threshold:
                    expected.add((doc_id, " ".join(item), start, containment))
    passages_df = item_passages(
        make_df(spark, TABLE_SCHEMAS["benchmark"], enumerate(map(" ".join, items))),
        window_words=None,
    )
    result = containment_join(
        documents(spark, enumerate(map(" ".join, texts))),
        passages_df,
        threshold=threshold,
    )
    assert collect_sorted_tuples(
        result.matches, "doc_id", "passage", "start", "containment"
    ) == sorted(expected)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rng = random.Random(3)
    item = random_prose(rng, 13)
    docs = [
        (1, f"{random_prose(rng, 247)} {item}"),
        (1, f"{random_prose(rng, 248)} {item}"),
        (None, item),
        (None, None),
    ]
    clean_df = drop_contaminated(
        documents(spark, docs), make_df(spark, TABLE_SCHEMAS["benchmark"], [(1, item)])
    )
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [docs[3], docs[1]]
