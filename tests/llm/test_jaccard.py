"""Test the partitioned Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from boomgate.llm import queries
from boomgate.llm.jaccard import tiles
from boomgate.llm.jaccard.join import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_groups,
    find_similar_pairs,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    lowercase_ascii,
    random_prose,
    read_sample_rows,
    split_on_whitespace,
)


def shingles(text, width=5):
    words = split_on_whitespace(lowercase_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def links(shingle_sets, threshold=Fraction(3, 4)):
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if (overlap := len(left_set & right_set)) and overlap >= threshold * (
            union_size := len(left_set) + len(right_set) - overlap
        ):
            yield left, right, overlap, union_size


def assert_groups(result_df, docs, num_columns=4):
    shingle_sets = [shingles(text) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    degrees = [0] * len(docs)
    for left, right, *_ in links(shingle_sets):
        degrees[left] += 1
        degrees[right] += 1
        if groups[left] is not groups[right]:
            for row in (merged := groups[left] | groups[right]):
                groups[row] = merged
    expected = [
        (
            doc_id,
            len(shingle_set),
            min({docs[row][0] for row in group} - {None}, default=None),
            degree,
        )
        for (doc_id, _), shingle_set, group, degree in zip(
            docs, shingle_sets, groups, degrees
        )
    ]
    assert sorted(repr(row[:num_columns]) for row in result_df.collect()) == sorted(
        repr(row[:num_columns]) for row in expected
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = rng.choices(
            ["x", "y", random_prose(rng, 1)], k=rng.randint(0, 2)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded():
    """Return many near and exact duplicates, a chain of overlapping texts, and unrelated texts sharing a passage."""
    rng = random.Random(1)
    base = random_prose(rng, 90)
    passage = random_prose(rng, 70)
    chain_words = random_prose(rng, 400).split()
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(150)] + [
        base
    ] * 40
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {random_prose(rng, rng.randint(0, 40))}" for _ in range(60)]
    texts += [random_prose(rng, 60) for _ in range(30)]
    return list(enumerate(rng.sample(texts, len(texts))))


def test_groups_match_reference_on_sample_corpus(spark, data_dir):
    assert_groups(
        queries.near_duplicate_groups(spark, data_dir),
        read_sample_rows(data_dir, "documents", "doc_id", "text"),
    )


@pytest.mark.parametrize(("fragments", "block_sets"), [(1, 512), (13, 8)])
def test_groups_are_independent_of_partitioning_and_hot_shingle_threshold(
    spark, crowded, monkeypatch, fragments, block_sets
):
    monkeypatch.setattr(tiles, "MIN_HOT_ROWS", block_sets)
    config = SimilarityConfig(fragments=fragments, block_sets=block_sets)
    assert_groups(
        duplicate_groups(documents(spark, crowded).repartition(5), config), crowded
    )


def test_skipping_link_counts_gives_same_groups_with_fewer_tiles(
    spark, crowded, monkeypatch
):
    rng, assignment_counts = random.Random(4), []
    base = random_prose(rng, 120)
    docs = crowded + [
        (1000 + index, apply_random_edits(rng, base, 1)) for index in range(300)
    ]

    def spy_on_tile_assignments(*args, **kwargs):
        assignment_counts.append(
            (assignments_df := tiles.seats(*args, **kwargs)).count()
        )
        return assignments_df

    monkeypatch.setattr("boomgate.llm.jaccard.join.seats", spy_on_tile_assignments)
    assert_groups(
        duplicate_groups(
            documents(spark, docs), SimilarityConfig(block_sets=2), count_links=False
        ),
        docs,
        3,
    )
    assert len(assignment_counts) == 2 and sum(assignment_counts) < 300 * 300 / 4 / 4


def test_pairs_report_exact_overlap_with_custom_threshold_and_shingle_width(spark):
    texts = generate_fuzz_texts(
        random.Random(2), ["a ", "b ", "c ", "d ", "e "], 200, 25
    )
    min_id_by_set = {
        shingles(text, 2): doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    ids = list(min_id_by_set.values())
    expected = [
        (*sorted((ids[left], ids[right])), *sizes)
        for left, right, *sizes in links(min_id_by_set, Fraction(1, 2))
    ]
    result_df = find_similar_pairs(
        documents(spark, enumerate(texts)), SimilarityConfig(0.5, 2, block_sets=16)
    )
    assert collect_sorted_tuples(
        result_df, "left_id", "right_id", "n_common", "n_either"
    ) == sorted(expected)


def test_groups_handle_edge_case_rows_and_threshold_boundary(spark):
    ids = [None, 5, 5, 5, -(2**63), 2**63 - 1]
    texts = [
        "a b c d e f g",
        "A b\tc d e f g h",
        "a b c d e f g h i j",
        "p q",
        "P  Q",
        "p q r",
    ]
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2, 10),
        *zip(ids, texts),
        (None, "alone"),
        (30, "é"),
        (31, "É"),
        (30, "é"),
    ]
    assert_groups(duplicate_groups(documents(spark, docs)), docs)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_prose(random.Random(3), 80)
    docs = [
        (7, text),
        (4, f"{text} more"),
        (4, f"{text} more"),
        (None, text),
        (4, "other"),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, docs))
    assert (
        set(collect_sorted_tuples(deduplicated_df, "doc_id", "text"))
        == {docs[1], *docs[4:]}
        and deduplicated_df.count() == 4
    )
