"""Test Bloom-filtered row removal by key against a plain list comprehension."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from boomgate.llm import bitfilter
from boomgate.llm.removal import drop_rows_by_key
from boomgate.operators import skew
from boomgate.storage.scratch import Scratch
from tests.llm.corpus import documents

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(200)]
ROWS += [
    (None, None),
    (None, "a"),
    (None, "b"),
    (3, None),
    (3, "other"),
    (4, "other"),
    ROWS[3],
    ROWS[4],
] * 3
ROWS_TO_REMOVE = [
    *ROWS[:200:3],
    (None, "b"),
    (None, "b"),
    (4, "other"),
    (999, "absent"),
]


def dropped(spark, rows, rows_to_remove, **kwargs):
    docs_df = documents(spark, rows)
    key = F.struct("doc_id", "text")
    all_keys_df, drop_keys_df = (
        df.select(key.alias("key"))
        for df in (docs_df, documents(spark, rows_to_remove))
    )
    return Counter(
        map(
            tuple,
            drop_rows_by_key(
                docs_df, key, all_keys_df, drop_keys_df, **kwargs
            ).collect(),
        )
    )


@pytest.mark.parametrize("one_per_key", [False, True])
@pytest.mark.parametrize("room", [1, 4, 1 << 20], ids=["overfull", "tight", "roomy"])
def test_result_is_independent_of_broadcast_limits(
    spark, monkeypatch, room, one_per_key
):
    monkeypatch.setattr(bitfilter, "MAX_CELLS", room)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", room)
    expected = [row for row in ROWS if row not in ROWS_TO_REMOVE]
    assert dropped(spark, ROWS, ROWS_TO_REMOVE, one_per_key=one_per_key) == Counter(
        set(expected) if one_per_key else expected
    )


def test_handles_empty_inputs_and_removing_all_rows(spark):
    assert dropped(spark, ROWS, []) == Counter(ROWS)
    assert not dropped(spark, ROWS, ROWS) and not dropped(spark, [], ROWS_TO_REMOVE)


def test_table_and_broadcast_filters_agree_with_no_false_negatives_and_few_false_positives(
    spark,
):
    keys_df = spark.range(100_000).select("id", F.xxhash64("id").alias("key"))
    members_df = keys_df.filter("id < 2000").select("key")
    with Scratch(spark) as scratch:
        probed_df = bitfilter.BloomFilterTable(members_df, scratch).with_passes(
            keys_df, F.col("key")
        )
        passing_ids = sorted(row.id for row in probed_df.filter("passes").collect())
    assert (
        passing_ids
        == bitfilter.broadcast_filter(members_df)
        .value.passing(keys_df.toArrow()["key"].to_numpy())
        .tolist()
    )
    assert passing_ids[:2000] == list(range(2000)) and len(passing_ids) < 2100
