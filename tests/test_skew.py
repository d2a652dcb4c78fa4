"""Test the skew-safe operators against plain Python results, using data where a third of the rows share one key."""

import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from boomgate.operators import skew
from boomgate.operators.components import connected_components
from boomgate.operators.ordering import exact_median, with_sequence_columns
from tests.building import make_df
from tests.comparing import collect_sorted_tuples

COLUMNS = {"id": "bigint", "key": "string", "value": "int"}


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 12)
    return session


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = (
        ["hot"] * 300
        + [None] * 90
        + [""] * 9
        + [str(rng.randrange(400)) for _ in range(501)]
    )
    return [
        (row_id, key, rng.choice([None, *range(20)]))
        for row_id, key in enumerate(rng.sample(keys, len(keys)))
    ]


@pytest.mark.parametrize("one_in", [2, 3, 10, 100, 300])
def test_find_hot_keys_returns_keys_meeting_frequency_threshold(wide, rows, one_in):
    key_counts = Counter(key for _, key, _ in rows)
    actual = collect_sorted_tuples(
        skew.find_hot_keys(make_df(wide, COLUMNS, rows), ["key"], one_in),
        "key",
        "count",
        "total",
    )
    assert set(actual) == {
        (key, n, len(rows)) for key, n in key_counts.items() if n * one_in >= len(rows)
    }


@pytest.mark.parametrize("ranged", [False, True])
@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_key_duplicates_are_flagged_and_distributed_across_partitions(
    wide, monkeypatch, hot_key, ranged
):
    segment_size = skew.MIN_HOT_ROWS * 2
    key_expr = f"CASE WHEN id < {segment_size} THEN {hot_key} WHEN id < {2 * segment_size} THEN id DIV 2 ELSE id END AS key"
    monkeypatch.setattr(skew, "MIN_RANGE_ROWS", 1)
    range_col = F.expr("key DIV 1000") if ranged else None
    flagged_df = skew.flag_duplicate_keys(
        wide.range(3 * segment_size).selectExpr("id", key_expr),
        ["key"],
        spread_by="id",
        along=range_col,
    )

    mismatch_count = F.count_if(F.col("repeated") != (F.col("id") < 2 * segment_size))
    partition_stats = (
        flagged_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), mismatch_count)
        .collect()
    )
    assert sum(size for _, size, _ in partition_stats) == 3 * segment_size
    assert not any(mismatches for _, _, mismatches in partition_stats)
    assert max(size for _, size, _ in partition_stats) < segment_size / 3


@pytest.mark.parametrize(("limit", "passing"), [(2, 99), (1, 900)])
def test_prefilter_applies_only_within_broadcast_limit(
    wide, rows, monkeypatch, limit, passing
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    keys_df = make_df(wide, {"key": "string"}, [(None,), ("",)])
    assert (
        skew.prefilter_by_keys(make_df(wide, COLUMNS, rows), keys_df).count() == passing
    )


def test_group_aggregates_match_window_semantics(wide, rows):
    key_counts = Counter(key for _, key, _ in rows)
    result_df = skew.with_group_aggregates(
        make_df(wide, COLUMNS, rows), ["key"], {"size": F.count("*")}, spread_by="id"
    )
    assert collect_sorted_tuples(result_df, "id", "size") == [
        (row_id, key_counts[key]) for row_id, key, _ in rows
    ]


def test_salted_joins_match_unsalted_joins(wide, rows):
    lookup = {"hot": 1, None: 2, "7": 3, "absent": 4}
    left_df = make_df(wide, COLUMNS, rows)
    right_df = make_df(wide, {"key": "string", "fact": "int"}, lookup.items())

    def run_join(how, *columns):
        return collect_sorted_tuples(
            skew.salted_join(left_df, right_df, ["key"], how, spread_by="id"),
            "id",
            *columns,
        )

    assert run_join("left", "fact") == [
        (row_id, lookup.get(key)) for row_id, key, _ in rows
    ]
    assert run_join("left_semi") == [
        (row_id,) for row_id, key, _ in rows if key in lookup
    ]
    assert run_join("left_anti") == [
        (row_id,) for row_id, key, _ in rows if key not in lookup
    ]


def test_group_sequences_continue_across_range_partitions(wide, rows):
    keyed_rows = [row for row in rows if row[1] is not None]
    groups = defaultdict(list)
    for row_id, key, _ in keyed_rows:
        groups[key].append(row_id)
    expected = [
        (row_id, position, len(ids), next_id)
        for ids in groups.values()
        for position, (row_id, next_id) in enumerate(zip(ids, [*ids[1:], None]), 1)
    ]
    result_df = with_sequence_columns(
        make_df(wide, COLUMNS, keyed_rows), ["key"], ["id"]
    )
    assert collect_sorted_tuples(
        result_df, "id", "position", "group_size", "following"
    ) == sorted(expected)


def test_medians_are_exact(wide, rows):
    keyed_rows = [row for row in rows if row[1] is not None]
    groups = defaultdict(list)
    for _, key, value in keyed_rows:
        if value is not None:
            groups[key].append(value)
    result_df = exact_median(
        make_df(wide, COLUMNS, keyed_rows), ["key"], "value", row_id="id"
    )
    assert dict(collect_sorted_tuples(result_df, "key", "median")) == {
        key: median(values) for key, values in groups.items()
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
        (None, 5001),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ] * 2

    components = {}
    for a, b in edges:
        if a is not None and a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)

    result_df = connected_components(make_df(spark, {"a": "int", "b": "int"}, edges))
    assert collect_sorted_tuples(result_df, "node", "component") == sorted(
        (node, min(members)) for node, members in components.items()
    )
