"""Skew-safe operators that add group-level values to each row without shuffling a large group into one task.

A single plate, file or duplicate group can account for a large share of all rows, so a window or plain join
on that key would create a straggler task. This module offers two strategies. ``find_hot_keys`` detects the
few large groups, which ``flag_duplicate_keys`` handles separately. The salted functions need no hot key list:
each row joins on key and salt, and the other side is replicated only for the salts that its key actually uses.

All key comparisons are null-safe, and ``spread_by`` names a column that varies within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boomgate.operators.frames import null_safe_join, single_partition_sum

# One salt per bit of a bigint. Adaptive query execution splits the salted partitions further if needed.
SALTS = 64
# With at least this many hash buckets per hot key, a bucket of only rare keys stays well below a hot key's count.
COUNTERS_PER_HOT_KEY = 3
# A group is processed by a single task if it has under 1/HOT_ONE_IN of all rows, or fewer than MIN_HOT_ROWS.
HOT_ONE_IN = 5_000
MIN_HOT_ROWS = 10_000
# Small tables get fewer ranges than there are shuffle partitions, to avoid writing small files.
MIN_RANGE_ROWS = 10_000
# Broadcasting this many key hashes takes about 100 MB.
MAX_BROADCAST_KEYS = 4_000_000


def _counter(keys: Sequence[str], max_hot_keys: int) -> Column:
    bucket_bits = (COUNTERS_PER_HOT_KEY * max_hot_keys).bit_length()
    return F.shiftright(F.xxhash64(*keys), 64 - bucket_bits).alias("_counter")


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    max_hot_keys: int,
    min_rows: int = 1,
    *,
    counters: DataFrame | None = None,
) -> DataFrame:
    """Return keys with at least ``1 / max_hot_keys`` of all rows and ``min_rows`` rows, with ``count`` and ``total``.

    At most ``max_hot_keys`` keys can qualify, so the result is safe to broadcast. The first scan counts rows in a
    fixed number of hash buckets, like one row of a count-min sketch. A hot key's bucket always meets the threshold,
    so the second scan counts only the keys in those buckets, and is skipped if there are none.
    The long tail of rare keys is never shuffled. Pass precomputed bucket counts as ``counters`` to skip the first scan.
    """
    hashed_df = rows.select(*keys, _counter(keys, max_hot_keys))
    if counters is None:
        counters = hashed_df.groupBy("_counter").count()
        counters = counters.withColumn("total", counters.agg(F.sum("count")).scalar())
    meets_threshold = f"count * {max_hot_keys} >= total AND count >= {min_rows}"
    candidates_df = hashed_df.join(
        F.broadcast(counters.filter(meets_threshold).drop("count")), "_counter"
    )
    return candidates_df.groupBy(*keys, "total").count().filter(meets_threshold)


def _count_buckets_and_values(
    rows: DataFrame, keys: Sequence[str], along: Column
) -> tuple[DataFrame, DataFrame]:
    """Count rows per hash bucket and per value of ``along`` in one scan. Both results have ``count`` and ``total``."""
    projected_df = rows.select(_counter(keys, HOT_ONE_IN), along.alias("_along"))
    counts_df = projected_df.groupingSets(
        [["_counter"], ["_along"]], "_counter", "_along"
    ).count()
    # Null keys also hash to a bucket, so ``_counter`` is null only in the ``along`` grouping set.
    is_value_count = F.isnull("_counter")
    counts_df = counts_df.withColumn(
        "total", F.when(is_value_count, F.col("count"))
    ).withColumn("total", single_partition_sum("total"))
    return counts_df.filter(~is_value_count).drop("_along"), counts_df.filter(
        is_value_count
    ).drop("_counter")


def _partition_by_range(
    rows: DataFrame, value_counts_df: DataFrame, along: Column, hash_col: Column
) -> DataFrame:
    """Repartition by ``_range``, evenly sized ranges of ``along``. Rows with the same value are distributed by hash.

    The bounds come from ``value_counts_df``. Spark's range partitioning would recompute all of ``rows`` to sample them.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_size = F.greatest(F.col("total") / num_partitions, F.lit(MIN_RANGE_ROWS))
    offset = F.sum("count").over(Window.orderBy("_along")) - F.col("count")
    value_counts_df = value_counts_df.select(
        "_along",
        F.struct("count", offset.alias("before"), range_size.alias("size")).alias(
            "_run"
        ),
    )
    joined_df = null_safe_join(
        rows.withColumn("_along", along), F.broadcast(value_counts_df), ["_along"]
    )
    stats = F.col("_run")
    position = stats["before"] + F.pmod(hash_col, stats["count"])
    ranged_df = joined_df.withColumn(
        "_range", (position / stats["size"]).cast("int")
    ).drop("_along", "_run")
    return ranged_df.repartitionById(num_partitions, "_range")


def flag_duplicate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    keys_from: DataFrame | None = None,
    along: Column | None = None,
) -> DataFrame:
    """Add a ``repeated`` flag, true if another row has the same keys. The rows are computed and shuffled once.

    Rows with a hot key are known duplicates and are distributed across tasks; the rest are counted with a window.
    ``keys_from`` optionally provides the keys of the same rows in a form that is cheaper to scan. ``along`` is an
    expression over the keys with bounded cardinality, such as a date. If given, the output is range-partitioned
    by it, ready to be written in that order.
    """
    keys_df = rows if keys_from is None else keys_from
    partition_cols = [*keys, "_piece"]
    counters, value_counts_df = (
        (None, None)
        if along is None
        else _count_buckets_and_values(keys_df, keys, along)
    )
    hot_keys_df = find_hot_keys(
        keys_df, keys, HOT_ONE_IN, MIN_HOT_ROWS, counters=counters
    )
    flagged_df = null_safe_join(
        rows,
        F.broadcast(hot_keys_df.select(*keys, F.lit(True).alias("_hot"))),
        keys,
        "left",
    )
    flagged_df = flagged_df.withColumn(
        "_piece", F.when(F.col("_hot"), F.col(spread_by))
    )
    if along is not None:
        flagged_df = _partition_by_range(
            flagged_df, value_counts_df, along, F.xxhash64(*partition_cols)
        )
        partition_cols = [*partition_cols, "_range"]
    key_count = F.count("*").over(Window.partitionBy(*partition_cols))
    return flagged_df.withColumn("repeated", F.coalesce("_hot", key_count > 1)).drop(
        "_hot", "_piece", "_range"
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows that match ``keys_df`` on all its columns, without a shuffle.

    This only optimises a downstream join or aggregation: with too many keys to broadcast, all rows are returned.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return rows
    key_hashes_df = keys_df.select(F.xxhash64(*keys_df.columns).alias("_wanted"))
    return rows.join(
        F.broadcast(key_hashes_df),
        F.xxhash64(*keys_df.columns) == F.col("_wanted"),
        "left_semi",
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(SALTS)))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    spread_by: str,
) -> DataFrame:
    """Add group-level aggregates to each row, like ``aggregate OVER (PARTITION BY keys)``."""
    salted_df = _with_salt(rows, spread_by)
    aggregated_df = salted_df.groupBy(*keys).agg(
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts_in_use"),
    )
    replicated_df = aggregated_df.selectExpr(
        "*", f"explode(sequence(0, {SALTS - 1})) AS _salt"
    )
    replicated_df = replicated_df.filter("bit_get(_salts_in_use, _salt) = 1").drop(
        "_salts_in_use"
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``lookup_df``, which has one row per key and can be any size."""
    salted_df = _with_salt(rows, spread_by)
    replicated_df = null_safe_join(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")
